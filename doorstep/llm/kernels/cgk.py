"""Fuzzy search using the random-walk embedding of Chakraborty, Goldenberg and Koucky (2016).

At each step, a walk emits the current byte and then advances or stays, based on a random bit fixed
for that step and byte value. Two walks misaligned by an edit tend to realign, so strings with a
small edit distance have embeddings with a small Hamming distance.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.kernels import arrays

# Maximum window size for one walk, and the number of hash tables that sample its embedding.
MAX_WINDOW_BYTES = 32
TABLES_PER_WALK = 4

# If this many walks miss the target recall, reduce the stride instead of adding more.
_MAX_WALKS = 12
_RECALL_TRIALS = 1_000
_TRIAL_BYTES = 1_000

# Minimum slots, per key and in total, for the boolean prefilter that rejects most absent keys.
_SLOTS_PER_KEY = 8
_MIN_SLOTS = 1 << 22

_BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else arrays.SPACE
        for byte in range(256)
    ],
    np.uint8,
)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing ASCII non-alphanumeric runs to one space."""
    data, offsets = arrays.as_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALISATION_TABLE[data]
    extra_space = np.zeros(len(data) + 1, bool)
    extra_space[1:-1] = (data[1:] == arrays.SPACE) & (data[:-1] == arrays.SPACE)
    extra_space[offsets] = False
    return data[~extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(extra_space), offsets
    )


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text`` (Myers 1999)."""
    byte_masks = [0] * 256
    for position, byte in enumerate(item):
        byte_masks[byte] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for byte in text:
        match_or_neg = byte_masks[byte] | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return min_distance


def _verify_match(item: bytes, max_edits: int, text: bytes) -> int | None:
    """Return the edit distance of ``item`` within ``text``, or None if above ``max_edits``."""
    if item in text:
        return 0
    # Pigeonhole filter: each edit affects at most one chunk of the item.
    size = max(len(item) // (2 * max_edits + 1), 1)
    if (
        sum(item[i : i + size] not in text for i in range(0, len(item), size))
        > max_edits
    ):
        return None
    distance = edit_distance_within(item, text)
    return distance if distance <= max_edits else None


class RandomWalk:
    """A CGK embedding of fixed-size byte windows, with the positions its hash tables sample."""

    def __init__(self, window_size: int, rng: np.random.Generator):
        num_steps = -(-3 * window_size // 2)
        self.reach = window_size
        self.moves = rng.integers(0, 2, (num_steps, 256))
        sample_size = min(num_steps, MAX_WINDOW_BYTES // 2)
        self.samples = [
            rng.choice(num_steps, sample_size, False) for _ in range(TABLES_PER_WALK)
        ]
        self.salts = rng.integers(0, 2**64, TABLES_PER_WALK, np.uint64)

    def embed(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the windows at ``starts``, returning one row per step and one column per window."""
        pointer = starts.copy()
        last = starts + self.reach - 1
        embeddings = np.empty((len(self.moves), len(starts)), np.uint8)
        for step, moves in enumerate(self.moves):
            if step >= self.reach:
                np.minimum(pointer, last, out=pointer)
            pointer += moves.take(data.take(pointer, out=embeddings[step], mode="clip"))
        return embeddings

    def keys(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the hash keys of the windows, with one row per hash table."""
        embeddings = self.embed(data, starts)
        keys = np.repeat(self.salts[:, None], len(starts), axis=1)
        for table_keys, steps in zip(keys, self.samples):
            for step in steps:
                table_keys ^= embeddings[step]
                table_keys *= arrays.MULTIPLIERS[0]
        return keys


def _sliding_windows(
    offsets: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of every ``stride``-th window of ``size`` bytes."""
    counts = np.maximum((np.diff(offsets) - size) // stride + 1, 0)
    rows = arrays.segment_ids(arrays.lengths_to_offsets(counts))
    return (
        offsets[rows] + stride * arrays.concat_ranges(np.zeros_like(counts), counts),
        rows,
    )


def _apply_random_edits(item: bytes, edits: int, rng: np.random.Generator) -> bytes:
    """Apply random insertions, substitutions and deletions, then prepend random-length padding.

    Long items are truncated at the same edit rate. This is conservative for recall, since the
    full item can only be easier to find.
    """
    item, edits = item[:_TRIAL_BYTES], edits * min(len(item), _TRIAL_BYTES) // len(item)
    edited = bytearray(item)
    positions = np.sort(rng.choice(len(item), edits, False))[::-1]
    edit_types = rng.integers(0, 3, edits)
    sources = rng.integers(0, len(item), edits)
    for pos, edit_type, source in zip(
        positions.tolist(), edit_types.tolist(), sources.tolist()
    ):
        edited[pos : pos + (edit_type > 0)] = item[source : source + (edit_type < 2)]
    return bytes(int(rng.integers(MAX_WINDOW_BYTES))) + bytes(edited)


class SamplingPlan:
    """The ``walks``, window size (``reach``) and ``stride`` tuned for items of similar length.

    Walks are added until the target recall is met on the hardest cases: the shortest quartile of
    items with the maximum number of edits. Each item has at least ``reach + stride - 1`` bytes,
    so an exact match is found at any offset.
    """

    def __init__(
        self,
        items: list[bytes],
        max_edits: list[int],
        window_size: int,
        target_recall: float,
    ):
        self.reach = window_size
        self.stride = max(window_size // 2, 1)
        rng = np.random.default_rng(0)
        by_length = np.argsort([len(item) for item in items], kind="stable")
        trial_indices = by_length[
            np.arange(_RECALL_TRIALS) * len(items) // (4 * _RECALL_TRIALS)
        ]
        originals = [items[i][:_TRIAL_BYTES] for i in trial_indices]
        copies = [
            _apply_random_edits(items[i], max_edits[i], rng) for i in trial_indices
        ]
        while not self._add_walks(originals, copies, target_recall, rng):
            if self.stride > 1:
                self.stride //= 2
            else:
                self.reach //= 2
        self.tables = len(self.walks) * TABLES_PER_WALK

    def _trial_keys(
        self, texts: list[bytes], stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the latest walk's keys, offset to differ between trials, and their trial ids."""
        data, offsets = arrays.as_bytes(pa.array(texts, pa.binary()))
        starts, trial_ids = _sliding_windows(offsets, self.reach, stride)
        return (
            self.walks[-1].keys(data, starts) + trial_ids.astype(np.uint64),
            trial_ids,
        )

    def _add_walks(
        self,
        items: list[bytes],
        copies: list[bytes],
        min_recall: float,
        rng: np.random.Generator,
    ) -> bool:
        self.walks, found = [], np.zeros(len(copies), bool)
        while len(self.walks) < _MAX_WALKS and found.mean() < min_recall:
            self.walks.append(RandomWalk(self.reach, rng))
            item_keys = np.sort(self._trial_keys(items, 1)[0], axis=None)
            query_keys, trial_ids = self._trial_keys(copies, self.stride)
            collides = (
                item_keys.take(item_keys.searchsorted(query_keys), mode="clip")
                == query_keys
            )
            found[trial_ids[collides.any(axis=0)]] = True
        self.recall = float(found.mean())
        return self.recall >= min_recall or self.reach == 1


class WindowIndex:
    """An LSH index over the windows at every offset of items that share a sampling plan."""

    def __init__(self, items: list[bytes], max_edits: list[int], plan: SamplingPlan):
        self.items, self.allowed = items, max_edits
        self.walks = plan.walks
        self.reach = plan.reach
        self.stride = plan.stride
        data, offsets = arrays.as_bytes(pa.array(items, pa.binary()))
        starts, item_idx = _sliding_windows(offsets, self.reach, 1)
        keys = np.concatenate([walk.keys(data, starts) for walk in self.walks]).ravel()
        item_idx = np.tile(item_idx.astype(np.int32), plan.tables)[
            np.argsort(keys, kind="stable")
        ]
        keys.sort()
        is_new = np.append(
            True, (keys[1:] != keys[:-1]) | (item_idx[1:] != item_idx[:-1])
        )
        self.keys = keys[is_new]
        self.item_at = item_idx[is_new]

        slot_bits = (max(_SLOTS_PER_KEY * len(self.keys), _MIN_SLOTS) - 1).bit_length()
        self.screen = np.zeros(1 << slot_bits, bool)
        self.to_slot = np.uint64(64 - slot_bits)
        self.screen[self.keys >> self.to_slot] = True

    def _collisions(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (item, window) index pairs that share a key, in ascending order."""
        pairs = []
        for walk in self.walks:
            keys = walk.keys(data, starts).ravel()
            slots = (keys >> self.to_slot).view(np.int64)
            candidates = np.flatnonzero(self.screen.take(slots))
            candidates = candidates[np.argsort(keys[candidates])]
            first = self.keys.searchsorted(keys[candidates])
            is_hit = self.keys.take(first, mode="clip") == keys[candidates]
            candidates = candidates[is_hit]
            first = first[is_hit]
            counts = self.keys.searchsorted(keys[candidates], "right") - first
            item_idx = self.item_at[arrays.concat_ranges(first, counts)].astype(
                np.int64
            )
            pairs.append(
                item_idx * len(starts) + np.repeat(candidates % len(starts), counts)
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(starts))

    def search(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for verified matches in normalised texts.

        Every item-sized span around a colliding window is a candidate. Overlapping candidates
        are merged and verified in a single pass.
        """
        starts, window_to_text = _sliding_windows(offsets, self.reach, self.stride)
        item_idx, window_idx = self._collisions(data, starts)
        text_idx = window_to_text[window_idx]
        start = starts[window_idx]
        pad = np.array(
            [len(self.items[i]) + self.allowed[i] for i in item_idx.tolist()], np.int64
        )
        left = np.maximum(start - pad, offsets[text_idx])
        right = np.minimum(start + self.reach + pad, offsets[text_idx + 1])
        is_boundary = np.ones(len(item_idx) + 1, bool)
        is_boundary[1:-1] = (np.diff(item_idx) != 0) | (left[1:] >= right[:-1])
        for first, stop in pairwise(np.flatnonzero(is_boundary).tolist()):
            candidate = int(item_idx[first])
            region = data[left[first] : right[stop - 1]].tobytes()
            distance = _verify_match(
                self.items[candidate], self.allowed[candidate], region
            )
            if distance is not None:
                yield int(text_idx[first]), candidate, distance


def choose_window_size(length: int) -> int:
    """Return the largest power-of-two window size suitable for an item of ``length`` bytes."""
    return min(1 << (2 * (length + 1) // 3).bit_length() - 1, MAX_WINDOW_BYTES)
