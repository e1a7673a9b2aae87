"""Convert Arrow text columns to byte-level and word-level NumPy arrays.

Ragged data is stored flat with ``offsets``: segment ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

# Odd 64-bit multipliers for combining hashes, taken from the SplitMix64 generator.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning zero for empty segments."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`as_bytes`."""
    buffers = map(pa.py_buffer, (offsets, data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Return slices of whole texts, each within ``max_bytes`` excluding its last text."""
    starts = as_bytes(texts)[1][:-1] + np.arange(len(texts))
    split_points = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch, split on ASCII whitespace with A-Z lowercased."""

    distinct: pa.Array
    codes: np.ndarray
    """Index of each word in ``distinct``."""
    starts: np.ndarray
    ends: np.ndarray
    """Start and end offsets of each word in the flat byte array."""
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]


def find_words(texts: pa.Array) -> Words:
    """Split texts into :class:`Words`."""
    data, offsets = as_bytes(pc.ascii_lower(texts))
    non_space = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = non_space[:-1] & non_space[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(non_space & ~continues_word[:-1])
    ends = np.flatnonzero(non_space & ~continues_word[1:]) + 1
    encoded = as_texts(
        data[non_space], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return Words(
        encoded.dictionary, codes, starts, ends, np.searchsorted(starts, offsets)
    )
