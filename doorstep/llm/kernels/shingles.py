"""Kernels for word shingling and pairwise Jaccard comparison within a tile."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from doorstep.llm.kernels import arrays

# Minimum number of bitmap bits per shingle in the tile's largest set.
_BITS_PER_SHINGLE = 4


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's sorted, distinct shingle hashes and their offsets from word hashes.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    n_words = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    windows = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows = (windows + padded[shift : shift + len(windows)]) * arrays.MULTIPLIERS[
            0
        ]
        windows ^= windows >> np.uint64(29)
    counts = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    starts = offsets[:-1] + (width - 1) * np.arange(len(n_words))
    shingles = windows[arrays.concat_ranges(starts, counts)]
    bounds = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], arrays.lengths_to_offsets(
        arrays.segment_sums(is_new[:-1], bounds)
    )


def _shingle_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.find_words(texts)
    return shingle_sets(words.hashes(), words.offsets, width)


def sizes_and_shingles(texts: pa.Array, width: int, fraction: float) -> list:
    """Return each text's set size and its shingles in the lowest ``fraction`` of the hash space."""
    shingles, offsets = _shingle_texts(texts, width)
    is_sampled = shingles <= np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    sample_offsets = arrays.lengths_to_offsets(arrays.segment_sums(is_sampled, offsets))
    return [
        np.diff(offsets),
        arrays.as_lists(shingles[is_sampled].view(np.int64), sample_offsets),
    ]


def build_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap per set: a row of 64-bit words in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two rows is a lower bound
    on the size of the sets' symmetric difference.
    """
    n_words = int(np.diff(offsets).max()) * _BITS_PER_SHINGLE // 64 + 1
    word_index = ((shingles >> np.uint64(6)) % np.uint64(n_words)).astype(np.int64)
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    bit_mask = np.uint64(1) << (shingles & np.uint64(63))
    np.bitwise_xor.at(
        bitmaps, arrays.segment_ids(offsets) * n_words + word_index, bit_mask
    )
    return bitmaps.reshape(-1, n_words)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def merge_labels(
    texts: pa.Array, labels: np.ndarray, width: int, threshold_pct: int
) -> np.ndarray:
    """Assign each text the minimum label in its connected component.

    Texts are connected by equal labels or a Jaccard similarity of at least ``threshold_pct``
    percent. The exact intersection is computed only for pairs that are not yet connected and pass
    both the size and bitmap filters. Every text must contain at least one word.
    """
    shingles, offsets = _shingle_texts(texts, width)
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    signatures = build_bitmaps(shingles, offsets)
    labels = labels.copy()
    for i, size in enumerate(sizes):
        min_overlap = -(-threshold_pct * (sizes[:i] + size) // (100 + threshold_pct))
        passes_size_filter = np.minimum(sizes[:i], size) >= min_overlap
        eligible = np.flatnonzero(passes_size_filter & (labels[:i] != labels[i]))
        hamming = np.bitwise_count(signatures[eligible] ^ signatures[i]).sum(
            1, np.int64
        )
        candidates = eligible[
            (sizes[eligible] + size - hamming) // 2 >= min_overlap[eligible]
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if _intersection_size(sets[i], sets[j]) >= min_overlap[j]:
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
                candidates = candidates[labels[candidates] != low]
    return labels
