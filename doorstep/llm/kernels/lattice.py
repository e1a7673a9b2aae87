"""Subword segmentation lattices and forward-backward sums over their paths."""

import numpy as np
import pandas as pd
import pyarrow as pa

from doorstep.llm.kernels import arrays

# Approximate number of word bytes per lattice. Each byte adds a few edges.
_LATTICE_BYTES = 1 << 17


class PieceTrie:
    """A trie for finding all pieces in a byte sequence. ``pieces`` must include all 256 bytes."""

    def __init__(self, pieces: list[bytes]):
        children, node_to_piece = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            node_to_piece[node] = piece_id
        self._children = pd.Index(list(children))
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(children))]
        )

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and piece ids of all matches with ``end <= limits[start]``."""
        start = end = np.arange(len(data))
        node, matches = np.full(len(data), -1), []
        while len(start) or not matches:
            node = self._children.get_indexer(node * 256 + data[end])
            end = end + 1
            piece_ids = self._piece_at[node]
            terminal = np.flatnonzero((node >= 0) & (piece_ids >= 0))
            matches.append((start[terminal], end[terminal], piece_ids[terminal]))
            active = np.flatnonzero((node >= 0) & (end < limits[start]))
            start = start[active]
            end = end[active]
            node = node[active]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A lattice over space-prefixed words, with a state per byte boundary and an edge per piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = arrays.as_bytes(words)
        data = np.insert(data, offsets[:-1], arrays.SPACE)
        offsets = offsets + np.arange(len(offsets))
        byte_to_word = arrays.segment_ids(offsets)
        start, end, piece_ids = trie.occurrences(data, offsets[1:][byte_to_word])
        word_ids = byte_to_word[start]
        depth = start - offsets[word_ids]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        self.word = word_ids[order]
        self.piece = piece_ids[order]
        self.source, self.target = start[order] + self.word, end[order] + self.word
        # Edges that start at the same depth have distinct targets, so they are relaxed together.
        bounds = arrays.lengths_to_offsets(np.bincount(depth)).tolist()
        self.levels = list(map(slice, bounds, bounds[1:]))
        states = offsets + np.arange(len(offsets))
        self.first = states[:-1]
        self.last = states[1:] - 1
        self.size = states[-1]

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each state's forward log probability, marginalised over all incoming paths."""
        weight = log_probs[self.piece]
        alpha = np.full(self.size, -np.inf)
        alpha[self.first] = 0.0
        for level in self.levels:
            target = self.target[level]
            alpha[target] = np.logaddexp(
                alpha[target], alpha[self.source[level]] + weight[level]
            )
        return alpha

    def expected_uses(self, log_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        alpha = self.forward(log_probs)
        edge_counts = np.exp(
            alpha[self.source] + log_probs[self.piece] - alpha[self.target]
        )
        state_counts = np.zeros(self.size)
        state_counts[self.last] = counts
        for level in reversed(self.levels):
            edge_counts[level] *= state_counts[self.target[level]]
            np.add.at(state_counts, self.source[level], edge_counts[level])
        return np.bincount(self.piece, edge_counts, len(log_probs))


def word_log_probs(
    trie: PieceTrie, words: pa.Array, weight_sets: list[np.ndarray]
) -> np.ndarray:
    """Return each word's log probability over all segmentations, with one row per weight set."""
    results = []
    for chunk in arrays.chunk_slices(words, _LATTICE_BYTES):
        lattice = Lattice(trie, words[chunk])
        results.append(
            [lattice.forward(log_probs)[lattice.last] for log_probs in weight_sets]
        )
    return np.concatenate(results, axis=1)


def expected_uses(
    trie: PieceTrie, words: pa.Array, counts: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Compute :meth:`Lattice.expected_uses` in chunks to support any number of words."""
    return sum(
        Lattice(trie, words[chunk]).expected_uses(log_probs, counts[chunk])
        for chunk in arrays.chunk_slices(words, _LATTICE_BYTES)
    )
