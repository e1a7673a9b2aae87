"""Kernels for sentence splitting, span hashing and duplicate span removal."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.kernels import arrays

_SENTENCE_TERMINATORS = np.isin(np.arange(256), list(b".!?"))
_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))


class SpanConfig(NamedTuple):
    """Defines a span as the shortest sentence run meeting ``min_sentences`` and ``min_words``.

    Sentences longer than ``max_sentence_words`` are split into shorter ones.
    """

    min_sentences: int = 2
    min_words: int = 20
    max_sentence_words: int = 15

    @property
    def certain_words(self) -> int:
        """Passage length, in words, that guarantees duplicates share a span in any context.

        Duplicates reach a common boundary within one sentence length, and are then split
        identically for at least the maximum span length.
        """
        max_words = self.max_sentence_words
        return max_words + max(
            self.min_words + max_words, self.min_sentences * max_words + 1
        )


def _ends_sentence(data: np.ndarray, words: arrays.Words) -> np.ndarray:
    last = data[words.ends - 1]
    penultimate = data[np.maximum(words.ends - 2, words.starts)]
    is_end = _SENTENCE_TERMINATORS[last] | (
        _CLOSING_PUNCTUATION[last] & _SENTENCE_TERMINATORS[penultimate]
    )
    after_newline = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    line_starts = np.concatenate([after_newline, words.offsets])
    is_end[line_starts[line_starts > 0] - 1] = True
    return is_end


def _sliding_reduce(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    n_windows = len(values) - width + 1
    return reduce(op, (values[shift : shift + n_windows] for shift in range(width)))


def _split_long_sentences(
    is_end: np.ndarray, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Add a boundary at the minimum bigram hash of each ``width``-word window that lacks one.

    Boundaries depend only on nearby words (winnowing), so duplicate passages split identically.
    """
    bigram_hashes = (hashes + np.roll(hashes, -1) * arrays.MULTIPLIERS[0]) >> np.uint64(
        33
    )
    ranks = np.where(is_end, 0, bigram_hashes + 1).astype(np.uint32)
    window_mins = _sliding_reduce(np.minimum, np.pad(ranks, width - 1), width)
    return _sliding_reduce(np.maximum, window_mins, width) == ranks


def _hash_word_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Compute a polynomial hash, modulo 2^64, of each word range."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.pad(np.cumsum(hashes * powers), (1, 0))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(np.int64)


class Spans:
    """Sentences in a batch of texts, with the hashed span starting at each one where it fits."""

    def __init__(self, texts: pa.Array, config: SpanConfig):
        self.texts = texts
        self.words = arrays.find_words(texts)
        hashes = self.words.hashes()
        is_end = _ends_sentence(arrays.as_bytes(texts)[0], self.words)
        is_end = _split_long_sentences(is_end, hashes, config.max_sentence_words)
        self.word_bounds = np.pad(np.flatnonzero(is_end) + 1, (1, 0))
        self.offsets = np.searchsorted(self.word_bounds, self.words.offsets)

        text_ids = arrays.segment_ids(self.offsets)
        min_words_stop = np.searchsorted(
            self.word_bounds, self.word_bounds[:-1] + config.min_words
        )
        self.stop = np.maximum(
            min_words_stop, np.arange(len(text_ids)) + config.min_sentences
        )
        self.start = np.flatnonzero(self.stop <= self.offsets[1:][text_ids])
        self.text = text_ids[self.start]
        ranges = self.word_bounds[self.start], self.word_bounds[self.stop[self.start]]
        self.high, self.low = (
            _hash_word_ranges(hashes, *ranges, int(m)) for m in arrays.MULTIPLIERS
        )

    def distinct(self) -> pa.Array:
        """Return each span's first occurrence per text, as two hash halves and a sentence index."""
        columns = (
            self.high,
            self.low,
            (self.start - self.offsets[self.text]).astype(np.int32),
        )
        first_indices = np.sort(np.unique(self.high + self.text, return_index=True)[1])
        spans = pa.StructArray.from_arrays(
            [column[first_indices] for column in columns], ["high", "low", "sentence"]
        )
        counts = np.bincount(self.text[first_indices], minlength=len(self.texts))
        return arrays.as_lists(spans, arrays.lengths_to_offsets(counts))

    def remove_all_but(self, keep_starts: pa.Array) -> list:
        """Remove every span whose starting sentence index is not in its text's ``keep_starts``.

        Returns, per text, the remaining text, the original sentence count, and the numbers of
        sentences and characters removed.
        """
        bases = np.repeat(
            self.offsets[:-1], keep_starts.value_lengths().fill_null(0).to_numpy()
        )
        drop_starts = np.setdiff1d(self.start, bases + keep_starts.flatten().to_numpy())
        is_removed = np.zeros(len(self.stop), bool)
        is_removed[
            arrays.concat_ranges(drop_starts, self.stop[drop_starts] - drop_starts)
        ] = True

        # Sentences include trailing whitespace; a text's first also includes leading whitespace.
        data, text_bounds = arrays.as_bytes(self.texts)
        first_byte = self.words.starts[self.word_bounds[:-1]]
        has_words = np.diff(self.offsets) > 0
        first_byte[self.offsets[:-1][has_words]] = text_bounds[:-1][has_words]
        text_end = text_bounds[1:][arrays.segment_ids(self.offsets)]
        end_byte = np.minimum(np.append(first_byte[1:], len(data)), text_end)
        bytes_removed = (end_byte - first_byte) * is_removed
        cleaned_data = np.delete(data, arrays.concat_ranges(first_byte, bytes_removed))
        cleaned = arrays.as_texts(
            cleaned_data,
            text_bounds - arrays.lengths_to_offsets(bytes_removed)[self.offsets],
        )
        chars_removed = pc.subtract(pc.utf8_length(self.texts), pc.utf8_length(cleaned))
        return [
            cleaned,
            np.diff(self.offsets),
            arrays.segment_sums(is_removed, self.offsets),
            chars_removed,
        ]
