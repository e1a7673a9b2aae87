"""SentencePiece vocabulary and kernels for token counting, encoding and decoding.

Pieces use a plain space in place of the word boundary marker. Pre-tokenisation prepends one space
to a text and splits it into *pre-tokens* at every position that no vocabulary piece can span.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from doorstep.llm.kernels import arrays

WORD_MARK = "▁"

# Serialised protobuf `normalizer_spec { add_dummy_prefix: false }`; append to a model to override.
_NO_DUMMY_PREFIX_SPEC = b"\x1a\x02\x18\x00"

# Maximum size of each per-task LRU cache in the Viterbi search.
_MAX_CACHE_ENTRIES = 1 << 18


@dataclass
class Vocabulary:
    """Vocabulary of a SentencePiece model with identity normalisation and byte fallback."""

    model: bytes
    spellings: list[bytes]
    """Byte sequence for each token id; empty for control ids."""
    piece_ids: dict[str, int]
    byte_ids: list[int]
    log_probs: np.ndarray
    """Natural log of each token id's segmentation weight."""
    is_bpe: bool

    def __getstate__(self) -> dict:
        """Pickle only the dataclass fields; tasks recompute the cached properties."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def merger(self) -> sentencepiece.SentencePieceProcessor:
        """Native encoder with the dummy prefix disabled, since pre-tokenisation already adds it."""
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.model + _NO_DUMMY_PREFIX_SPEC
        )

    @cached_property
    def _may_join(self) -> np.ndarray:
        """Lookup table of byte pairs that can be adjacent within a piece or UTF-8 character."""
        data, offsets = arrays.as_bytes(pa.array(self.spellings, pa.binary()))
        same_piece = np.diff(arrays.segment_ids(offsets)) == 0
        table = np.zeros((256, 256), bool)
        table[data[:-1][same_piece], data[1:][same_piece]] = True
        table[:, 0x80:0xC0] = True
        return table

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens and per-text offsets. Empty texts have no pre-tokens."""
        data, offsets = arrays.as_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], arrays.SPACE)
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.as_texts(data, boundaries), np.searchsorted(boundaries, offsets)


def count_tokens(
    vocabulary: Vocabulary, single_token_words: pa.Array, texts: pa.Array
) -> list[np.ndarray]:
    """Return each text's token count and number of pre-tokens found in ``single_token_words``."""
    words, offsets = vocabulary.marked_words(
        pc.replace_substring(texts, WORD_MARK, " ")
    )
    encoded = words.dictionary_encode()
    is_hit = pc.is_in(encoded.dictionary, single_token_words).to_numpy(
        zero_copy_only=False
    )
    misses = encoded.dictionary.filter(~is_hit).to_numpy(zero_copy_only=False)
    counts = np.ones(len(is_hit), np.int64)
    counts[~is_hit] = [
        len(ids) for ids in vocabulary.merger.encode(list(misses), num_threads=1)
    ]
    codes = encoded.indices.to_numpy()
    return [
        arrays.segment_sums(counts[codes], offsets),
        arrays.segment_sums(is_hit[codes], offsets),
    ]


@dataclass
class Viterbi:
    """Viterbi segmenter for batches of words that scores each distinct prefix once."""

    vocabulary: Vocabulary

    def _ids(self, piece: str) -> list[int]:
        if piece in self.vocabulary.piece_ids:
            return [self.vocabulary.piece_ids[piece]]
        return [self.vocabulary.byte_ids[byte] for byte in piece.encode()]

    @cached_property
    def _read(self) -> Callable[[str], tuple[str, list[tuple]]]:
        """Cached lookup from a prefix's tail to its longest extendable suffix and lattice edges.

        Each edge is ``(length, score, piece, reversed ids)`` for a piece ending at that position.
        """
        piece_ids = self.vocabulary.piece_ids
        scores = self.vocabulary.log_probs.tolist()
        prefixes = {piece[:end] for piece in piece_ids for end in range(len(piece))}

        @lru_cache(_MAX_CACHE_ENTRIES)
        def build_edge(piece: str) -> tuple:
            ids = self._ids(piece)
            return len(piece), scores[ids[0]], piece, ids[::-1]

        @lru_cache(_MAX_CACHE_ENTRIES)
        def match_suffixes(tail: str) -> tuple[str, list[tuple]]:
            suffixes = [tail[start:] for start in range(len(tail) + 1)]
            edges = [
                build_edge(suffix)
                for suffix in suffixes
                if suffix in piece_ids or len(suffix) == 1
            ]
            return next(suffix for suffix in suffixes if suffix in prefixes), edges

        return match_suffixes

    @cached_property
    def _stay_apart(self) -> Callable[[str, str], bool]:
        """Cached check that BPE encodes two concatenated pieces as those same two pieces.

        A segmentation matches the BPE output if and only if this holds for every adjacent pair.
        Byte-fallback characters never merge, so they are ignored.
        """
        piece_ids = self.vocabulary.piece_ids
        bpe_encode = self.vocabulary.merger.encode

        @lru_cache(_MAX_CACHE_ENTRIES)
        def is_valid_pair(*pair: str) -> bool:
            known_pieces = [piece for piece in pair if piece in piece_ids]
            return bpe_encode("".join(known_pieces)) == [
                piece_ids[piece] for piece in known_pieces
            ]

        return is_valid_pair

    def segment(self, sorted_words: Iterable[str]) -> pa.Array:
        """Return the token ids of each word, with the words in reverse input order.

        Iterating over sorted words is a depth-first traversal of their trie. ``path`` holds the
        forward score, tail, last edge and backpointer of each node from the root down. For each
        word it is truncated to the common prefix and then extended. With BPE, only one incoming
        edge per node is compatible with its predecessor, so the search stops at the first match.
        """
        match_suffixes = self._read
        is_valid_pair = self._stay_apart
        is_bpe = self.vocabulary.is_bpe
        path = [(0.0, "", (0, 0.0, "", []), None)]
        prev_word = ""
        reversed_ids, lengths = [], []
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            tail = path[-1][1]
            for char in word[prefix_len:]:
                (tail, edges), best = match_suffixes(tail + char), None
                for edge in edges:
                    prev_node = path[-edge[0]]
                    if is_bpe and not is_valid_pair(prev_node[2][2], edge[2]):
                        continue
                    if best is None or prev_node[0] + edge[1] > best[0]:
                        best = (prev_node[0] + edge[1], tail, edge, prev_node)
                    if is_bpe:
                        break
                path.append(best)
            node, start = path[-1], len(reversed_ids)
            while node:
                reversed_ids += node[2][3]
                node = node[3]
            lengths.append(len(reversed_ids) - start)
            prev_word = word
        ids = np.array(reversed_ids[::-1], np.int32)
        return arrays.as_lists(ids, arrays.lengths_to_offsets(lengths[::-1]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, offsets = self.vocabulary.marked_words(texts)
        encoded = words.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        segmented = self.segment(
            encoded.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        ids_per_word = segmented.take(np.argsort(order.to_numpy()[::-1])).take(
            encoded.indices
        )
        return arrays.as_lists(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )


def decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each id list to text, skipping ids with no bytes. Null lists give empty strings."""
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    offsets = arrays.lengths_to_offsets(
        pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
    )
    parts = arrays.as_lists(pc.fill_null(token_bytes.take(valid_ids), b""), offsets)
    joined = pc.binary_join(parts, b"").to_pylist()
    return pa.array(
        [text.decode(errors="replace").removeprefix(" ") for text in joined], pa.utf8()
    )
