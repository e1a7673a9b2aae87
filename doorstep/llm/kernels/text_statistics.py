"""Language-independent features for text quality scoring."""

import string

import numpy as np
import pyarrow as pa

from doorstep.llm.kernels import arrays, shingles

# Unlisted ASCII bytes count as symbols, and non-ASCII bytes count as lowercase letters.
_BYTE_KINDS = {
    "small_letters": string.ascii_lowercase,
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\v\f\r",
    "line_breaks": "\n",
    "punctuation": ".,:;'\"()-",
    "exclamations": "!?",
    "symbols": "",
}
_KIND = {name: index for index, name in enumerate(_BYTE_KINDS)}

FEATURE_NAMES = (
    *_BYTE_KINDS,
    "words_starting_with_symbol",
    "words_ending_with_symbol",
    "words_repeated_at_once",
    "repeated_word_triples",
    "word_length",
)


def _build_byte_kind_table() -> np.ndarray:
    table = np.where(np.arange(256) < 128, _KIND["symbols"], _KIND["small_letters"])
    for name, chars in _BYTE_KINDS.items():
        table[list(chars.encode())] = _KIND[name]
    return table.astype(np.uint8)


def compute_text_features(texts: pa.Array) -> pa.Array:
    """Return each text's feature vector in :data:`FEATURE_NAMES` order, or null if it has no words.

    All features but the last are square roots of ratios, to amplify small amounts of noise.
    """
    data, offsets = arrays.as_bytes(texts)
    kinds = _build_byte_kind_table()[data]
    words = arrays.find_words(texts)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    byte_stats = np.bincount(
        arrays.segment_ids(offsets) * len(_KIND) + kinds,
        minlength=len(texts) * len(_KIND),
    ).reshape(len(texts), len(_KIND))

    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[words.offsets] = False
    n_distinct_trigrams = np.diff(shingles.shingle_sets(hashes, words.offsets, 3)[1])
    word_stats = np.column_stack(
        [
            arrays.segment_sums(
                kinds[words.starts] >= _KIND["exclamations"], words.offsets
            ),
            arrays.segment_sums(
                kinds[words.ends - 1] >= _KIND["exclamations"], words.offsets
            ),
            arrays.segment_sums(repeats_previous[:-1], words.offsets),
            np.maximum(n_words - 2 - n_distinct_trigrams, 0),
        ]
    )
    size = np.maximum(np.diff(offsets), 1)[:, None]
    count = np.maximum(n_words, 1)[:, None]
    features = np.hstack(
        [
            np.sqrt(byte_stats / size),
            np.sqrt(word_stats / count),
            np.log10(size / count),
        ]
    )
    bounds = pa.array(np.arange(len(texts) + 1) * len(FEATURE_NAMES), pa.int32())
    return pa.ListArray.from_arrays(
        bounds, features.ravel(), mask=pa.array(n_words == 0)
    )
