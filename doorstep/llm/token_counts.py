"""Exact BPE token counts, with a fast path for single-token words."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.frames import BATCH_BYTES, map_texts, sanitise_text
from doorstep.llm.kernels import pieces


def find_self_encoding_pieces(vocabulary: pieces.Vocabulary) -> list[str]:
    """Return the pieces that, in isolation, encode to exactly their own token id.

    Vocabulary membership is not enough: earlier merges may segment a piece differently.
    """
    piece_texts = list(vocabulary.piece_ids)
    encoded = vocabulary.merger.encode(piece_texts, num_threads=1)
    return [
        piece
        for piece, ids in zip(piece_texts, encoded)
        if ids == [vocabulary.piece_ids[piece]]
    ]


def count_tokens(docs: DataFrame, vocabulary: pieces.Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` (lookup hits) for each row.

    Texts are split at boundaries no piece can cross, so segments encode independently. Segments in
    :func:`find_self_encoding_pieces` count as one token; the rest are BPE-encoded, once per
    distinct segment per batch. Counts match SentencePiece without BOS and EOS tokens. No shuffle
    is required.

    Null and empty texts have no tokens, and long texts are not truncated. Null ids and duplicate
    rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    self_encoding_pieces = pa.array(
        find_self_encoding_pieces(vocabulary), pa.large_string()
    )
    n_bytes = F.octet_length(sanitise_text()).cast("long")
    return map_texts(
        docs.select("doc_id", n_bytes.alias("n_bytes"), "text"),
        lambda texts: pieces.count_tokens(vocabulary, self_encoding_pieces, texts),
        "n_tokens long, n_whole long",
        chunk_bytes=BATCH_BYTES,
    )
