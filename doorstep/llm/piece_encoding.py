"""SentencePiece encoding and decoding. Encoding shares Viterbi state across common prefixes."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from doorstep.llm.frames import BATCH_BYTES, limit_arrow_batch_size, map_texts
from doorstep.llm.kernels import pieces


def encode(
    docs: DataFrame, vocabulary: pieces.Vocabulary, *, verify: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row, without BOS or EOS tokens.

    Each batch's distinct pre-tokens are sorted and traversed depth-first as a trie, so the forward
    score is computed once per distinct prefix. Unigram models take the highest-scoring path,
    breaking ties by the longer final piece. For BPE models the search allows only adjacent pieces
    that the merge rules keep separate, which reproduces the model's native ids.

    ``verify`` adds a ``round_trip`` column indicating whether decoding restores the text. Encoding
    is lossless: a literal word boundary marker (U+2581) is encoded as bytes, not as a space.

    Null and empty texts produce no tokens, and long texts are not truncated. Null ids and duplicate
    rows are preserved, other columns are dropped, and empty input returns no rows. No shuffle is
    required.
    """
    encoder = pieces.Viterbi(vocabulary)
    token_bytes = pa.array(vocabulary.spellings, pa.binary())

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        checks = [pc.equal(pieces.decode(token_bytes, ids), texts)] if verify else []
        return [ids, ids.value_lengths(), *checks]

    fields = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return map_texts(
        docs.select("doc_id", "text"), encode_batch, fields, chunk_bytes=BATCH_BYTES
    )


def decode(encoded: DataFrame, vocabulary: pieces.Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string. Control, null and out-of-vocabulary ids are skipped,
    and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    token_bytes = pa.array(vocabulary.spellings, pa.binary())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pieces.decode(token_bytes, batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    schema = StructType([encoded.schema["doc_id"], StructField("text", StringType())])
    return encoded.select("doc_id", "token_ids").mapInArrow(decode_batches, schema)
