"""Passage-level deduplication using a sliding window of consecutive sentences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.frames import map_texts, row_key
from doorstep.llm.kernels.sentences import Spans, SpanConfig


def _first_occurrence_spans(keyed_docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Return, per ``key``, the start sentence indices of spans not seen in an earlier document.

    Only each span's first occurrence is needed. It is computed with ``min``, which is partially
    aggregated before the shuffle, so a passage found in most documents does not cause skew.
    """
    span_hashes = map_texts(
        keyed_docs,
        lambda texts: [Spans(texts, config).distinct()],
        "spans array<struct<high: long, low: long, sentence: int>>",
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "sentence")
    return (
        span_hashes.select("key.*", F.inline("spans"))
        .groupBy("high", "low")
        .agg(F.min(sort_key).alias("first"))
        .groupBy(F.struct("first.doc_id", "first.text_hash").alias("key"))
        .agg(F.collect_list("first.sentence").alias("originals"))
    )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence of each.

    Returns ``doc_id``, the remaining ``text``, ``n_sentences``, ``n_removed`` and
    ``removed_chars`` for each row.

    A sentence ends at the end of a line or at a word ending in ``.``, ``!`` or ``?``. A span starts
    at each sentence, with its length set by ``config``; the minimum word count protects short
    phrases that recur by chance. Spans are compared by a 128-bit hash of their words, ignoring
    ASCII case. The first occurrence is chosen by id, then position. Every sentence in a later
    occurrence is removed along with its trailing whitespace. A duplicate passage of
    ``config.certain_words`` words (50 by default) is always at least partly removed, even if it
    starts mid-sentence; sentences that also contain other text are kept.

    Null texts become empty strings, and long texts are not truncated. Null ids sort last, and texts
    with the same id are ordered by hash; duplicate rows tie and so get the same output. All rows
    are preserved, even if emptied. Other columns are dropped, and empty input returns no rows.
    """
    keyed_docs = docs.select(row_key().alias("key"), "text")
    joined_df = keyed_docs.join(
        _first_occurrence_spans(keyed_docs, config), "key", "left"
    )
    return map_texts(
        joined_df.select("key.doc_id", "text", "originals"),
        lambda texts, originals: Spans(texts, config).remove_all_but(originals),
        "text string, n_sentences long, n_removed long, removed_chars long",
        also_reads=["originals"],
    )
