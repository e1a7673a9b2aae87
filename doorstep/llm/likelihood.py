"""Text likelihood under a subword unigram model, marginalised over all segmentations.

The model samples pieces independently until it emits end-of-sequence (EOS). A text is treated as
a sequence of ASCII-lowercased words, and its probability is the sum over all piece sequences that
produce them. A word unigram model with add-one smoothing is also scored as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.frames import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_texts,
    sanitise_text,
)
from doorstep.llm.kernels import arrays, lattice, pieces
from doorstep.sources.scratch import materialise

# Number of most frequent short words whose counts are shipped to each task (at most 8 MB).
# Any other short word is at most 1/COMMON_WORDS of the training text, so it cannot skew the join.
COMMON_WORDS = 200_000
_MAX_COMMON_WORD_BYTES = 28

# Only words occurring at least once per this many tokens are ranked, so a single task sorts at
# most this many rows.
_MAX_RANKED_WORDS = 4_000_000

# Prior probability of EOS, which has no score in the vocabulary.
_PRIOR_END = 1e-3

# Total pseudo-count given to the vocabulary's original weights during adaptation.
_PRIOR_PIECES = 1_000.0


@dataclass(frozen=True)
class LatticeModel:
    """Piece log probabilities (natural log, EOS last) and word counts for the baseline model."""

    trie: lattice.PieceTrie
    vocabulary_log_probs: np.ndarray
    log_probs: np.ndarray
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int


def piece_weights(vocabulary: pieces.Vocabulary) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct pieces as bytes, and their log probabilities followed by that of EOS."""
    token_ids = [*vocabulary.byte_ids, *vocabulary.piece_ids.values()]
    scores = {
        vocabulary.spellings[token_id]: vocabulary.log_probs[token_id]
        for token_id in token_ids
    }
    weights = np.exp(list(scores.values()))
    return list(scores), np.log(
        [*(weights * (1 - _PRIOR_END) / weights.sum()), _PRIOR_END]
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = arrays.find_words(batch["text"])
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {"word": words.distinct.cast(pa.utf8()), "uses": counts}
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitise_text().alias("text"))
    partial_counts = texts.mapInArrow(count_per_batch, "word string, uses long")
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _expected_piece_counts(
    words: DataFrame, trie: lattice.PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    def count_per_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_probs))
        for batch in batches:
            counts += lattice.expected_uses(
                trie, batch["word"], batch["uses"].to_numpy(), log_probs
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = np.zeros(len(log_probs))
    partial_counts = words.mapInArrow(count_per_partition, "piece long, uses double")
    for piece, count in partial_counts.groupBy("piece").sum("uses").collect():
        totals[piece] = count
    return totals


def fit_model(
    train_docs: DataFrame, vocabulary: pieces.Vocabulary, n_iter: int = 2
) -> LatticeModel:
    """Count the words in ``train_docs`` and adapt the vocabulary's weights to them.

    The set of pieces is fixed. Each of ``n_iter`` expectation-maximisation (EM) iterations
    reweights the pieces by their expected counts in the training words' lattices. With no
    iterations or no texts, the original scores are kept. Duplicate rows count once per occurrence.
    """
    token_bytes, prior = piece_weights(vocabulary)
    trie = lattice.PieceTrie(token_bytes)
    word_counts = materialise(_count_words(train_docs))
    n_texts = train_docs.count()
    n_words, n_distinct = word_counts.selectExpr(
        "nvl(sum(uses), 0)", "count(*)"
    ).first()
    log_probs = prior
    for _ in range(n_iter):
        counts = _expected_piece_counts(
            word_counts, trie, log_probs
        ) + _PRIOR_PIECES * np.exp(prior)
        counts[-1] += n_texts
        log_probs = np.log(counts / counts.sum())
    return LatticeModel(
        trie,
        prior,
        log_probs,
        word_counts,
        n_texts,
        n_words + n_texts,
        n_distinct + min(n_texts, 1),
    )


def _score_map_side(docs: DataFrame, model: LatticeModel) -> DataFrame:
    """Compute the terms that need no join: lattice scores and baseline sums over common words."""
    common = (
        model.word_counts.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
        .filter(F.col("uses") >= model.n_tokens / _MAX_RANKED_WORDS)
        .orderBy(F.desc("uses"), "word")
        .limit(COMMON_WORDS)
    )
    common = materialise(common).toArrow()
    trie = model.trie
    weight_sets = [model.log_probs, model.vocabulary_log_probs]

    def score_batch(texts: pa.Array) -> list:
        distinct, codes, _, _, offsets = arrays.find_words(texts)
        word_log_probs = lattice.word_log_probs(trie, distinct, weight_sets)
        scores = [
            (arrays.segment_sums(log_probs[codes], offsets) + weights[-1])
            / math.log(10)
            for log_probs, weights in zip(word_log_probs, weight_sets)
        ]
        counts = (
            common["uses"]
            .take(pc.index_in(distinct, common["word"]))
            .fill_null(0)
            .to_numpy()
        )
        is_rare = (counts == 0)[codes]
        n_rare = arrays.segment_sums(is_rare, offsets)
        rare_words = arrays.as_lists(
            distinct.take(codes[is_rare]), arrays.lengths_to_offsets(n_rare)
        )
        common_sum = arrays.segment_sums(np.log10(counts + 1)[codes], offsets)
        return [
            *scores,
            np.diff(offsets),
            np.diff(offsets) - n_rare,
            common_sum,
            rare_words,
        ]

    fields = (
        "score double, vocabulary_score double, n_words long,"
        " n_common long, common_sum double, rare_words array<string>"
    )
    return map_texts(
        docs.select("doc_id", "text"), score_batch, fields, chunk_bytes=BATCH_BYTES
    )


def score_texts(docs: DataFrame, model: LatticeModel) -> DataFrame:
    """Return each row's ``doc_id`` and three log10 probabilities of its words followed by EOS.

    ``score`` is the marginal over all segmentations, computed by the forward algorithm in log
    space. ``vocabulary_score`` is the same marginal under the unadapted weights. ``base_score``
    comes from the add-one word model trained on ``train_tokens`` tokens; ``n_known`` of the text's
    ``n_tokens`` were seen in training. Texts are never shuffled; only their rare words are, to
    join with the word counts.

    Null and empty texts are scored as EOS alone, and long texts are not truncated. Null ids and
    duplicate rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    scored = _score_map_side(docs, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialise(scored)
    rare_word_stats = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.expr("sum(log10(uses + 1)) AS rare_sum"))
    )
    n_tokens = F.col("n_words") + 1
    log_numerator = F.expr("common_sum + nvl(rare_sum, 0)") + math.log10(
        model.n_texts + 1
    )
    log_denominator = math.log10(model.n_tokens + model.n_distinct_tokens + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.expr("n_common + nvl(n_rare, 0)") + min(model.n_texts, 1)).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * log_denominator).alias("base_score"),
        "score",
        "vocabulary_score",
    )
