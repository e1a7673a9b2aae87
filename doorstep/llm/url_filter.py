"""Rule-based URL filtering, with a fallback classifier for URLs that match no rule.

One character-level Markov model is trained on the URLs the rules accept and another on those they
reject. All URL processing uses DataFrame expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.frames import ascii_lower, sanitise_text
from doorstep.llm.logistic import fit_logistic
from doorstep.operators.skew import join_lookup
from doorstep.sources.scratch import materialise

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CLASSES = {"accepted": "accepted", "rejected": "NOT accepted"}

# URLs are padded with the STX (start of text) and ETX (end of text) control characters.
_START, _END = "\x02", "\x03"

# Uniform character probability that the order-zero model backs off to.
_UNSEEN_CHAR_PROBABILITY = 1 / 256

# One in this many labelled URLs is held out from training for calibration.
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """Allows or blocks the paths that start with ``path`` on ``host`` and its subdomains."""

    host: str
    path: str
    allow: bool


def _matches_rule(rule: Rule) -> Column:
    matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
    return matches_host & F.col("path").startswith(rule.path)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the longest matching ``rule`` per row.

    ``accepted`` is that rule's verdict, or null if none matches. Block rules win length ties.
    """
    url = sanitise_text("url")
    parsed_urls = pages.select(
        "page_id",
        url.alias("url"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.allow, rule)
    )
    rule_names = (
        F.when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    )
    verdicts = (F.when(_matches_rule(rule), rule.allow) for rule in sorted_rules)
    return parsed_urls.select(
        "*",
        F.coalesce(*rule_names, F.lit(None).cast("string")).alias("rule"),
        F.coalesce(*verdicts, F.lit(None).cast("boolean")).alias("accepted"),
    )


def _explode_ngrams(order: int) -> Column:
    """Explode the padded URL into character n-grams of length ``order + 1``.

    Emits one row per character and one for the end marker. Digits are normalised to zero because
    specific page numbers do not generalise to other URLs.
    """
    normalised = F.translate(ascii_lower(F.col("url")), "123456789", "0" * 9)
    padded = F.concat(F.lit(_START * order), normalised, F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )


def _witten_bell_terms(counts: str) -> Column:
    """Compute Witten-Bell smoothing terms, where ``p = seen + escape * lower_order_p``."""
    context_window = Window.partitionBy(F.expr("left(suffix, length(suffix) - 1)"))
    n_distinct_chars = F.count_if(F.col(counts) > 0).over(context_window)
    denominator = F.sum(counts).over(context_window) + n_distinct_chars
    return F.struct(
        F.coalesce(F.try_divide(counts, denominator), F.lit(0.0)).alias("seen"),
        F.coalesce(F.try_divide(n_distinct_chars, denominator), F.lit(1.0)).alias(
            "escape"
        ),
    ).alias(counts)


def _ngram_log_ratios(urls: DataFrame, is_training: Column, order: int) -> DataFrame:
    """Compute the accepted-to-rejected log probability ratio of each n-gram's last character."""
    ngram_counts = urls.select(
        _explode_ngrams(order).alias("gram"), "accepted", is_training.alias("trains")
    )
    ngram_counts = ngram_counts.groupBy("gram").agg(
        *(
            F.expr(f"count_if(trains AND {condition})").alias(label)
            for label, condition in _CLASSES.items()
        ),
        F.count("*").alias("key_rows"),
    )
    suffix_array = F.array(
        *(F.right("gram", F.lit(length + 1)) for length in range(order + 1))
    )
    suffixes = materialise(ngram_counts).withColumn("suffix", F.explode(suffix_array))
    terms = F.struct(
        F.length("suffix").alias("length"), *map(_witten_bell_terms, _CLASSES)
    )
    suffix_terms = (
        suffixes.groupBy("suffix")
        .agg(
            *(F.sum(label).alias(label) for label in _CLASSES),
            F.count("*").alias("key_rows"),
        )
        .select("suffix", "key_rows", terms.alias("terms"))
    )

    def log_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, term: Column) -> Column:
            return term[label]["seen"] + term[label]["escape"] * lower_order_prob

        return F.log(F.aggregate("terms", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate))

    log_ratio = log_probability("accepted") - log_probability("rejected")
    return (
        join_lookup(
            suffixes.drop(*_CLASSES), suffix_terms, ["suffix"], spread_by=["gram"]
        )
        .groupBy("gram", "key_rows")
        .agg(F.sort_array(F.collect_list("terms")).alias("terms"))
        .select("gram", "key_rows", log_ratio.alias("log_ratio"))
    )


def log_likelihood_ratios(
    urls: DataFrame, is_training: Column, order: int
) -> DataFrame:
    """Add ``log_ratio``, the mean per-character log-likelihood ratio of accepted to rejected.

    The models interpolate all orders up to ``order``. They are trained on the ``url`` of rows where
    ``is_training`` is true and ``accepted`` is not null.
    """
    urls = materialise(urls.withColumn("row", F.monotonically_increasing_id()))
    ngrams = urls.select("row", _explode_ngrams(order).alias("gram"))
    scored_ngrams = join_lookup(
        ngrams, _ngram_log_ratios(urls, is_training, order), ["gram"], spread_by=["row"]
    )
    mean_log_ratios = scored_ngrams.groupBy("row").agg(
        F.avg("log_ratio").alias("log_ratio")
    )
    return urls.join(mean_log_ratios, "row").drop("row")


def _calibrated_probability(held_out: DataFrame) -> Column:
    """Convert ``log_ratio`` to an acceptance probability using Platt scaling on a histogram."""
    bins = held_out.groupBy(F.round("log_ratio", 3), "accepted").count().collect()
    log_ratios, labels, counts = np.array(bins, float).reshape(-1, 3).T
    slope, intercept = 1.0, 0.0
    if len(set(labels)) == 2:
        features = np.column_stack([log_ratios, np.ones_like(log_ratios)])
        slope, intercept = fit_logistic(
            features, labels, counts, 0.1, np.array([slope, intercept])
        )
    return 1 / (1 + F.exp(-(float(slope) * F.col("log_ratio") + float(intercept))))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 5,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model scores for each row.

    The matching rule sets the verdict, ``allow`` or ``block``. If no rule matches, a URL is allowed
    when ``allow_probability`` is at least ``min_probability``. That probability is ``log_ratio``
    calibrated on held-out, rule-labelled URLs. Unless the holdout contains both classes, a log
    ratio of zero maps to 0.5, so by default everything is allowed when no URL matches a rule.

    Null URLs are treated as empty, and URLs without ``://`` get an empty host and path; both are
    still classified. Long URLs are not truncated. Null ids and duplicate rows are preserved, other
    columns are dropped, and empty input returns no rows.
    """
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    scored_urls = materialise(
        log_likelihood_ratios(apply_rules(pages, rules), ~is_held_out, order)
    )
    probability = _calibrated_probability(
        scored_urls.filter(is_held_out & F.col("accepted").isNotNull())
    )
    is_allowed = F.coalesce("accepted", probability >= min_probability)
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
        "log_ratio",
        probability.alias("allow_probability"),
    )
