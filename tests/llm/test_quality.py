"""Tests that the classifier learns to reject low-quality text from positive and unlabeled data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs, quality
from doorstep.llm.frames import is_held_out
from tests.comparing import assert_same_rows
from tests.llm.corpus import edge_case_rows, random_prose, random_words, words_of

GOOD, BAD = 700, 300


def _build_corpus():
    """Generate synthetic high-quality documents followed by low-quality ones."""
    rng = random.Random(7)
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} |",
        lambda w: f"{w} " * 9,
    ]
    noisy = (
        " ".join(map(rng.choice(corruptions), random_words(rng, 50)))
        for _ in range(BAD)
    )
    return list(
        enumerate(
            [*(random_prose(rng, rng.randint(20, 200)) for _ in range(GOOD)), *noisy]
        )
    )


@pytest.mark.parametrize("max_sample_rows", [150, 20_000])
def test_estimates_class_prior_and_drops_low_quality_documents(
    spark, frame, max_sample_rows
):
    docs = frame(_build_corpus())
    trusted = spark.range(0, GOOD, 2).toDF("doc_id")
    model = quality.fit_model(docs, trusted.union(trusted), max_sample_rows)
    assert model.prior == pytest.approx(GOOD / (GOOD + BAD), abs=0.03)
    assert_same_rows(
        quality.drop_low_quality(docs, model), docs.filter(F.col("doc_id") < GOOD)
    )


def test_keeps_all_documents_in_clean_corpus(spark, frame):
    docs = frame(_build_corpus()[:GOOD])
    model = quality.fit_model(docs, spark.range(0, GOOD, 3).toDF("doc_id"))
    assert quality.drop_low_quality(docs, model).count() == GOOD


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(8)
    positives, unlabeled = (
        np.c_[rng.normal(size=(20, 60)), np.ones(20)] for _ in range(2)
    )
    # With this many features any split is separable, so unbiased risk would reject all unlabeled rows.
    weights = quality.minimise_risk(positives, unlabeled, 0.7)
    assert (unlabeled @ weights > 0).mean() >= 0.3


def test_edge_case_scores_are_in_range_and_zero_for_texts_without_words(spark, frame):
    rows = edge_case_rows()
    model = quality.fit_model(frame(rows + _build_corpus()), frame(rows[13:]))
    scores = quality.score_quality(frame(rows), model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    expected = [(doc_id, not words_of(text)) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.score == 0) for row in scores], expected)


def test_score_defaults_to_one_half_without_trusted_documents(frame):
    docs = frame([(1, "some words")])
    assert (
        quality.score_quality(docs, quality.fit_model(docs, frame([]))).first().score
        == 0.5
    )
    assert quality.score_quality(
        frame([]), quality.fit_model(frame([]), docs)
    ).isEmpty()


def test_classifies_held_out_documents_accurately(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels = jobs.read_table(spark, input_dir, "labels")
    held_out = (
        jobs.quality_scores(spark, input_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] >= 0.99 and positive_rates[0] <= 0.05


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(is_held_out(5, 0), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels = labels.withColumn("quality", flipped)
    assert jobs.fit_quality_model(
        docs.repartition(5), flipped_labels
    ) == jobs.fit_quality_model(docs, labels)
