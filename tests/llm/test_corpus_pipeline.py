"""Tests that pipeline stages take effect, keep clean documents and handle edge-case rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import edge_case_rows, random_prose, random_words

_RNG = random.Random(20)
BENCHMARK_ITEM = random_prose(_RNG, 25)
CLEAN_DOCS = [(doc_id, random_prose(_RNG, 150)) for doc_id in range(1_000, 1_200)]

# Synthetic low-quality documents, duplicates, a benchmark leak and a template for an email address.
JUNK_DOCS = [
    (doc_id, "!! ".join(random_words(_RNG, 60)).upper())
    for doc_id in range(2_000, 2_040)
]
DROPPED_DOCS = list(
    enumerate(
        [
            CLEAN_DOCS[0][1],
            f"{CLEAN_DOCS[1][1]} more",
            f"{random_prose(_RNG, 99)} {BENCHMARK_ITEM}",
        ],
        3_000,
    )
)
PII_TEMPLATE = random_prose(_RNG, 150) + " {}"


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory) -> str:
    """Write the test documents, quality labels for a subset, and one benchmark item."""
    directory = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS,
        *JUNK_DOCS,
        *DROPPED_DOCS,
        (4_000, PII_TEMPLATE.format("jo@example.org")),
        (5_000, None),
    ]
    tables = {
        "documents": corpus.frame(spark, rows).withColumn("n_chars", F.length("text")),
        "labels": spark.range(1_000, 1_200, 2).selectExpr(
            "id AS doc_id", "1 AS quality"
        ),
        "benchmark": corpus.frame(spark, [(1, BENCHMARK_ITEM)], "item_id text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_only_clean_and_masked_documents_are_encoded(spark, input_dir, library):
    encoded = corpus_pipeline.run(spark, input_dir).filter("round_trip").collect()
    decoded = [(row.doc_id, library.decode(row.token_ids)) for row in encoded]
    assert_same_rows(decoded, [*CLEAN_DOCS, (4_000, PII_TEMPLATE.format("<EMAIL>"))])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, frame, input_dir, name, stage
):
    docs = frame(CLEAN_DOCS + edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result = stage(spark, docs, input_dir)
    assert {None, *dict(CLEAN_DOCS)} <= {row.doc_id for row in result.collect()}
    assert name == "token_ids" or result.dtypes == docs.dtypes
    assert stage(spark, frame([]), input_dir).isEmpty()


def test_masking_updates_character_count(spark, frame, input_dir):
    docs = frame([(1, "jo@example.org")]).withColumn("n_chars", F.length("text"))
    masked = corpus_pipeline.mask_personal_data(spark, docs, input_dir)
    assert_same_rows(masked.select("text", "n_chars"), [("<EMAIL>", 7)])
