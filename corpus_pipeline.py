"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask PII and tokenise.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns. Edge cases follow the operators' rules: the quality stage drops null or wordless texts,
deduplication collapses rows with the same id, and rows with a null id are processed normally.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import (
    cli,
    decontamination,
    jobs,
    near_duplicates,
    piece_encoding,
    pii,
    quality,
)
from doorstep.llm.vocabulary import load_vocabulary
from doorstep.sources.scratch import advance_state


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and the labels table, then drop low-quality documents."""
    model = jobs.fit_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    masked_df = pii.redact(docs, pii.fit_classifier(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and verify that they decode to the original."""
    return piece_encoding.encode(docs, load_vocabulary(), verify=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("token_ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents table, materialising each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = advance_state(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(offered={"token_ids": run})
