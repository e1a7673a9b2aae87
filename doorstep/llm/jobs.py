"""Jobs that run each operator with production settings on the tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import (
    decontamination,
    fingerprints,
    likelihood,
    near_duplicates,
    piece_encoding,
    pii,
    quality,
    repeated_spans,
    token_counts,
    url_filter,
)
from doorstep.llm.frames import is_held_out
from doorstep.llm.pii_labelers import BASE_PATTERNS
from doorstep.llm.vocabulary import load_vocabulary
from doorstep.sources.inputs import read_input

# Required columns for each input table.
TABLES = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url"),
    "benchmark": ("item_id", "text"),
}

URL_RULES = (
    url_filter.Rule("net", "/", allow=False),
    url_filter.Rule("example.net", "/en/", allow=True),
    url_filter.Rule("example.com", "/de/", allow=False),
    url_filter.Rule("org", "/fr/", allow=True),
)

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one of :data:`TABLES`, failing if the table or a required column is missing."""
    return read_input(spark, input_dir, table, TABLES[table])


def lattice_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's log10 probability with a model trained on 6/7 of the documents."""
    docs = read_table(spark, input_dir, "documents")
    held_out = is_held_out(7, 2)
    model = likelihood.fit_model(docs.filter(~held_out), load_vocabulary())
    scores = likelihood.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by :data:`URL_RULES` or models trained on them."""
    return url_filter.classify_urls(read_table(spark, input_dir, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each document as token ids and report whether they decode to the original text."""
    docs = read_table(spark, input_dir, "documents")
    return piece_encoding.encode(docs, load_vocabulary(), verify=True)


def _format_spans(column: str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its base spans."""
    docs = read_table(spark, input_dir, "documents")
    return pii.find_spans(docs, pii.fit_classifier(docs)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base_spans.kind, it -> it = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_PATTERNS
        ),
        F.sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def document_trees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each document's Merkle tree for comparison with later versions."""
    docs = read_table(spark, input_dir, "documents")
    return fingerprints.fingerprint(docs).select("doc_id", "tree")


def document_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed :data:`CONTEXT_TOKENS`."""
    counts = token_counts.count_tokens(
        read_table(spark, input_dir, "documents"), load_vocabulary()
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def _is_quality_test_doc() -> Column:
    return is_held_out(5, 0)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit on an 80% training split, using documents with ``quality = 1`` as trusted examples."""
    return quality.fit_model(
        docs.filter(~_is_quality_test_doc()), labels.filter("quality = 1")
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the threshold to be kept."""
    docs = read_table(spark, input_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, input_dir, "labels"))
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    scores = quality.score_quality(docs, model)
    return scores.select(
        "doc_id", _is_quality_test_doc().alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (80% overlap of five-word shingles)."""
    return near_duplicates.find_groups(read_table(spark, input_dir, "documents"))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find exact and approximate matches of benchmark items in each document."""
    docs, items = (
        read_table(spark, input_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items)


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence."""
    return repeated_spans.remove_repeated_spans(
        read_table(spark, input_dir, "documents")
    )
