"""DataFrame utilities shared by the text operators."""

import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm.kernels import arrays
from doorstep.operators import skew
from doorstep.sources.scratch import materialise

# Python workers receive text in batches of BATCH_BYTES; most kernels process CHUNK_BYTES at a time.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a composite key from the id and text hash.

    Distinguishes rows even if ids are null or duplicated; only exact duplicates share a key.
    """
    return F.struct("doc_id", F.xxhash64(sanitise_text()).alias("text_hash"))


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    fields: str,
    *,
    also_reads: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel``, replacing each row's ``text`` and ``also_reads`` columns with ``fields``.

    ``kernel`` receives chunks of those columns as Arrow arrays and returns one array per field.
    """
    limit_arrow_batch_size(df.sparkSession)
    inputs = ["text", *also_reads]
    passthrough = [name for name in df.columns if name not in inputs]
    schema = StructType(
        [*(df.schema[name] for name in passthrough), *StructType.fromDDL(fields)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(batch["text"], chunk_bytes):
                rows = batch[chunk]
                columns = [
                    *rows.select(passthrough).columns,
                    *kernel(*rows.select(inputs).columns),
                ]
                yield pa.record_batch(columns, names=arrow_schema.names).cast(
                    arrow_schema
                )
        # Python workers are reused and would otherwise retain this memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.withColumn("text", sanitise_text()).mapInArrow(apply_kernel, schema)


def filter_by_keys(
    docs: DataFrame, join_key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against the single column of ``keys``.

    The distinct keys are counted and, if within the limit, broadcast to avoid shuffling the text.
    """
    distinct_keys = materialise(keys.toDF("listed").distinct())
    if distinct_keys.count() <= skew.MAX_BROADCAST_ROWS:
        distinct_keys = F.broadcast(distinct_keys)
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    return keyed_docs.join(distinct_keys, F.col("key") == F.col("listed"), how).select(
        "row.*"
    )
