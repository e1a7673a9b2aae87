"""Read input tables (one Parquet file or folder each) and validate their required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from doorstep.errors import MissingColumnError, MissingTableError
from doorstep.sources import folders
from doorstep.sources.schemas import OPTIONAL_FIELDS, TABLE_SCHEMAS
from doorstep.sources.store import Store


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Return ``df``, or raise :class:`MissingColumnError` if any of ``columns`` is missing."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in actual_cols]
    if missing_cols:
        raise MissingColumnError(
            f"Table {table} lacks the columns {', '.join(missing_cols)}."
        )
    return df


def _resolve_table_path(spark: SparkSession, input_dir: str, table: str) -> str:
    if folders.exists(spark, path := f"{input_dir}/{table}.parquet"):
        return path
    store = Store(spark, input_dir)
    if not store.has(table):
        raise MissingTableError(f"Input table {table} was not found at {path}.")
    return store.current_path(table)


def read_input(
    spark: SparkSession,
    input_dir: str,
    table: str,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet``, falling back to a table published in ``input_dir``.

    Raises if the table or a ``required`` column is missing. By default, all non-optional columns
    in the declared schema are required.
    """
    if required is None:
        required = (
            name for name in TABLE_SCHEMAS[table] if name not in OPTIONAL_FIELDS
        )
    return require_columns(
        spark.read.parquet(_resolve_table_path(spark, input_dir, table)),
        required,
        table,
    )


def fingerprint_tables(
    spark: SparkSession, input_dir: str, tables: Iterable[str]
) -> int:
    """Hash the file metadata of ``tables`` to detect added, replaced or removed files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [_resolve_table_path(spark, input_dir, table) for table in tables]
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that streams the files landing in a folder, oldest first."""
    # By default, Spark skips late-arriving files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
