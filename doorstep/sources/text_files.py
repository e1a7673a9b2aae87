"""Read text files as numbered lines, from a folder or from a table of file contents.

Files are split into *blocks*. Each task numbers the lines in its own blocks, and only per-block
counts are combined to compute global offsets. The output columns are ``seq`` (a zero-based index
across files, ordered by name), ``file_name``, ``line`` and ``line_end`` (the line terminator).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from doorstep.operators.skew import join_lookup
from doorstep.sources.scratch import materialise

_LINES_PER_BLOCK = 10_000
_BOM_BYTES = len("\ufeff".encode())


def _with_line_numbers(lines_df: DataFrame, missing_bytes_sql: str) -> DataFrame:
    """Assign global numbers to lines split on LF. ``line_id`` must increase within each block.

    ``missing_bytes_sql`` is a per-block aggregate that sums to 1 for a file with no trailing LF.
    """
    lines_df = materialise(lines_df)
    block_offset = "sum(count(*)) OVER (ORDER BY file_name, block) - count(*)"
    file_window = "OVER (PARTITION BY file_name)"
    # Spark strips the byte order mark (BOM) before line lengths can be measured.
    lacks_final_newline = (
        f"pmod(sum({missing_bytes_sql}) {file_window}, {_BOM_BYTES}) = 1"
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.expr(f"{block_offset} - min(line_id) AS shift"),
        F.expr(
            f"if({lacks_final_newline} AND block = max(block) {file_window}, max(line_id), NULL) open_id"
        ),
        F.count("*").alias("key_rows"),
    )
    line_end = r"CASE WHEN line_id = open_id THEN '' WHEN line LIKE '%\r' THEN '\r\n' ELSE '\n' END"
    joined_df = join_lookup(
        lines_df, blocks_df, ["file_name", "block"], spread_by=["line_id"]
    )
    return joined_df.withColumn("line_end", F.expr(line_end)).selectExpr(
        "line_id + shift AS seq",
        "file_name",
        "if(length(line_end) = 2, left(line, length(line) - 1), line) AS line",
        "line_end",
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines and block metadata for :func:`number_lines`, in batch or streaming mode."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_bytes",
        "value AS line",
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Add line numbers to the output of :func:`scan_lines`, which must not have been shuffled."""
    lines_df = scanned_df.withColumn("line_id", F.monotonically_increasing_id())
    return _with_line_numbers(
        lines_df, "sum(octet_length(line) + 1) - max(block_bytes)"
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as numbered lines, with the full file path in ``file_name``."""
    return number_lines(scan_lines(spark.read, path))


def split_contents(files_df: DataFrame) -> DataFrame:
    """Split a DataFrame of whole files (``file_name``, ``content``) into numbered lines."""
    lines_df = files_df.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("content", "^\ufeff", ""), "\n")).alias(
            "at", "line"
        ),
    )
    block_lines_df = lines_df.selectExpr(
        "file_name",
        f"at div {_LINES_PER_BLOCK} AS block",
        "bigint(at) AS line_id",
        "line",
    )
    return _with_line_numbers(
        block_lines_df.repartition("file_name", "block"), "int(block = 0)"
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read small files, such as saved models, into ``file_name`` and ``content`` columns."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_name AS file_name", "value AS content")
