"""Jobs that ingest CSV exports and externally trained models from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.concurrency import run_concurrently
from doorstep.errors import DoorstepError, MissingColumnError
from doorstep.functions.stats import QUANTILES
from doorstep.operators import export_records, model_texts
from doorstep.operators.export_lines import REQUIRED_FIELDS
from doorstep.sources import folders, text_files
from doorstep.sources.inputs import read_input
from doorstep.sources.schemas import TABLE_SCHEMAS, get_schema_ddl
from doorstep.sources.scratch import materialise
from doorstep.sources.store import Store

RAW_TABLE = "raw_deliveries"
IMPORTED_TREES_TABLE = "imported_trees"

# English labels for Chinese city names, used when the input directory has no label table.
DEFAULT_CITY_LABELS = {
    "上海市": "Shanghai",
    "重庆市": "Chongqing",
    "杭州市": "Hangzhou",
    "吉林市": "Jilin",
    "烟台市": "Yantai",
}


def _materialise_records(lines: DataFrame) -> DataFrame:
    parsed = export_records.parse_records(export_records.assemble_records(lines))
    return materialise(
        parsed.withColumn("file_name", F.substring_index("file_name", "/", -1))
    )


def _accepted_records(records: DataFrame) -> DataFrame:
    return records.filter("fault IS NULL").select(*TABLE_SCHEMAS[RAW_TABLE])


def _rejected_records(records: DataFrame) -> DataFrame:
    rejected = records.filter("fault IS NOT NULL")
    return rejected.selectExpr("file_name", "record_no", "line AS text", "fault")


def _read_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read model files, extracting the quantile from each file name (e.g. ``eta_p50.txt``)."""
    return text_files.read_whole_files(spark, folder).select(
        F.xxhash64("file_name").alias("file_id"),
        F.regexp_extract("file_name", "|".join(QUANTILES), 0).alias("model_name"),
        "content",
    )


def import_export_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports into one raw table of numbered orders, using each file's own header.

    Reads ``<input_dir>/exports`` if it exists, otherwise the ``export_files`` table.
    Returns all records; invalid ones have a non-null ``fault`` and are quarantined.
    """
    if folders.exists(spark, f"{input_dir}/exports"):
        records = _materialise_records(
            text_files.read_export_lines(spark, f"{input_dir}/exports")
        )
    else:
        records = _materialise_records(
            text_files.split_contents(read_input(spark, input_dir, "export_files"))
        )
    store = Store(spark, output_dir)
    run_concurrently(
        spark,
        lambda: store.replace(RAW_TABLE, _accepted_records(records)),
        lambda: store.replace("quarantine/records", _rejected_records(records)),
    )
    return records.drop("line")


def import_eta_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse LightGBM text models into tree rows, quarantining any that would score incorrectly.

    Reads ``<input_dir>/models`` if it exists, otherwise the ``model_files`` table. To score with
    imported models, pass the rows of :data:`IMPORTED_TREES_TABLE` that match their ``file_id``.
    """
    if folders.exists(spark, f"{input_dir}/models"):
        files = _read_model_files(spark, f"{input_dir}/models")
    else:
        files = read_input(spark, input_dir, "model_files")
    parsed = materialise(model_texts.parse_models(files))
    store = Store(spark, output_dir)
    parse_errors = parsed.filter("fault IS NOT NULL").select("file_id", "fault")
    run_concurrently(
        spark,
        lambda: store.replace(IMPORTED_TREES_TABLE, model_texts.to_model_table(parsed)),
        lambda: store.replace("quarantine/models", files.join(parse_errors, "file_id")),
    )
    return parsed


def import_exports(spark: SparkSession, csv_path: str, input_dir: str) -> None:
    """Create ``raw_deliveries`` and ``rejected_records`` in ``input_dir`` from CSV files.

    Raises ``MissingColumnError`` if no file has both a valid header and records. Existing tables
    are never overwritten.
    """
    records = _materialise_records(text_files.read_export_lines(spark, csv_path))
    if records.filter("fault IS DISTINCT FROM 'bad_header'").isEmpty():
        required_columns = ", ".join(REQUIRED_FIELDS)
        raise MissingColumnError(
            f"No file at {csv_path} has records and the columns {required_columns}."
        )
    _accepted_records(records).write.parquet(f"{input_dir}/{RAW_TABLE}.parquet")
    _rejected_records(records).write.parquet(f"{input_dir}/rejected_records.parquet")
    labels = spark.createDataFrame(
        list(DEFAULT_CITY_LABELS.items()), get_schema_ddl("city_labels")
    )
    labels.coalesce(1).write.mode("ignore").parquet(f"{input_dir}/city_labels.parquet")


def import_models(spark: SparkSession, model_dir: str, input_dir: str) -> None:
    """Create ``eta_trees`` in ``input_dir`` from exactly one valid text model per quantile."""
    files = _read_model_files(spark, model_dir).filter("model_name != ''")
    parsed = materialise(model_texts.parse_models(files))
    model_rows = (
        parsed.select("model_name", "fault", "file_id")
        .distinct()
        .head(len(QUANTILES) + 1)
    )
    statuses = sorted(f"{row.model_name} {row.fault or 'usable'}" for row in model_rows)
    if statuses != [f"{name} usable" for name in QUANTILES]:
        raise DoorstepError(
            f"{model_dir} must hold one usable model per quantile: {statuses}."
        )
    trees = model_texts.to_model_table(parsed).select(*TABLE_SCHEMAS["eta_trees"])
    trees.write.parquet(f"{input_dir}/eta_trees.parquet")
