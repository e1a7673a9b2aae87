"""Build the clean table from CSV lines or the typed export, and audit every dropped row."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.concurrency import run_concurrently
from doorstep.operators import audit, cleaning, export_lines
from doorstep.plans.orders import materialise_enriched, read_clean
from doorstep.plans.published import publish_clean_table
from doorstep.settings import Settings
from doorstep.sources import folders
from doorstep.sources.inputs import read_input, require_columns
from doorstep.sources.scratch import checkpoint
from doorstep.sources.store import Store
from doorstep.sources.text_files import read_export_lines


def _read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read CSV lines and headers from ``<input_dir>/exports``, or the ``export_lines`` table."""
    if folders.exists(spark, f"{input_dir}/exports"):
        return export_lines.with_headers(
            read_export_lines(spark, f"{input_dir}/exports")
        )
    return read_input(spark, input_dir, "export_lines")


def ingest_stage(store: Store, lines: DataFrame) -> DataFrame:
    """Write valid ``lines`` as typed rows, quarantine malformed ones, and return the typed rows."""
    validated_lines = export_lines.validate_lines(lines)
    raw_orders, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            "raw_orders", export_lines.accepted_rows(validated_lines)
        ),
        lambda: store.replace(
            "quarantine/lines", export_lines.rejected_lines(validated_lines)
        ),
    )
    return raw_orders


def clean_stage(
    store: Store,
    raw_df: DataFrame,
    city_labels: DataFrame,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the clean table and the audit report; return the table."""
    require_columns(raw_df, cleaning.COORDINATES, "raw_deliveries")
    clean_df = publish_clean_table(store, raw_df, city_labels, settings)
    store.replace("reports/audit", audit.audit_report(raw_df, clean_df, settings))
    return clean_df


def read_order_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV exports into typed order rows, quarantining malformed lines."""
    return ingest_stage(Store(spark, output_dir), _read_lines(spark, input_dir))


def order_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count accepted, skipped and rejected lines per export file to detect corrupt files."""
    validated_lines = export_lines.validate_lines(_read_lines(spark, input_dir))
    return export_lines.count_outcomes_per_file(validated_lines)


def clean_order_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings | None = None,
) -> DataFrame:
    """Ingest the CSV exports, then publish the clean table and its audit report."""
    store = Store(spark, output_dir)
    city_labels = read_input(spark, input_dir, "city_labels")
    raw_df = ingest_stage(store, _read_lines(spark, input_dir))
    return clean_stage(store, raw_df, city_labels, settings)


def clean_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings | None = None,
) -> DataFrame:
    """Deduplicate the typed export (keep first), validate times and durations, and label cities."""
    raw_df = read_input(spark, input_dir, "raw_deliveries")
    city_labels = read_input(spark, input_dir, "city_labels")
    return clean_stage(Store(spark, output_dir), raw_df, city_labels, settings)


def audit_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit an export without publishing it: missing values, dropped rows, durations and cities."""
    clean_df = materialise_enriched(spark, input_dir, "city", "delivery_minutes")
    return audit.audit_report(read_input(spark, input_dir, "raw_deliveries"), clean_df)


def missing_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the missing value rate of each raw column and flag empty columns."""
    return audit.missing_rates(read_input(spark, input_dir, "raw_deliveries"))


def drop_empty_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw export without its empty columns and count non-missing values in the rest."""
    store = Store(spark, output_dir)
    raw_df = read_input(spark, input_dir, "raw_deliveries", required=["seq"])
    empty_columns = checkpoint(audit.empty_columns(raw_df))
    trimmed_df, _ = run_concurrently(
        spark,
        lambda: store.replace(
            "raw_trimmed", raw_df.drop(*(name for (name,) in empty_columns.collect()))
        ),
        lambda: store.replace("reports/dropped_columns", empty_columns),
    )
    return audit.count_non_missing(trimmed_df)


def cleaning_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of raw rows dropped by each cleaning step and the fraction retained."""
    return audit.cleaning_funnel(read_input(spark, input_dir, "raw_deliveries"))


def daily_cleaning_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report rows dropped by cleaning per day and city to detect outages and bad exports."""
    raw_df = read_input(spark, input_dir, "raw_deliveries")
    return audit.daily_cleaning_funnel(
        raw_df, read_input(spark, input_dir, "city_labels")
    )


def rejected_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning removes, with the reason, for inspection."""
    rejected_df = cleaning.rejected_orders(
        read_input(spark, input_dir, "raw_deliveries")
    )
    quarantined_df = Store(spark, output_dir).replace("quarantine/orders", rejected_df)
    return quarantined_df.select(
        "seq", "order_id", "reason", "receipt_time", "sign_time", "delivery_minutes"
    )


def repeated_order_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report conflicting duplicates and valid records discarded by keep-first deduplication."""
    return audit.repeated_order_conflicts(
        read_input(spark, input_dir, "raw_deliveries")
    )


def duration_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the distribution of delivery time over all clean orders."""
    summary = checkpoint(audit.duration_summary(read_clean(spark, input_dir)))
    Store(spark, output_dir).replace("reports/duration", audit.duration_report(summary))
    return summary


def orders_per_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count clean orders per city, sorted by descending count."""
    return audit.orders_per_city(read_clean(spark, input_dir))
