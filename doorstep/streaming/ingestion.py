"""Streaming jobs that ingest export lines and clean orders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.concurrency import run_concurrently
from doorstep.operators import cleaning, export_lines
from doorstep.sources.batch_tables import AppendTable
from doorstep.sources.schemas import ORDER_FIELDS, get_schema_ddl
from doorstep.sources.store import Store
from doorstep.sources.text_files import number_lines
from doorstep.streaming.job import StreamJob

# Number of low bits of ``seq`` reserved for the line number within a micro-batch.
_LINE_BITS = 40


def _open_line_tables(store: Store, prefix: str) -> tuple[AppendTable, AppendTable]:
    """Return the table for parsed order rows and the quarantine table for malformed lines."""
    fields_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in ORDER_FIELDS.items()
    )
    quarantine_schema = f"{get_schema_ddl('export_lines')}, fault string"
    return (
        AppendTable(
            store, f"{prefix}/raw_orders", f"seq bigint, file_name string, {fields_ddl}"
        ),
        AppendTable(store, f"{prefix}/quarantine/lines", quarantine_schema),
    )


def _write_parsed_lines(
    orders: AppendTable, faults: AppendTable, judged: DataFrame, number: int
) -> None:
    run_concurrently(
        judged.sparkSession,
        lambda: orders.add(number, export_lines.accepted_rows(judged)),
        lambda: faults.add(number, export_lines.rejected_lines(judged)),
    )


def order_files(lines: DataFrame, store: Store) -> StreamJob:
    """Append valid records from incoming export lines to a table and quarantine malformed lines."""
    orders, quarantine = _open_line_tables(store, "live")
    validated = export_lines.validate_lines(lines)
    write_batch = partial(_write_parsed_lines, orders, quarantine)
    return StreamJob(
        validated, store.path("checkpoints/order_files"), write_batch, orders.read
    )


def csv_files(raw_lines: DataFrame, store: Store) -> StreamJob:
    """Ingest lines from raw CSV files in the same way as :func:`order_files`.

    Each file is parsed using its own header. ``seq`` is ordered by micro-batch, file name and line
    number, so a replayed micro-batch assigns the same sequence numbers.
    """
    orders, quarantine = _open_line_tables(store, "live/csv")

    def write_batch(batch_df: DataFrame, number: int) -> None:
        lines = number_lines(batch_df).withColumn(
            "seq", F.col("seq") + (number << _LINE_BITS)
        )
        validated = export_lines.validate_lines(export_lines.with_headers(lines))
        _write_parsed_lines(orders, quarantine, validated, number)

    return StreamJob(
        raw_lines, store.path("checkpoints/csv_files"), write_batch, orders.read
    )


def clean_table(store: Store) -> AppendTable:
    """Return the table that :func:`clean_orders` writes and the monitors read as a stream."""
    return AppendTable(store, "live/clean_orders", get_schema_ddl("clean_orders"))


def clean_orders(
    raw_orders: DataFrame, city_labels: DataFrame, store: Store
) -> StreamJob:
    """Clean raw orders and quarantine rejected rows. Orders must arrive in ascending ``seq`` order.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and silently drop the
    rest. Instead, the streaming state tracks each order's minimum ``seq``. For the few orders with
    duplicates, that value is emitted as an extra row in the micro-batch.
    """
    parsed = cleaning.with_parsed_times(raw_orders)
    duplicates = cleaning.find_duplicate_orders(raw_orders)
    combined = parsed.unionByName(duplicates, allowMissingColumns=True)
    orders = clean_table(store)
    quarantine_schema = (
        f"{get_schema_ddl('raw_deliveries')}, delivery_minutes double, reason string"
    )
    quarantine = AppendTable(store, "live/quarantine/orders", quarantine_schema)

    def write_batch(batch_df: DataFrame, number: int) -> None:
        flagged = cleaning.flag_duplicates(
            batch_df.filter("first_seq IS NULL").select(*parsed.columns),
            batch_df.filter("first_seq IS NOT NULL").select(*duplicates.columns),
        )
        cleaned = cleaning.to_clean_orders(flagged.filter("NOT is_repeat"), city_labels)
        run_concurrently(
            store.spark,
            lambda: orders.add(number, cleaned),
            lambda: quarantine.add(number, cleaning.to_rejected_orders(flagged)),
        )

    return StreamJob(
        combined, store.path("checkpoints/clean_orders"), write_batch, orders.read
    )
