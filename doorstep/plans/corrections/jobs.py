"""Incrementally update the published tables, one export at a time.

Each job starts from the store's clean table, publishing it first if it is missing, and adds one
batch per export. A rerun resumes from the first unprocessed export.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.concurrency import run_concurrently
from doorstep.operators import cleaning, corrections
from doorstep.plans import published
from doorstep.plans.orders import read_clean
from doorstep.plans.published import CLEAN_TABLE, FEATURE_TABLE, HISTORY_TABLE
from doorstep.sources.batch_tables import AppendTable, KeyedTable
from doorstep.sources.inputs import read_input
from doorstep.sources.scratch import materialise, scratch_scope
from doorstep.sources.store import Store

# Export number reported for rows from the initial full load.
FIRST_EXPORT = 0


def _iter_pending_exports(
    resends: DataFrame, *tables: AppendTable
) -> Iterator[tuple[int, DataFrame]]:
    """Yield, in order, the exports missing from at least one of ``tables``."""
    for export_no in sorted(
        export_no for (export_no,) in resends.select("export_no").distinct().collect()
    ):
        if not all(table.has(export_no) for table in tables):
            yield export_no, resends.filter(f"export_no = {export_no}")


def _read_with_export_no(orders: KeyedTable) -> DataFrame:
    export_no_sql = f"int(nvl(batch, {FIRST_EXPORT})) AS export_no"
    return orders.read_numbered().selectExpr("*", export_no_sql).drop("batch")


def _merge_corrections(store: Store, input_dir: str) -> KeyedTable:
    """Merge all pending exports, including those with no valid rows, and return the clean table."""
    resends = read_input(store.spark, input_dir, "delivery_resends")
    city_labels = read_input(store.spark, input_dir, "city_labels")
    published.ensure_clean_table(store, input_dir)
    orders, settings = published.open_clean_table(store, "latest wins")
    latest_df = corrections.latest_corrections(resends, city_labels, settings)
    invalid_df = corrections.invalid_corrections(resends, settings)
    quarantine = AppendTable(store, "quarantine/corrections", invalid_df.schema)
    for export_no, _ in _iter_pending_exports(resends, orders, quarantine):
        run_concurrently(
            store.spark,
            partial(
                orders.add, export_no, latest_df.filter(f"export_no = {export_no}")
            ),
            partial(
                quarantine.add, export_no, invalid_df.filter(f"export_no = {export_no}")
            ),
        )
    return orders


def append_resent_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incremental exports to the clean table, skipping previously seen order ids."""
    store = Store(spark, output_dir)
    resends = read_input(spark, input_dir, "delivery_resends")
    city_labels = read_input(spark, input_dir, "city_labels")
    published.ensure_clean_table(store, input_dir)
    orders, settings = published.open_clean_table(store, "first stays")
    seen_ids = AppendTable(
        store, store.beside(CLEAN_TABLE, "seen_ids_"), "order_id bigint"
    )
    seen_ids.load_once(
        read_input(spark, input_dir, "raw_deliveries").select("order_id").distinct()
    )
    for export_no, export_df in _iter_pending_exports(resends, orders, seen_ids):
        with scratch_scope(spark):
            existing_ids = seen_ids.read_matching(
                export_df, "order_id", before=export_no
            )
            new_orders = materialise(
                corrections.deduplicate_new_orders(export_df, existing_ids, settings)
            )
            run_concurrently(
                spark,
                partial(
                    orders.add,
                    export_no,
                    cleaning.to_clean_orders(new_orders, city_labels),
                ),
                partial(seen_ids.add, export_no, new_orders),
            )
    return _read_with_export_no(orders)


def upsert_corrected_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incremental exports into the clean table, keeping each order's latest valid row."""
    return _read_with_export_no(_merge_corrections(Store(spark, output_dir), input_dir))


def export_change_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rejected, superseded, inserted, updated and unchanged rows in each export."""
    return corrections.export_change_counts(
        read_clean(spark, input_dir),
        read_input(spark, input_dir, "delivery_resends"),
        read_input(spark, input_dir, "city_labels"),
    )


def refresh_order_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections, refresh the stored feature table, and return the orders that changed."""
    store = Store(spark, output_dir)
    _merge_corrections(store, input_dir)
    feature_table = published.sync_or_rebuild_derived_table(store, FEATURE_TABLE)
    return corrections.feature_changes(
        feature_table.first_load(), feature_table.updated_rows()
    )


def refresh_history_means(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections and refresh the stored courier, zone and overall mean delivery times."""
    store = Store(spark, output_dir)
    _merge_corrections(store, input_dir)
    means = published.sync_or_rebuild_derived_table(store, HISTORY_TABLE).read()
    return means.filter("kind != 'city'").drop("seconds")
