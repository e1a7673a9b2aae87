"""Manage the clean, feature and history tables shared by all jobs that use a store.

Incremental exports are upserted into the clean table. The two derived tables record the clean
table version and exports they were built from, and any pending exports are applied before a read.
"""

from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from doorstep.errors import DoorstepError
from doorstep.operators import cleaning, corrections, features
from doorstep.operators.model_inputs import History
from doorstep.settings import Settings
from doorstep.sources import folders
from doorstep.sources.batch_tables import KeyedTable, PartitionSpec
from doorstep.sources.inputs import read_input
from doorstep.sources.scratch import materialise, scratch_scope
from doorstep.sources.sizes import is_broadcastable
from doorstep.sources.store import TableLayout, Store

CLEAN_TABLE = "clean_orders"
FEATURE_TABLE = "order_features"
HISTORY_TABLE = "history_means"
MODEL_TABLE = "eta_trees"

# No repartition needed: there are few enough buckets for each task to write to all of them.
_ID_BUCKET_PARTITION = PartitionSpec(
    "id_bucket", "int", "pmod(hash(order_id), 32)", gather=False
)
# No repartition needed: computing demand counts has already co-located each day's orders.
_DATE_PARTITION = PartitionSpec(
    "receipt_date", "date", "to_date(time_window)", gather=False
)


def _refresh_features(
    table: KeyedTable, replaced: DataFrame, merged: DataFrame
) -> DataFrame:
    affected_windows = materialise(corrections.affected_windows(replaced, merged))
    return corrections.refreshed_features(
        table.read_matching(affected_windows, *affected_windows.columns), merged
    )


def _refresh_means(
    table: KeyedTable, replaced: DataFrame, merged: DataFrame
) -> DataFrame:
    return corrections.refreshed_means(table.read(), replaced, merged)


# Derived table name -> (layout, full build function, incremental refresh function).
_DERIVED_TABLES: dict[str, tuple[TableLayout, Callable, Callable]] = {
    FEATURE_TABLE: (
        TableLayout(["order_id"], partition=_DATE_PARTITION),
        features.order_features,
        _refresh_features,
    ),
    HISTORY_TABLE: (
        TableLayout(corrections.MEMBER_KEYS, live="n_orders > 0"),
        corrections.history_means,
        _refresh_means,
    ),
}


def publish_clean_table(
    store: Store,
    raw: DataFrame,
    city_labels: DataFrame,
    settings: Settings | None = None,
) -> DataFrame:
    """Overwrite and return the clean table, discarding all previously merged exports."""
    settings = Settings.of(store.spark, settings)
    layout = TableLayout(
        ["order_id"], partition=_ID_BUCKET_PARTITION, origin=asdict(settings)
    )
    clean_df = cleaning.clean_orders(
        raw, city_labels, settings, sifted=not is_broadcastable(raw)
    )
    return store.replace_updatable(CLEAN_TABLE, clean_df, layout)


def ensure_clean_table(
    store: Store, input_dir: str, settings: Settings | None = None
) -> None:
    """Publish the clean table from the input if it does not already exist in the store."""
    if not store.has(CLEAN_TABLE):
        raw, labels = (
            read_input(store.spark, input_dir, name)
            for name in ("raw_deliveries", "city_labels")
        )
        publish_clean_table(store, raw, labels, settings)


def open_clean_table(store: Store, merge_rule: str) -> tuple[KeyedTable, Settings]:
    """Open the clean table for merges using ``merge_rule``; return it and its cleaning settings.

    A table must always use the same merge rule, otherwise its exports would conflict.
    """
    rule_path = store.path(store.beside(CLEAN_TABLE, "merge_rule_"))
    if (stored_rule := folders.read_json(store.spark, rule_path)) is None:
        folders.write_json_atomic(store.spark, rule_path, merge_rule)
    elif stored_rule != merge_rule:
        raise DoorstepError(
            f"The clean table in {store.root} follows '{stored_rule}', not '{merge_rule}'."
        )
    table, settings = store.updatable(CLEAN_TABLE)
    return table, Settings(**settings)


def rebuild_derived_table(
    store: Store, name: str, with_exports: bool = True
) -> DataFrame:
    """Rebuild the feature or history table from the clean table and return it."""
    layout, build, _ = _DERIVED_TABLES[name]
    clean_table, _ = store.updatable(CLEAN_TABLE)
    orders, batch_ids = (
        (clean_table.read(), clean_table.numbers())
        if with_exports
        else (clean_table.first_load(), [])
    )
    lineage = {"clean_version": store.version(CLEAN_TABLE), "exports": batch_ids}
    return store.replace_updatable(name, build(orders), replace(layout, origin=lineage))


def sync_derived_table(store: Store, name: str) -> KeyedTable:
    """Apply pending exports from the clean table to the feature or history table and return it.

    Raises an error if the table is missing or was built from a clean table that has since been
    replaced.
    """
    (table, lineage), (clean_table, _) = store.updatable(name), store.updatable(
        CLEAN_TABLE
    )
    if lineage["clean_version"] != store.version(CLEAN_TABLE):
        raise DoorstepError(
            f"Table {name} is out of date; run the stage that writes it again."
        )
    *_, refresh = _DERIVED_TABLES[name]
    for batch_id in clean_table.numbers():
        if batch_id not in lineage["exports"] and not table.has(batch_id):
            with scratch_scope(store.spark):
                merged = clean_table.batch(batch_id)
                replaced = clean_table.read_matching(
                    merged, "order_id", before=batch_id
                )
                table.add(batch_id, refresh(table, replaced, merged))
    return table


def sync_or_rebuild_derived_table(store: Store, name: str) -> KeyedTable:
    """Like :func:`sync_derived_table`, but rebuild from the initial load if missing or stale."""
    clean_version = store.version(CLEAN_TABLE)
    if (
        not store.has(name)
        or store.updatable(name)[1]["clean_version"] != clean_version
    ):
        rebuild_derived_table(store, name, with_exports=False)
    return sync_derived_table(store, name)


def load_stored_features(store: Store) -> DataFrame:
    """Load the feature table with all merged exports applied; see :func:`sync_derived_table`."""
    return sync_derived_table(store, FEATURE_TABLE).read()


def load_stored_history(store: Store, input_dir: str) -> History:
    """Load the current history table for scoring, building it from the input for a new store."""
    ensure_clean_table(store, input_dir)
    return History.from_means(
        sync_or_rebuild_derived_table(store, HISTORY_TABLE).read()
    )
