"""Streaming metrics over clean orders: demand, courier history and ETA band coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import ZERO_TOLERANCE, fraction_where
from doorstep.functions.times import minutes_to_seconds
from doorstep.operators.empirical import with_bands
from doorstep.operators.features import (
    count_orders_per_window,
    with_spatiotemporal_features,
)
from doorstep.operators.model_inputs import with_train_test_split
from doorstep.sources.batch_tables import KeyedTable
from doorstep.sources.store import Store
from doorstep.streaming.job import StreamJob

_COURIER_TOTALS_SCHEMA = """delivery_user_id bigint, n_orders bigint, seconds bigint,
                     latest_window timestamp_ntz, latest_load bigint"""


def _build_upsert_job(
    metrics: DataFrame, store: Store, name: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregate."""
    table = KeyedTable(store, f"live/{name}", metrics.schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, batch_df)

    return StreamJob(
        metrics, store.path(f"checkpoints/{name}"), write_batch, table.read
    )


def zone_demand(orders: DataFrame, store: Store) -> StreamJob:
    """Count orders per zone and 15-minute window. Late-arriving orders update their event-time window."""
    counts = count_orders_per_window(
        with_spatiotemporal_features(orders), "zone", "n_orders"
    )
    return _build_upsert_job(counts, store, "zone_demand", ["zone", "time_window"])


def eta_coverage(orders: DataFrame, bands: DataFrame, store: Store) -> StreamJob:
    """Track the daily coverage of the stored empirical ``bands`` on the test split."""
    predicted = with_bands(
        with_train_test_split(with_spatiotemporal_features(orders)).filter("is_test"),
        bands,
    )
    is_early = F.col("delivery_minutes") < F.col("p10") - ZERO_TOLERANCE
    is_late = F.col("delivery_minutes") > F.col("p90") + ZERO_TOLERANCE
    daily_metrics = predicted.groupBy("ds").agg(
        F.count("*").alias("test_rows"),
        F.expr("avg(abs(delivery_minutes - p50)) AS mae"),
        F.count_if(is_early).alias("early_orders"),
        F.count_if(is_late).alias("late_orders"),
        fraction_where(~(is_early | is_late)).alias("band_share"),
    )
    return _build_upsert_job(daily_metrics, store, "eta_coverage", ["ds"])


def _merge_courier_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial courier totals, summing load only over each courier's latest window."""
    sums = [F.sum(name).alias(name) for name in ("n_orders", "seconds")]
    return (
        partial_totals.groupBy("delivery_user_id", "latest_window")
        .agg(*sums, F.sum("latest_load").alias("latest_load"))
        .groupBy("delivery_user_id")
        .agg(
            *sums,
            F.max("latest_window").alias("latest_window"),
            F.max_by("latest_load", "latest_window").alias("latest_load"),
        )
    )


def courier_history(orders: DataFrame, store: Store) -> StreamJob:
    """Track each courier's mean delivery time and the load in their latest 15-minute window.

    The output table is the only state: one row per courier rather than per courier and window.
    """
    table = KeyedTable(
        store, "live/courier_history", _COURIER_TOTALS_SCHEMA, ["delivery_user_id"]
    )
    deliveries = with_spatiotemporal_features(
        orders.filter("delivery_user_id IS NOT NULL")
    ).select(
        "delivery_user_id",
        F.lit(1).alias("n_orders"),
        minutes_to_seconds(F.col("delivery_minutes")).alias("seconds"),
        F.col("time_window").alias("latest_window"),
        F.lit(1).alias("latest_load"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = table.read_matching(
            batch_df, "delivery_user_id", before=batch_id
        )
        table.add(
            batch_id, _merge_courier_totals(previous_totals.unionByName(batch_df))
        )

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "delivery_user_id",
            "n_orders",
            "seconds / (60 * n_orders) AS courier_avg_min",
            "latest_window",
            "latest_load",
        )

    return StreamJob(
        deliveries, store.path("checkpoints/courier_history"), write_batch, read_result
    )
