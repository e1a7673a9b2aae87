"""Incremental updates to the clean orders, their features and history means from a later export.

Each function returns only the changed rows. Stored tables are looked up by the export's keys and
never rewritten, so the output scales with the export rather than the full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.grid import cell_of
from doorstep.functions.times import minutes_to_seconds
from doorstep.operators import cleaning
from doorstep.operators.features import with_spatiotemporal_features, with_window_counts
from doorstep.operators.skew import top_n_per_key
from doorstep.settings import Settings
from doorstep.sources.key_filter import prefilter_for_join
from doorstep.sources.scratch import materialise

_WINDOW_KEYS = ["zone", "time_window"]
MEMBER_KEYS = ["kind", "member"]


def deduplicate_new_orders(
    export: DataFrame, seen_ids: DataFrame, settings: Settings
) -> DataFrame:
    """Return the first row of each order in ``export`` whose id is not in ``seen_ids``."""
    return cleaning.deduplicate_orders(export, settings).join(
        seen_ids, "order_id", "left_anti"
    )


def latest_corrections(
    resends: DataFrame, city_labels: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Return the latest valid row per export and order, as a clean order with ``export_no``."""
    valid = cleaning.with_parsed_times(resends, settings).filter("time_fault IS NULL")
    latest = top_n_per_key(valid, ["export_no", "order_id"], [F.desc("seq")])
    return cleaning.to_clean_orders(latest, city_labels, "export_no")


def invalid_corrections(resends: DataFrame, settings: Settings) -> DataFrame:
    """Return the resent rows that fail time or duration validation, with the rejection reason."""
    parsed = cleaning.with_parsed_times(resends, settings)
    return cleaning.to_rejected_orders(parsed.withColumn("is_repeat", F.lit(False)))


def export_change_counts(
    clean: DataFrame, resends: DataFrame, city_labels: DataFrame
) -> DataFrame:
    """Return each export's row counts by upsert outcome, and the resulting table size."""
    version = F.struct(*cleaning.CLEAN_COLUMNS).alias("version")
    corrections = latest_corrections(resends, city_labels).select(
        "order_id", "export_no", version
    )
    existing = clean.join(
        resends.select("order_id").distinct(), "order_id", "left_semi"
    ).select("order_id", F.lit(None).alias("export_no"), version)
    # An order has at most one version per export; the existing one (null export_no) sorts first.
    previous = F.lag("version").over(
        Window.partitionBy("order_id").orderBy("export_no")
    )
    upsert_counts = (
        corrections.unionByName(existing)
        .withColumn("previous", previous)
        .groupBy("export_no")
        .agg(
            F.expr("count_if(previous IS NULL) AS inserted"),
            F.expr("count_if(previous != version) AS updated"),
            F.expr("count_if(previous = version) AS unchanged"),
        )
    )
    export_counts = (
        cleaning.with_parsed_times(resends)
        .groupBy("export_no")
        .agg(F.count("*").alias("n_rows"), F.count("time_fault").alias("rejected"))
    )
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("export_no"))
    return (
        export_counts.join(upsert_counts, "export_no", "left")
        .fillna(0)
        .select(
            "export_no",
            "n_rows",
            "rejected",
            F.expr("n_rows - rejected - inserted - updated - unchanged AS superseded"),
            "inserted",
            "updated",
            "unchanged",
            (clean.agg(F.count("*")).scalar() + cumulative_inserts).alias("table_rows"),
        )
    )


def affected_windows(replaced: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distinct (zone, 15-minute window) pairs in ``replaced`` or ``corrections``."""
    return (
        with_spatiotemporal_features(replaced.unionByName(corrections))
        .select(*_WINDOW_KEYS)
        .distinct()
    )


def refreshed_features(features: DataFrame, corrections: DataFrame) -> DataFrame:
    """Recompute feature rows for the corrected orders and the orders whose density they change.

    ``features`` holds the feature table's rows in the :func:`affected_windows`.
    """
    incoming = with_spatiotemporal_features(corrections)
    retained = features.join(corrections.select("order_id"), "order_id", "left_anti")
    retained = retained.withColumnRenamed("demand_density", "old_density")
    merged = materialise(incoming.unionByName(retained, allowMissingColumns=True))
    return (
        with_window_counts(merged, ["demand_density"])
        .filter("old_density IS NULL OR old_density != demand_density")
        .select(*features.columns)
    )


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return orders in ``after`` that are new or whose zone, time window or density changed."""
    prefiltered = prefilter_for_join(before, after, ["order_id"])
    previous = prefiltered.join(
        after.select("order_id"), "order_id", "left_semi"
    ).select("order_id", F.struct(*_WINDOW_KEYS, "demand_density").alias("old"))
    kind = """CASE WHEN old IS NULL THEN 'new'
                   WHEN NOT (zone <=> old.zone AND time_window <=> old.time_window) THEN 'moved'
                   WHEN NOT demand_density <=> old.demand_density THEN 'density' END"""
    return (
        after.join(previous, "order_id", "left")
        .selectExpr(
            "order_id",
            f"{kind} AS change_kind",
            *_WINDOW_KEYS,
            "demand_density",
            "old.demand_density AS old_density",
        )
        .filter("change_kind IS NOT NULL")
    )


def _signed_contributions(orders: DataFrame, sign: int) -> DataFrame:
    """Return each order's signed contribution to its courier, zone, city and overall totals."""
    unpivot = """stack(4, 'courier', string(delivery_user_id), 'zone', zone,
                          'city', city, 'all', 'all')"""
    return (
        orders.withColumn("zone", cell_of(F.col("poi_lng"), F.col("poi_lat")))
        .select(
            F.expr(f"{unpivot} AS (kind, member)"),
            F.lit(sign).cast("bigint").alias("n_orders"),
            (sign * minutes_to_seconds(F.col("delivery_minutes"))).alias("seconds"),
        )
        .filter("member IS NOT NULL")
    )


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*MEMBER_KEYS).agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("seconds").alias("seconds"),
        F.expr("try_divide(sum(seconds), 60 * sum(n_orders)) AS avg_minutes"),
    )


def history_means(orders: DataFrame) -> DataFrame:
    """Return the mean delivery time per courier, zone and city, and overall.

    Totals are kept in whole seconds, so incremental updates do not accumulate rounding error.
    """
    return _aggregate_contributions(_signed_contributions(orders, 1))


def refreshed_means(
    means: DataFrame, replaced: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return updated means for the groups that lose ``replaced`` orders or gain ``corrections``."""
    deltas = _signed_contributions(corrections, 1).unionByName(
        _signed_contributions(replaced, -1)
    )
    changes = materialise(_aggregate_contributions(deltas))
    return _aggregate_contributions(
        means.join(changes, MEMBER_KEYS, "left_semi").unionByName(changes)
    )
