"""Location, distance, calendar and demand features that require no delivery history."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions import grid
from doorstep.functions.times import calendar_columns
from doorstep.operators.skew import join_lookup, with_salt
from doorstep.sources.sizes import is_broadcastable

# Features that count orders per key and 15-minute window, including the current row.
WINDOW_COUNTS = {"demand_density": "zone", "courier_load": "delivery_user_id"}

# Each day of the feature table is split into hash buckets of about this many orders.
PIECE_ROWS = 200_000

# Maximum number of orders in a 15-minute window for it to be processed by a single task.
MAX_QUARTER_HOUR_ROWS = 250_000


def with_spatiotemporal_features(orders: DataFrame) -> DataFrame:
    """Add the row-level features: zone, block, pickup distance and calendar columns."""
    lng, lat = F.col("poi_lng"), F.col("poi_lat")
    if {"receipt_lng", "receipt_lat"} <= set(orders.columns):
        distance = grid.length(lng - F.col("receipt_lng"), lat - F.col("receipt_lat"))
    else:
        distance = F.lit(None).cast("double")
    return orders.withColumns(
        {
            "zone": grid.cell_of(lng, lat),
            "zone_fine": grid.cell_of(lng, lat, grid.BLOCK_METRES),
            "dist_m": distance,
            **calendar_columns(F.col("receipt_dt")),
        }
    )


def filter_zoned_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that have a zone and add its grid indices as ``zrow`` and ``zcol``."""
    lng, lat = F.col("poi_lng"), F.col("poi_lat")
    return orders.filter(lng.isNotNull() & lat.isNotNull()).withColumns(
        {"zrow": grid.cell_index(lat), "zcol": grid.cell_index(lng)}
    )


def count_orders_per_window(orders: DataFrame, key: str, name: str) -> DataFrame:
    """Count orders per non-null ``key`` and 15-minute window, as column ``name``."""
    return (
        orders.filter(F.col(key).isNotNull() & F.col("time_window").isNotNull())
        .groupBy(key, "time_window")
        .agg(F.count("*").alias(name))
    )


def find_window_peers(orders: DataFrame, reference_orders: DataFrame) -> DataFrame:
    """Return ``orders`` that match any of ``reference_orders`` on window and zone or courier."""
    flagged = orders
    for key in WINDOW_COUNTS.values():
        windows = reference_orders.selectExpr(
            key, "time_window", f"true AS shares_{key}"
        ).distinct()
        flagged = flagged.join(windows, [key, "time_window"], "left")
    matches_any_key = " OR ".join(f"shares_{key}" for key in WINDOW_COUNTS.values())
    return flagged.filter(matches_any_key).select(*orders.columns)


def _salted_count(key: str, *partition_cols: str) -> Column:
    """Count orders per ``key`` and 15-minute window on the output of ``with_salt``."""
    window_count = F.count("*").over(
        Window.partitionBy(*partition_cols, key, "time_window", "salt")
    )
    has_keys = F.col(key).isNotNull() & F.col("time_window").isNotNull()
    return F.when(has_keys, F.coalesce("key_rows", window_count))


def _quarter_hours_fit_tasks(orders: DataFrame) -> bool:
    window_sizes = orders.groupBy("time_window").count()
    return window_sizes.filter(F.col("count") > MAX_QUARTER_HOUR_ROWS).isEmpty()


def with_window_counts(
    orders: DataFrame,
    names: Iterable[str] = WINDOW_COUNTS,
    among: DataFrame | None = None,
    is_subset: bool = True,
) -> DataFrame:
    """Add the requested :data:`WINDOW_COUNTS` columns that are missing from ``orders``.

    Pass the full set of orders to count as ``among`` if ``orders`` is a subset (``is_subset``) or
    is expensive to read. A full dataset too large to broadcast is counted with window functions
    instead of a join to aggregated counts.
    """
    is_full_dataset = among is None or not is_subset
    result = orders
    among = orders if among is None else among
    missing_cols = [name for name in names if name not in orders.columns]
    use_window_functions = (
        bool(missing_cols) and is_full_dataset and not is_broadcastable(among)
    )
    if (
        use_window_functions
        and len(missing_cols) > 1
        and _quarter_hours_fit_tasks(among)
    ):
        # Repartition once so that the window functions for all keys share a single shuffle.
        result = result.repartition("time_window")
    for name in missing_cols:
        key = WINDOW_COUNTS[name]
        if use_window_functions:
            salted = with_salt(result, [key, "time_window"], among)
            result = salted.select(*result.columns, _salted_count(key).alias(name))
        else:
            # Most windows hold one order. Omitting them makes the lookup several times smaller.
            multi_order_counts = count_orders_per_window(among, key, name).filter(
                f"{name} > 1"
            )
            default_count = f"if({key} IS NULL OR time_window IS NULL, NULL, 1)"
            result = join_lookup(
                result,
                multi_order_counts.selectExpr("*", f"{name} AS key_rows"),
                [key, "time_window"],
            ).selectExpr(*result.columns, f"nvl({name}, {default_count}) AS {name}")
    return result


def order_features(clean: DataFrame) -> DataFrame:
    """Build the feature table: clean orders with spatiotemporal features and demand density.

    A single shuffle co-locates rows for both the window count and the date-partitioned write. Only
    the clean columns are shuffled; the feature columns are added afterwards.
    """
    enriched = with_spatiotemporal_features(clean)
    dated = enriched.withColumn("day", F.to_date("receipt_dt"))
    buckets_per_day = dated.groupBy("day").agg(
        F.ceil(F.count("*") / PIECE_ROWS).alias("pieces")
    )
    bucket = F.expr("pmod(xxhash64(zone, time_window, salt), nvl(pieces, 1)) AS piece")
    repartitioned = (
        with_salt(dated, ["zone", "time_window"], enriched)
        .join(F.broadcast(buckets_per_day), "day", "left")
        .select(*clean.columns, "key_rows", "salt", "day", bucket)
        .repartition("day", "piece")
    )
    density = _salted_count("zone", "day", "piece")
    features = with_spatiotemporal_features(repartitioned).withColumn(
        "demand_density", density
    )
    return features.drop("key_rows", "salt", "day", "piece")
