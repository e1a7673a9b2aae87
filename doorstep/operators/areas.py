"""Dispatch areas: square blocks of zones around a centre zone.

To avoid range joins, metrics are pre-aggregated per zone and then replicated to the few centres
whose area contains that zone, so only equality on keys is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import (
    duration_quantiles,
    mean_duration,
    quantile_columns,
    safe_divide,
)
from doorstep.operators.features import filter_zoned_orders
from doorstep.operators.skew import top_n_per_key, join_lookup, repartition_by_keys
from doorstep.settings import Settings
from doorstep.sources.scratch import checkpoint

# Area radius in zones (a 7x7 block), and the number of densest zones evaluated as candidate centres
# for the busiest area.
AREA_RADIUS = 3
CANDIDATE_CENTRES = 50

ZONE_KEYS = ("zrow", "zcol")

# Zones are partitioned in square tiles of 2**_PATCH_BITS zones per side.
_PATCH_BITS = 3


def zoned_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have a zone, with the columns needed for area and staffing metrics."""
    return filter_zoned_orders(orders).select(
        "order_id",
        *ZONE_KEYS,
        "delivery_user_id",
        "receipt_dt",
        "hour",
        "delivery_minutes",
        "ds",
    )


def _is_peak_hour(orders: DataFrame, settings: Settings | None = None) -> Column:
    return F.col("hour") == Settings.of(orders.sparkSession, settings).peak_hour


def peak_orders(orders: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Return :func:`zoned_orders` for the peak hour."""
    return zoned_orders(orders.filter(_is_peak_hour(orders, settings)))


def zone_counts(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count orders per zone and ``keys`` as ``n_orders``."""
    return orders.groupBy(*keys, *ZONE_KEYS).agg(F.count("*").alias("n_orders"))


def explode_to_neighbours(df: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every zone within ``radius``.

    ``ring`` is the Chebyshev distance from the source zone. ``move`` encodes the offset as an
    integer, such that opposite offsets are negatives of each other.
    """
    offsets_sql = f"explode(sequence({-radius}, {radius}))"
    exploded_df = df.selectExpr("*", f"{offsets_sql} AS north").selectExpr(
        "*", f"{offsets_sql} AS east"
    )
    return exploded_df.selectExpr(
        *(name for name in df.columns if name not in ZONE_KEYS),
        "zrow + north AS zrow",
        "zcol + east AS zcol",
        "greatest(abs(north), abs(east)) AS ring",
        f"north * {2 * radius + 1} + east AS move",
    )


def _colocate_neighbours(df: DataFrame, *keys: str) -> DataFrame:
    """Colocate nearby zones so partial aggregation merges most replicas before the shuffle."""
    return repartition_by_keys(
        df, *(F.shiftright(zone_key, _PATCH_BITS) for zone_key in ZONE_KEYS), *keys
    )


def aggregate_over_areas(
    zones: DataFrame, radius: int, *aggregates: Column
) -> DataFrame:
    """Aggregate the zones within ``radius`` of each zone. Expects one row per zone."""
    return (
        explode_to_neighbours(_colocate_neighbours(zones), radius)
        .groupBy(*ZONE_KEYS)
        .agg(F.min("ring").alias("nearest"), *aggregates)
        .filter("nearest = 0")
        .drop("nearest")
    )


def count_distinct_over_areas(
    df: DataFrame,
    radius: int,
    value_cols: Sequence[str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count distinct non-null ``value_cols`` within ``radius`` of each zone as ``output_col``."""
    distinct_df = df.select(*keys, *ZONE_KEYS, *value_cols).distinct()
    return (
        explode_to_neighbours(
            _colocate_neighbours(distinct_df, *keys, *value_cols), radius
        )
        .groupBy(*keys, *ZONE_KEYS)
        .agg(F.count_distinct(*value_cols).alias(output_col))
    )


def explode_to_areas(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Replicate each row to every area that contains it and is centred on a non-empty zone.

    ``zrow`` and ``zcol`` are replaced with the centre's coordinates. A bitmask marks the offsets
    that lead to a centre, which avoids shuffling unneeded replicas.
    """
    middle_bit = (2 * AREA_RADIUS + 1) ** 2 // 2
    centre_masks = aggregate_over_areas(
        zone_counts(df),
        AREA_RADIUS,
        F.expr(f"bit_or(shiftleft(1L, {middle_bit} - move)) AS centres"),
        F.expr("sum(n_orders) FILTER (WHERE ring = 0) AS key_rows"),
    )
    joined_df = repartition_by_keys(
        join_lookup(df, centre_masks, ZONE_KEYS, spread_by=spread_by),
        *ZONE_KEYS,
        *spread_by,
    )
    exploded_df = explode_to_neighbours(joined_df, AREA_RADIUS)
    return exploded_df.filter(f"bit_get(centres, {middle_bit} + move) = 1").select(
        *df.columns
    )


def area_order_counts(orders: DataFrame) -> DataFrame:
    """Count orders, peak-hour orders and non-empty zones around each zone for radii 0 to 3."""
    zones = (
        filter_zoned_orders(orders)
        .groupBy(*ZONE_KEYS)
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if(_is_peak_hour(orders)).alias("at_peak"),
        )
    )
    radius_aggregates = (
        F.expr(f"""struct({radius} AS radius,
                       sum(n_orders) FILTER (WHERE ring <= {radius}) AS n_orders,
                       sum(at_peak) FILTER (WHERE ring <= {radius}) AS peak_orders,
                       count_if(ring <= {radius}) AS zones)""")
        for radius in range(AREA_RADIUS + 1)
    )
    areas = aggregate_over_areas(
        zones, AREA_RADIUS, F.array(*radius_aggregates).alias("radii")
    )
    return areas.select(*ZONE_KEYS, F.inline("radii")).select(
        "radius", *ZONE_KEYS, "n_orders", "peak_orders", "zones"
    )


def busiest_centres(zones: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find the busiest area per ``keys`` around the densest zones in :func:`zone_counts`."""
    densest_zones = top_n_per_key(
        zones, keys, [F.desc("n_orders"), *ZONE_KEYS], CANDIDATE_CENTRES, "candidate"
    )
    candidates = densest_zones.selectExpr(
        *keys,
        *ZONE_KEYS,
        "candidate",
        "struct(zrow, zcol, n_orders AS centre_orders) AS centre",
    )
    areas = (
        explode_to_neighbours(candidates, AREA_RADIUS)
        .join(zones, [*keys, *ZONE_KEYS])
        .groupBy(*keys, "candidate", "centre")
        .agg(F.sum("n_orders").alias("area_orders"))
    )
    busiest_areas = top_n_per_key(areas, keys, [F.desc("area_orders"), "candidate"])
    return busiest_areas.select(*keys, "centre.*", "area_orders")


def city_hour_hotspots(orders: DataFrame) -> DataFrame:
    """Return the busiest area per city and hour, with its share of that hour's orders."""
    keys = ["city", "hour"]
    zones = checkpoint(
        zone_counts(filter_zoned_orders(orders).filter("city IS NOT NULL"), keys)
    )
    totals = zones.groupBy(*keys).agg(F.sum("n_orders").alias("all_orders"))
    return (
        busiest_centres(zones, keys)
        .join(totals, keys)
        .withColumn("area_share", safe_divide("area_orders", "all_orders"))
        .drop("all_orders")
    )


def hotspot_orders(zoned_df: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Filter :func:`zoned_orders` to the area that is busiest during the peak hour.

    ``zrow`` and ``zcol`` are replaced with the centre's coordinates; ``centre_orders`` is added.
    """
    centre = busiest_centres(
        zone_counts(zoned_df.filter(_is_peak_hour(zoned_df, settings)))
    ).first()
    centre_values = centre.asDict() if centre else {}
    row, col, centre_orders = (
        F.lit(centre_values.get(name)).cast("bigint")
        for name in (*ZONE_KEYS, "centre_orders")
    )
    return zoned_df.filter(
        F.col("zrow").between(row - AREA_RADIUS, row + AREA_RADIUS)
        & F.col("zcol").between(col - AREA_RADIUS, col + AREA_RADIUS)
    ).withColumns({"zrow": row, "zcol": col, "centre_orders": centre_orders})


def _orders_per_hour() -> Column:
    return F.expr("area_orders / greatest(n_days, 1)")


def hotspot_calibration(hotspot_df: DataFrame) -> DataFrame:
    """Compute the arrival rate and delivery-time statistics of peak-hour :func:`hotspot_orders`."""
    metrics = hotspot_df.groupBy(*ZONE_KEYS, "centre_orders").agg(
        F.count("*").alias("area_orders"),
        F.count_distinct("ds").alias("n_days"),
        F.percentile("delivery_minutes", 0.5).alias("median_minutes"),
        mean_duration(F.col("delivery_minutes")).alias("mean_minutes"),
    )
    return metrics.select(
        *ZONE_KEYS,
        "centre_orders",
        "area_orders",
        "n_days",
        _orders_per_hour().alias("orders_per_hour"),
        (_orders_per_hour() / 60).alias("arrivals_per_minute"),
        "median_minutes",
        "mean_minutes",
    )


def area_peak_calibration(peak_df: DataFrame) -> DataFrame:
    """Compute the arrival rate and exact delivery-time quantiles for the area around each zone."""
    duration_counts = zone_counts(peak_df, ["delivery_minutes"])
    duration_stats = (
        repartition_by_keys(
            explode_to_areas(duration_counts, ["delivery_minutes"]), *ZONE_KEYS
        )
        .groupBy(*ZONE_KEYS)
        .agg(
            F.sum("n_orders").alias("area_orders"),
            F.expr("sum(n_orders * delivery_minutes) / sum(n_orders) AS mean_minutes"),
            duration_quantiles(F.col("n_orders")).alias("quantiles"),
        )
    )
    day_counts = count_distinct_over_areas(peak_df, AREA_RADIUS, ["ds"], "n_days")
    return duration_stats.join(day_counts, list(ZONE_KEYS)).select(
        *ZONE_KEYS,
        "area_orders",
        "n_days",
        _orders_per_hour().alias("orders_per_hour"),
        "mean_minutes",
        *quantile_columns("quantiles", "_minutes"),
    )
