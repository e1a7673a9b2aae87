"""Estimates from mergeable sketches, for histories too large to count or sort exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import QUANTILES, quantile_columns
from doorstep.operators.areas import AREA_RADIUS, ZONE_KEYS, aggregate_over_areas
from doorstep.operators.features import filter_zoned_orders

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error below 0.6% with 99% confidence.
_KLL_SIZE = 512

# Blocks with at least 0.2% of all orders are busy, and those below 0.1% are not. The threshold lies
# between the two. This many counters limit the frequent-items sketch error to 0.03% of all orders.
_BUSY_SHARE_THRESHOLD = 0.0015
_MAX_TRACKED_BLOCKS = 10_000

_COVERAGE_COLUMNS = {
    "zones": "zone",
    "fine_zones": "zone_fine",
    "couriers": "delivery_user_id",
}


def zone_coverage(orders: DataFrame) -> DataFrame:
    """Estimate distinct zones, blocks and couriers per city and day, per city and overall.

    The orders are scanned once; the city and overall estimates come from merging daily sketches.
    """
    daily_sketches = orders.groupBy("city", "ds").agg(
        F.count("*").alias("n_orders"),
        *(
            F.hll_sketch_agg(column, _HLL_BITS).alias(name)
            for name, column in _COVERAGE_COLUMNS.items()
        ),
    )
    estimates = daily_sketches.rollup("city", "ds").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'city' ELSE 'all' END AS scope"
        ),
        F.sum("n_orders").alias("n_orders"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _COVERAGE_COLUMNS
        ),
    )
    return estimates.select("scope", "city", "ds", "n_orders", *_COVERAGE_COLUMNS)


def area_service_times(orders: DataFrame) -> DataFrame:
    """Estimate delivery-time quantiles for the area around each zone.

    Each zone is sketched once. The sketch, rather than the zone's orders, is replicated to the
    areas that contain the zone.
    """
    zone_sketches = (
        filter_zoned_orders(orders)
        .groupBy(*ZONE_KEYS)
        .agg(
            F.count("*").alias("n_orders"),
            F.kll_sketch_agg_double("delivery_minutes", _KLL_SIZE).alias("sketch"),
        )
    )
    area_sketches = aggregate_over_areas(
        zone_sketches,
        AREA_RADIUS,
        F.sum("n_orders").alias("n_orders"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    return area_sketches.withColumn("quantiles", quantiles).select(
        *ZONE_KEYS, "n_orders", *quantile_columns("quantiles", "_minutes")
    )


def busy_blocks(orders: DataFrame) -> DataFrame:
    """Find 200 m blocks with a high share of all orders, using a single-pass top-k sketch."""
    top_k = int(2 / _BUSY_SHARE_THRESHOLD)
    top_blocks = orders.filter("zone_fine IS NOT NULL").agg(
        F.count("*").alias("total_orders"),
        F.expr(f"approx_top_k(zone_fine, {top_k}, {_MAX_TRACKED_BLOCKS}) AS blocks"),
    )
    return top_blocks.select(
        F.inline("blocks").alias("zone_fine", "n_orders"), "total_orders"
    ).filter(F.col("n_orders") >= _BUSY_SHARE_THRESHOLD * F.col("total_orders"))
