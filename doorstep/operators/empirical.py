"""Empirical delivery-time bands from the quantiles of the most specific group with enough rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import QUANTILES, duration_quantiles, quantile_columns
from doorstep.operators.skew import join_lookup

MIN_BASIS_ROWS = 50

# Grouping keys for each fallback level, most specific first. The final fallback is "all".
FALLBACK_GROUP_KEYS = {
    "zone_hour": ["zone", "hour"],
    "zone": ["zone"],
    "city": ["city"],
}


def fit_bands(train: DataFrame) -> DataFrame:
    """Compute training quantiles overall and per group with at least ``MIN_BASIS_ROWS`` rows."""
    basis = """CASE WHEN grouping(hour) = 0 THEN 'zone_hour'
                    WHEN grouping(zone) = 0 THEN 'zone'
                    WHEN grouping(city) = 0 THEN 'city'
                    ELSE 'all' END AS basis"""
    groups = train.groupingSets(
        [*FALLBACK_GROUP_KEYS.values(), []], "zone", "hour", "city"
    ).agg(
        F.expr(basis),
        F.count("*").alias("basis_rows"),
        duration_quantiles().alias("quantiles"),
    )
    is_valid = f"basis = 'all' OR (basis_rows >= {MIN_BASIS_ROWS} AND nvl(zone, city) IS NOT NULL)"
    return groups.filter(is_valid).select(
        "basis", "zone", "hour", "city", "basis_rows", *quantile_columns("quantiles")
    )


def _band() -> Column:
    return F.struct("basis", "basis_rows", *QUANTILES)


def _overall_band(bands: DataFrame) -> Column:
    return bands.filter("basis = 'all'").select(_band()).scalar()


def with_overall_band(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the quantiles of the full training set to every order."""
    return orders.withColumn("band", _overall_band(bands)).select(
        *orders.columns, "band.*"
    )


def with_bands(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``basis``, ``basis_rows``, ``p10``, ``p50`` and ``p90`` from the most specific group."""
    joined = orders
    for basis, keys in FALLBACK_GROUP_KEYS.items():
        lookup = bands.filter(f"basis = '{basis}'").select(
            *keys, F.col("basis_rows").alias("key_rows"), _band().alias(f"{basis}_band")
        )
        joined = join_lookup(joined, lookup, keys)
    best_match = F.coalesce(
        *(f"{basis}_band" for basis in FALLBACK_GROUP_KEYS), _overall_band(bands)
    )
    return (
        joined.withColumn("band", best_match)
        .select(*orders.columns, "band.*")
        .fillna({"basis": "all", "basis_rows": 0})
    )
