"""Demand and delivery times by zone, courier and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.grid import parse_zone_indices
from doorstep.functions.stats import (
    duration_quantiles,
    mean_duration,
    quantile_columns,
    safe_divide,
)
from doorstep.operators.batches import BATCH_ROWS
from doorstep.operators.features import count_orders_per_window
from doorstep.operators.model_inputs import History, aggregate_courier_visits
from doorstep.operators.selection import exact_quantiles
from doorstep.operators.skew import top_n_per_key

TOP_WINDOWS = 20


def summarise_zones(features: DataFrame) -> DataFrame:
    """Return one row with order, zone and block counts, orders per zone and the rush-hour share."""
    return features.agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("zone").alias("zones"),
        F.count_distinct("zone_fine").alias("fine_zones"),
        F.avg("is_rush").alias("rush_share"),
    ).withColumn("orders_per_zone", safe_divide("n_orders", "zones"))


def _density_stats(features: DataFrame) -> Column:
    """Return the mean, median and maximum demand density, weighting each order equally."""
    if "demand_density" in features.columns:
        densities = features.selectExpr(
            "demand_density AS density", "1 AS orders"
        ).dropna()
    else:
        densities = count_orders_per_window(features, "zone", "density").selectExpr(
            "*", "density AS orders"
        )
    # k distinct densities require at least k * k / 2 orders, so the percentile buffer stays small.
    stats_sql = """struct(sum(double(density) * orders) / sum(orders) AS density_mean,
                        percentile(density, 0.5, orders) AS density_median,
                        max(density) AS density_max)"""
    return densities.selectExpr(stats_sql).scalar()


def feature_summary(features: DataFrame) -> DataFrame:
    """Summarise zones, demand density, distance and rush-hour share to sanity-check features."""
    dist_median, dist_p90 = exact_quantiles(features, "dist_m", [0.5, 0.9])
    totals = summarise_zones(features).withColumn("density", _density_stats(features))
    return totals.select(
        "n_orders",
        "zones",
        "fine_zones",
        "orders_per_zone",
        "density.*",
        F.lit(dist_median).cast("double").alias("dist_median"),
        F.lit(dist_p90).cast("double").alias("dist_p90"),
        "rush_share",
    )


def summarise_days(orders: DataFrame) -> DataFrame:
    """Return the order count, receipt time range and number of date mismatches per ``ds``."""
    return orders.groupBy("ds").agg(
        F.count("*").alias("n_orders"),
        F.min("receipt_dt").alias("first_receipt_dt"),
        F.max("receipt_dt").alias("last_receipt_dt"),
        F.expr(
            "count_if(NOT ds <=> month(receipt_dt) * 100 + day(receipt_dt)) AS misfiled_orders"
        ),
    )


def top_demand_windows(orders: DataFrame, limit: int = TOP_WINDOWS) -> DataFrame:
    """Return the top ``limit`` (zone, 15-minute window) pairs by order count."""
    windows = count_orders_per_window(orders, "zone", "n_orders").withColumns(
        parse_zone_indices(F.col("zone"))
    )
    sort_order = [F.desc("n_orders"), "time_window", "zrow", "zcol"]
    return top_n_per_key(windows, [], sort_order, limit, place="demand_rank").select(
        "demand_rank", "zone", "time_window", "n_orders"
    )


def aggregate_courier_windows(orders: DataFrame) -> DataFrame:
    """Count orders and distinct delivery zones per courier and 15-minute window."""
    return (
        orders.filter("delivery_user_id IS NOT NULL")
        .groupBy("delivery_user_id", "time_window")
        .agg(
            F.count("*").alias("courier_load"), F.count_distinct("zone").alias("zones")
        )
    )


def zone_profile(orders: DataFrame) -> DataFrame:
    """Return each zone's grid position, order volume, courier count and delivery times."""
    by_zone = orders.filter("zone IS NOT NULL").groupBy("zone")
    # Aggregate separately from the distinct counts, or every distinct value carries quantile state.
    duration_stats = by_zone.agg(
        F.count("*").alias("n_orders"),
        mean_duration(F.col("delivery_minutes")).alias("avg_minutes"),
        duration_quantiles().alias("quantiles"),
    )
    distinct_counts = by_zone.agg(
        F.count_distinct("zone_fine").alias("fine_zones"),
        F.count_distinct("delivery_user_id").alias("couriers"),
    )
    _, median, p90 = quantile_columns("quantiles", "_minutes")
    profile = duration_stats.join(distinct_counts, "zone").withColumns(
        parse_zone_indices(F.col("zone"))
    )
    return profile.select(
        "zone",
        "zrow",
        "zcol",
        "n_orders",
        "fine_zones",
        "couriers",
        "avg_minutes",
        median,
        p90,
        (F.col("n_orders") >= BATCH_ROWS).alias("is_eligible"),
    )


def courier_profile(orders: DataFrame) -> DataFrame:
    """Return each courier's volume, peak load and pace relative to the mean of the zones served."""
    courier_key = "delivery_user_id"
    assigned_orders = orders.filter(f"{courier_key} IS NOT NULL")
    duration_stats = assigned_orders.groupBy(courier_key).agg(
        F.count("*").alias("n_orders"),
        mean_duration(F.col("delivery_minutes")).alias("avg_minutes"),
        F.percentile("delivery_minutes", 0.9).alias("p90_minutes"),
    )
    active_days = assigned_orders.groupBy(courier_key).agg(
        F.count_distinct("ds").alias("n_days")
    )
    windows = count_orders_per_window(assigned_orders, courier_key, "load")
    peak_loads = windows.groupBy(courier_key).agg(F.max("load").alias("max_load"))
    visits = aggregate_courier_visits(orders)
    baselines = (
        History.from_visits(visits)
        .with_zone_mean(
            visits.filter(f"{courier_key} IS NOT NULL"), spread_by=courier_key
        )
        .groupBy(courier_key)
        .agg(
            F.count_distinct("zone").alias("zones"),
            F.expr("sum(n_orders * zone_avg_min) / sum(n_orders) AS usual_minutes"),
        )
    )
    profile = (
        duration_stats.join(active_days, courier_key)
        .join(peak_loads, courier_key)
        .join(baselines, courier_key)
    )
    return profile.select(
        courier_key,
        "n_orders",
        "n_days",
        "zones",
        "max_load",
        "avg_minutes",
        "p90_minutes",
        "usual_minutes",
        safe_divide("avg_minutes", "usual_minutes").alias("pace_ratio"),
    )


def hourly_demand_profile(orders: DataFrame) -> DataFrame:
    """Return demand and delivery-time quantiles per city and hour, split by weekday and weekend."""
    hourly_stats = orders.groupBy("city", "is_weekend", "hour").agg(
        F.count("*").alias("n_orders"), duration_quantiles().alias("quantiles")
    )
    day_type_window = Window.partitionBy("city", "is_weekend")
    return hourly_stats.select(
        "city",
        "is_weekend",
        "hour",
        "n_orders",
        safe_divide("n_orders", F.sum("n_orders").over(day_type_window)).alias(
            "order_share"
        ),
        *quantile_columns("quantiles", "_minutes"),
        (
            F.row_number().over(day_type_window.orderBy(F.desc("n_orders"), "hour"))
            == 1
        ).alias("is_busiest"),
    )
