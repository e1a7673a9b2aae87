"""Scenario analysis: compare cleaning, feature and staffing results across settings."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.concurrency import run_concurrently
from doorstep.operators import staffing
from doorstep.operators.areas import ZONE_KEYS
from doorstep.operators.reports import union_all
from doorstep.plans.orders import read_enriched
from doorstep.plans.staffing.jobs import select_peak_hotspot_orders
from doorstep.settings import Settings
from doorstep.sources.scratch import materialise
from doorstep.sources.store import Store

SCENARIOS = {
    "default": Settings(),
    "leap": Settings(2024, 0.5, 1800, 18, tuple(2**power for power in range(1, 13))),
    "morning": Settings(2023, 5, 240, 8, (3, 10, 30, 100, 300, 1000)),
}

_REQUIRED_COLUMNS = "order_id delivery_user_id poi_lng poi_lat receipt_dt hour is_weekend delivery_minutes ds"


def _run_scenario(
    spark: SparkSession, input_dir: str, name: str, settings: Settings
) -> DataFrame:
    orders = materialise(
        read_enriched(spark, input_dir, settings).select(*_REQUIRED_COLUMNS.split())
    )
    hotspot_orders = select_peak_hotspot_orders(orders, settings)
    clean_count, weekend_count = orders.selectExpr(
        "count(*)", "count_if(is_weekend = 1)"
    ).first()
    levels = spark.tvf.explode(F.lit(list(settings.courier_levels))).toDF("n_couriers")
    return levels.join(
        staffing.staffing_curve(hotspot_orders, settings), "n_couriers", "left"
    ).select(
        F.lit(name).alias("scenario"),
        "n_couriers",
        F.lit(clean_count).cast("bigint").alias("clean_rows"),
        F.lit(weekend_count).cast("bigint").alias("weekend_orders"),
        *ZONE_KEYS,
        F.lit(hotspot_orders.count() or None).cast("bigint").alias("area_orders"),
        "avg_minutes",
        "is_efficient",
        F.lit(json.dumps(asdict(settings))).alias("settings"),
    )


def run_scenarios(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scenarios: Mapping[str, Settings] = SCENARIOS,
) -> DataFrame:
    """Compare clean order counts and staffing curves across scenarios.

    Scenarios vary the year, duration bounds, peak hour and courier levels. Each starts from the
    full raw input and produces one row per courier level. The published report also includes each
    scenario's settings.
    """
    tasks = (
        partial(_run_scenario, spark, input_dir, *scenario)
        for scenario in scenarios.items()
    )
    results = union_all(run_concurrently(spark, *tasks))
    sorted_results = results.repartition(1).sortWithinPartitions(
        "scenario", "n_couriers"
    )
    return (
        Store(spark, output_dir)
        .replace("reports/scenarios", sorted_results)
        .drop("settings")
    )
