"""Dashboard table with the headline metrics of all stages."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from doorstep.concurrency import run_concurrently
from doorstep.operators import audit, importance, profiles, staffing
from doorstep.operators.areas import ZONE_KEYS
from doorstep.operators.batches import RADIUS_KM
from doorstep.plans.dispatch.jobs import compute_radius_gains
from doorstep.plans.eta.jobs import compute_held_out_metrics
from doorstep.plans.orders import read_features
from doorstep.plans.staffing.jobs import select_peak_hotspot_orders
from doorstep.sources.inputs import read_input
from doorstep.sources.store import Store


def _collect_metrics(
    df: DataFrame, *metric_exprs: str
) -> list[tuple[str, float | None]]:
    """Collect ``(name, value)`` pairs from a DataFrame of at most one row, with None if missing."""
    metrics_df = df.selectExpr(*metric_exprs)
    row = next(iter(metrics_df.collect()), [None] * len(metric_exprs))
    return [
        (name, None if x is None else float(x))
        for name, x in zip(metrics_df.columns, row)
    ]


def compute_headline_metrics(
    raw: DataFrame, features: DataFrame, trees: DataFrame
) -> DataFrame:
    """Return 16 ``(metric, value)`` rows on cleaning, zones, predictions, dispatch and staffing."""
    sections = run_concurrently(
        raw.sparkSession,
        lambda: _collect_metrics(
            audit.cleaning_funnel(raw), "raw_rows", "clean_rows", "retention"
        ),
        lambda: _collect_metrics(
            profiles.summarise_zones(features), "zones", "orders_per_zone"
        ),
        lambda: _collect_metrics(
            audit.duration_summary(features), "p10_minutes", "p90_minutes"
        ),
        lambda: _collect_metrics(
            compute_held_out_metrics(features, trees),
            "mae",
            "p90_coverage",
            "improvement AS mae_improvement",
        ),
        lambda: _collect_metrics(
            importance.history_gain_share(importance.compute_gain_importance(trees)),
            "history_gain_share",
        ),
        lambda: _collect_metrics(
            compute_radius_gains(features, trees).filter(f"radius = {max(RADIUS_KM)}"),
            "improvement AS widest_dispatch_improvement",
        ),
        lambda: _collect_metrics(
            staffing.compute_staffing_levels(
                select_peak_hotspot_orders(features), ZONE_KEYS
            ),
            "understaffed_minutes",
            "efficient_couriers",
            "efficient_minutes",
            "1 - efficient_minutes / understaffed_minutes AS staffing_cut",
        ),
    )
    names, values = zip(*(metric for section in sections for metric in section))
    table = pa.table({"metric": names, "value": pa.array(values, pa.float64())})
    return raw.sparkSession.createDataFrame(table).coalesce(1)


def dashboard_figures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the headline metrics of every stage as one table for the results dashboard."""
    raw = read_input(spark, input_dir, "raw_deliveries")
    trees = read_input(spark, input_dir, "eta_trees")
    extra_columns = ("poi_lng", "poi_lat", "zone_fine", "receipt_dt", "ds")
    features = read_features(spark, input_dir, *extra_columns)
    return Store(spark, output_dir).replace(
        "dashboard", compute_headline_metrics(raw, features, trees)
    )
