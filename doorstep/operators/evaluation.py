"""Evaluate predicted delivery-time bands on held-out orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.draws import TEST_BUCKETS, split_bucket
from doorstep.functions.stats import (
    QUANTILES,
    ZERO_TOLERANCE,
    mean_duration,
    pinball_loss,
    safe_divide,
    fraction_where,
)
from doorstep.operators.reports import union_all
from doorstep.operators.selection import values_at_ranks
from doorstep.sources.scratch import checkpoint

SEGMENT_DIMENSIONS = ("city", "hour", "ds", "from_dipan_id")
BAND_METRICS = ("p10_coverage", "p90_coverage", "band_share", "band_width")

# Target coverage of the P10-P90 band, as a percentage of deliveries.
BAND_PERCENT = 80


def is_crossed() -> Column:
    """Check for quantile crossing, where a lower quantile is predicted above a higher one."""
    return F.expr("p10 > p50 OR p50 > p90")


def _metric_aggregates() -> list[Column]:
    """Return aggregate expressions for the MAE of P50, followed by the :data:`BAND_METRICS`."""
    return [
        F.expr("avg(abs(delivery_minutes - p50)) AS mae"),
        F.expr("avg(int(delivery_minutes <= p10)) AS p10_coverage"),
        F.expr("avg(int(delivery_minutes <= p90)) AS p90_coverage"),
        F.expr("avg(int(delivery_minutes BETWEEN p10 AND p90)) AS band_share"),
        F.expr("avg(p90 - p10) AS band_width"),
    ]


def evaluate(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Compute MAE, coverage, band width and the improvement over a training-mean baseline."""
    baseline = train.agg(mean_duration(F.col("delivery_minutes"))).scalar()
    metrics = predictions.withColumn("baseline", baseline).agg(
        F.count("*").alias("test_rows"),
        F.expr("avg(abs(delivery_minutes - baseline)) AS baseline_mae"),
        F.count_if(is_crossed()).alias("crossed_rows"),
        *_metric_aggregates(),
    )
    return metrics.select(
        train.agg(F.count("*")).scalar().alias("train_rows"),
        "test_rows",
        "mae",
        "baseline_mae",
        (1 - safe_divide("mae", "baseline_mae")).alias("improvement"),
        *BAND_METRICS,
        "crossed_rows",
    )


def calibration_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute error and coverage per city, hour, day and depot in one pass over the predictions."""
    segments = ", ".join(f"'{name}', string({name})" for name in SEGMENT_DIMENSIONS)
    stacked = predictions.selectExpr(
        f"stack({len(SEGMENT_DIMENSIONS)}, {segments}) AS (dimension, segment)",
        "delivery_minutes",
        *QUANTILES,
    )
    return stacked.groupBy("dimension", "segment").agg(
        F.count("*").alias("test_rows"), *_metric_aggregates()
    )


def quantile_losses(predictions: DataFrame) -> DataFrame:
    """Return the mean pinball loss and coverage of ``predictions``, one row per quantile."""
    actual = F.col("delivery_minutes")
    metrics = (
        F.struct(
            F.lit(round(100 * quantile)).alias("quantile_pct"),
            F.count("*").alias("test_rows"),
            F.avg(pinball_loss(actual, F.col(name), quantile)).alias("pinball_loss"),
            fraction_where(actual <= F.col(name) + ZERO_TOLERANCE).alias("coverage"),
        )
        for name, quantile in QUANTILES.items()
    )
    return predictions.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def compare_methods(predictions_by_method: Mapping[str, DataFrame]) -> DataFrame:
    """Return the :func:`quantile_losses` of each method's predictions."""
    return union_all(
        quantile_losses(predictions).select(F.lit(method).alias("method"), "*")
        for method, predictions in predictions_by_method.items()
    )


def conformalise_band(predictions: DataFrame) -> DataFrame:
    """Widen or narrow the band by a constant margin to reach its target coverage.

    This is conformalised quantile regression (Romano et al., 2019). Half of the test orders form
    the calibration set that determines the margin; the other half is returned for evaluation.
    """
    scored = checkpoint(
        predictions.select(
            "order_id",
            "p10",
            "p90",
            F.expr("greatest(p10 - delivery_minutes, delivery_minutes - p90) AS miss"),
            (split_bucket(F.col("order_id")) < TEST_BUCKETS // 2).alias("calibrates"),
        )
    )
    calibration_scores = scored.filter("calibrates").selectExpr("miss AS value")
    margin = 0.0
    if count := calibration_scores.count():
        rank = min(-(-BAND_PERCENT * (count + 1) // 100), count) - 1
        margin = values_at_ranks(calibration_scores, count, [rank])[rank]
    return scored.filter("NOT calibrates").select(
        "order_id",
        F.lit(margin).alias("margin"),
        (F.col("p10") - margin).alias("band_low"),
        (F.col("p90") + margin).alias("band_high"),
        (F.col("miss") <= 0).alias("was_inside"),
        (F.col("miss") <= margin + ZERO_TOLERANCE).alias("is_inside"),
    )


def late_deliveries_by_courier(predictions: DataFrame) -> DataFrame:
    """Report how often and by how much each courier's deliveries exceeded their predicted P90."""
    overrun = F.expr("if(delivery_minutes > p90, delivery_minutes - p90, NULL)")
    overrun_desc = F.when(
        F.col("overrun").isNotNull(), F.struct(-F.col("overrun"), "order_id")
    )
    return (
        predictions.filter("delivery_user_id IS NOT NULL")
        .withColumn("overrun", overrun)
        .groupBy("delivery_user_id")
        .agg(
            F.count("*").alias("test_rows"),
            F.count("overrun").alias("late_orders"),
            safe_divide(F.count("overrun"), F.count("*")).alias("late_share"),
            F.avg("overrun").alias("mean_overrun"),
            F.min_by("order_id", overrun_desc).alias("worst_order_id"),
        )
    )
