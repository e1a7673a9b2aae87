"""Statistical column expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.times import minutes_to_seconds

# Quantiles for optimistic, typical and pessimistic delivery times.
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Differences below this threshold are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-9


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is 0."""
    return F.try_divide(numerator, denominator)


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with exactly 0."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows matching ``condition``, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def mean_duration(minutes: Column) -> Column:
    """Aggregate recorded durations to a mean that does not depend on partitioning."""
    return safe_divide(F.sum(minutes_to_seconds(minutes)), F.count(minutes) * 60)


def duration_quantiles(weight: Column | int = 1) -> Column:
    """Aggregate ``delivery_minutes`` to an array of its exact P10, P50 and P90.

    ``percentile`` keeps one counter per distinct value and merges them map-side. Cleaned durations
    are whole seconds up to eight hours, so a group of any size needs fewer than 29,000 counters.
    """
    return F.percentile("delivery_minutes", list(QUANTILES.values()), weight)


def quantile_columns(array_column: str, suffix: str = "") -> list[Column]:
    """Unpack a quantile array into ``p10``, ``p50`` and ``p90`` columns, appending ``suffix``."""
    return [
        F.col(array_column)[i].alias(name + suffix) for i, name in enumerate(QUANTILES)
    ]


def pinball_loss(actual: Column, predicted: Column, quantile: float) -> Column:
    """Return the per-row pinball loss, whose expectation is minimised by the true ``quantile``."""
    return F.greatest(
        quantile * (actual - predicted), (1 - quantile) * (predicted - actual)
    )
