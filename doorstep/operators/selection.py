"""Compute exact quantiles of a column of any cardinality without a global sort.

``percentile`` collects all distinct values in one task. This module instead uses a sketch to pick
pivots around each target rank, uses exact counts to find the interval containing that rank, and
recurses into only that interval. Each pass shrinks the search space by a factor of about 2,000
and shuffles no rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of values to sort in a single task.
SORTABLE_VALUES = 200_000

_SKETCH_ERROR = 1e-4


def values_at_ranks(
    values: DataFrame, count: int, ranks: Sequence[int]
) -> dict[int, float]:
    """Return the values at 0-based ``ranks`` among ``count`` finite numbers in column ``value``."""
    value = F.col("value")
    if count <= SORTABLE_VALUES:
        sorted_df = values.agg(F.sort_array(F.collect_list(value)).alias("ordered"))
        return dict(
            zip(ranks, sorted_df.selectExpr(*(f"ordered[{r}]" for r in ranks)).first())
        )

    bounds = (
        rank / count + sign * 2 * _SKETCH_ERROR for rank in ranks for sign in (-1, 1)
    )
    probabilities = [min(max(bound, 0.0), 1.0) for bound in bounds]
    pivots = [
        *sorted(set(values.approxQuantile("value", probabilities, _SKETCH_ERROR))),
        math.inf,
    ]
    pivot_counts = values.agg(
        *(
            F.array(F.count_if(value < pivot), F.count_if(value <= pivot))
            for pivot in pivots
        )
    ).first()

    by_rank: dict[int, float] = {}
    previous_pivot, start = -math.inf, 0
    for pivot, (n_below, n_at_or_below) in zip(pivots, pivot_counts):
        if local_ranks := [rank - start for rank in ranks if start <= rank < n_below]:
            interval_df = values.filter((value > previous_pivot) & (value < pivot))
            by_local_rank = values_at_ranks(interval_df, n_below - start, local_ranks)
            by_rank.update(
                {start + rank: rank_value for rank, rank_value in by_local_rank.items()}
            )
        by_rank.update(
            {rank: pivot for rank in ranks if n_below <= rank < n_at_or_below}
        )
        previous_pivot, start = pivot, n_at_or_below
    return by_rank


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return linearly interpolated quantiles of ``column``, ignoring nulls.

    Every quantile is None if the column has no non-null values.
    """
    values = df.select(F.col(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    count = values.count()
    if count == 0:
        return [None] * len(probabilities)
    positions = [probability * (count - 1) for probability in probabilities]
    ranks = sorted(
        {round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)}
    )
    by_rank = values_at_ranks(values, count, ranks)
    return [
        by_rank[int(p)] + (p % 1) * (by_rank[math.ceil(p)] - by_rank[int(p)])
        for p in positions
    ]
