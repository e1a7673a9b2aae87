"""Measure the minutes saved by optimal assignment over the greedy baseline on sampled batches.

Every batch has a complete cost matrix of the same small size, so both totals are plain column
expressions. Matrices of any other shape are handled by :mod:`doorstep.operators.assignment`.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import safe_divide, snap_to_zero
from doorstep.operators.batches import BATCH_SIZE, RADIUS_KM

# A batch counts as improved if it saves more minutes than this.
MIN_SAVING = 1e-6

# Process orders by ascending minimum cost, assigning each its cheapest available courier.
_GREEDY_TOTAL_SQL = f"""
    aggregate(
        sort_array(transform(
            sequence(0, {BATCH_SIZE - 1}),
            i -> struct(array_min(slice(costs, i * {BATCH_SIZE} + 1, {BATCH_SIZE})) AS cheapest, i))
        ).i,
        cast(array() AS array<struct<cost: double, j: int>>),
        (taken, i) -> array_append(taken, array_min(transform(
            array_except(sequence(0, {BATCH_SIZE - 1}), taken.j),
            j -> struct(costs[i * {BATCH_SIZE} + j] AS cost, j)))),
        taken -> aggregate(taken.cost, 0D, (total, cost) -> total + cost))"""


def _min_cost_column(couriers: Iterable[int]) -> str:
    """Name the column for the minimum cost of assigning the first k orders to these k couriers."""
    return "least_" + "".join(map(str, couriers))


def _held_karp_step(i: int) -> list[str]:
    """Build the SQL for the step of the Held-Karp (1962) recurrence that assigns order ``i``."""
    columns = []
    for couriers in combinations(range(BATCH_SIZE), i + 1):
        candidate_costs = [
            f"{_min_cost_column(c for c in couriers if c != j)} + costs[{i * BATCH_SIZE + j}]"
            for j in couriers
        ]
        min_cost = f"least({', '.join(candidate_costs)})" if i else candidate_costs[0]
        columns.append(f"{min_cost} AS {_min_cost_column(couriers)}")
    return columns


def compute_batch_totals(batch_costs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each batch's ``greedy_minutes`` and ``optimal_minutes`` from its ``cost`` array."""
    totals = batch_costs.selectExpr(
        *keys, "cost AS costs", f"0D AS {_min_cost_column(())}"
    )
    for i in range(BATCH_SIZE):
        totals = totals.selectExpr(*keys, "costs", *_held_karp_step(i))
    optimal_col = _min_cost_column(range(BATCH_SIZE))
    # When greedy finds the optimum, floating-point summation order must not make it look better.
    return totals.selectExpr(
        *keys, optimal_col, f"{_GREEDY_TOTAL_SQL} AS greedy_minutes"
    ).selectExpr(
        *keys,
        "greedy_minutes",
        f"least({optimal_col}, greedy_minutes) AS optimal_minutes",
    )


def _mean_totals() -> list[Column]:
    return [
        F.count("greedy_minutes").alias("batches"),
        F.avg("greedy_minutes").alias("greedy_minutes"),
        F.avg("optimal_minutes").alias("optimal_minutes"),
    ]


def improvement() -> Column:
    """Return the fraction of the greedy minutes saved by optimal assignment."""
    return safe_divide(F.expr("greedy_minutes - optimal_minutes"), "greedy_minutes")


def _per_order() -> list[Column]:
    return [
        F.expr(f"{method}_minutes / {BATCH_SIZE} AS {method}_per_order")
        for method in ("greedy", "optimal")
    ]


def compute_overall_gain(totals: DataFrame, eligible_zones: DataFrame) -> DataFrame:
    """Aggregate all batches into one row of mean totals, improvement and minutes per order."""
    return totals.agg(*_mean_totals()).select(
        eligible_zones.agg(F.count("*")).scalar().alias("eligible_zones"),
        "*",
        improvement().alias("improvement"),
        *_per_order(),
        F.expr(f"(greedy_minutes - optimal_minutes) / {BATCH_SIZE} AS saved_per_order"),
    )


def compute_gain_by_zone(totals: DataFrame) -> DataFrame:
    """Compute the mean totals, improvement and number of improved batches per zone."""
    improved_count = F.expr(
        f"count_if(greedy_minutes - optimal_minutes > {MIN_SAVING})"
    )
    return (
        totals.groupBy("zone")
        .agg(improved_count.alias("improved_batches"), *_mean_totals())
        .select(
            "zone",
            "batches",
            "improved_batches",
            "greedy_minutes",
            "optimal_minutes",
            snap_to_zero(improvement()).alias("improvement"),
        )
    )


def compute_gain_by_radius(totals: DataFrame) -> DataFrame:
    """Compute minutes per order and improvement by radius, including radii with no batches."""
    values_sql = ", ".join(f"({radius}, {km}D)" for radius, km in RADIUS_KM.items())
    radii = totals.sparkSession.sql(f"VALUES {values_sql} AS radii(radius, approx_km)")
    means = radii.join(totals.groupBy("radius").agg(*_mean_totals()), "radius", "left")
    return means.orderBy("radius").select(
        "radius",
        "approx_km",
        F.expr("nvl(batches, 0) AS batches"),
        *_per_order(),
        improvement().alias("improvement"),
    )
