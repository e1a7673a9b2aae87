"""One-to-one assignment of orders to couriers, for cost matrices of any shape and size.

A matrix is a set of rows ``(batch_id, i, j, cost)``. Order ``i`` can be assigned to courier ``j``
only at a finite cost, and duplicate pairs use the lowest such cost. There are two methods:

* ``optimal`` serves as many orders as possible, at the minimum total cost.
* ``greedy`` processes orders by ascending minimum cost, assigning each its cheapest available
  courier. Ties are broken by the lower ``i`` and the lower ``j``.

Batch sizes are checked first. Each batch that fits in one task is solved there; oversized batches
are solved, also exactly, by :mod:`doorstep.operators.large_assignment`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import snap_to_zero
from doorstep.kernels import matching
from doorstep.operators import large_assignment
from doorstep.operators.gains import improvement
from doorstep.operators.skew import join_lookup, repartition_by_keys
from doorstep.sources.scratch import checkpoint, materialise

_PLAN_FIELDS = {
    "optimal": "optimal_j bigint, optimal_cost double",
    "greedy": "turn_no bigint, greedy_j bigint, greedy_cost double",
}


def _solve_batches(pairs: DataFrame, methods: tuple[str, ...]) -> DataFrame:
    method_fields = (
        fields for method, fields in _PLAN_FIELDS.items() if method in methods
    )
    schema = ", ".join(["batch_id bigint", "i bigint", *method_fields])
    batches = repartition_by_keys(pairs, "batch_id").groupBy("batch_id")
    return batches.applyInArrow(
        lambda batch: matching.assign_batch(batch, methods), schema
    )


def assign(cost_matrix: DataFrame, *methods: str) -> DataFrame:
    """Return one row per batch and order, with ``<method>_j`` and ``<method>_cost``.

    Both are null for unserved orders. The greedy method also adds ``turn_no``. ``cost_matrix`` is
    read more than once.
    """
    pairs = cost_matrix.selectExpr(
        *(f"bigint({name}) AS {name}" for name in ("batch_id", "i", "j")),
        "double(cost) AS cost",
    )
    is_oversized = large_assignment.oversized_batch_condition(pairs)
    if is_oversized is not None:
        # A batch may be oversized only because it contains duplicate pairs.
        deduplicated = materialise(
            large_assignment.deduplicate_pairs(pairs.filter(is_oversized))
        )
        pairs = pairs.filter(~is_oversized).unionByName(deduplicated)
        if (
            is_oversized := large_assignment.oversized_batch_condition(deduplicated)
        ) is not None:
            large_plans = large_assignment.assign(
                deduplicated.filter(is_oversized), methods
            )
            return _solve_batches(pairs.filter(~is_oversized), methods).unionByName(
                large_plans
            )
    return _solve_batches(pairs, methods)


def plan_totals(plans: DataFrame) -> DataFrame:
    """Aggregate plans per batch into ``n_orders``, ``<method>_served`` and ``<method>_total``."""
    methods = [method for method in _PLAN_FIELDS if f"{method}_j" in plans.columns]
    return plans.groupBy("batch_id").agg(
        F.count("*").alias("n_orders"),
        *(F.expr(f"count({method}_j) AS {method}_served") for method in methods),
        *(
            F.expr(f"nvl(sum({method}_cost), 0) AS {method}_total")
            for method in methods
        ),
    )


def with_plan_totals(plans: DataFrame) -> DataFrame:
    """Join each batch's :func:`plan_totals` onto its rows."""
    checkpointed = checkpoint(plans)
    totals = plan_totals(checkpointed).withColumnRenamed("n_orders", "key_rows")
    return join_lookup(checkpointed, totals, ["batch_id"], spread_by=["i"])


def optimal_assignment(cost_matrix: DataFrame) -> DataFrame:
    """Return each order's optimal assignment, with the batch's served count and total cost."""
    return with_plan_totals(assign(cost_matrix, "optimal")).selectExpr(
        "batch_id",
        "int(i) AS i",
        "int(optimal_j) AS j",
        "optimal_cost AS cost",
        "optimal_served AS served",
        "optimal_total AS total_cost",
    )


def greedy_assignment(cost_matrix: DataFrame) -> DataFrame:
    """Return each order's turn number and courier under the greedy baseline."""
    return assign(cost_matrix, "greedy").selectExpr(
        "batch_id",
        "int(i) AS i",
        "int(turn_no) AS turn_no",
        "int(greedy_j) AS j",
        "greedy_cost AS cost",
    )


def gain_by_size(cost_matrix: DataFrame) -> DataFrame:
    """Compare greedy and optimal assignment per batch shape.

    Mean minutes include only batches where both methods serve the same, non-zero number of orders.
    """
    courier_counts = cost_matrix.groupBy("batch_id").agg(
        F.count_distinct("j").alias("n_couriers")
    )
    batches = plan_totals(assign(cost_matrix, "optimal", "greedy")).join(
        courier_counts, "batch_id"
    )
    comparable = "FILTER (WHERE greedy_served = optimal_served AND optimal_served > 0)"
    shape_columns = [
        F.col(name).cast("int").alias(name) for name in ("n_orders", "n_couriers")
    ]
    return (
        batches.groupBy(*shape_columns)
        .agg(
            F.count("*").alias("batches"),
            F.sum("greedy_served").alias("greedy_served"),
            F.sum("optimal_served").alias("optimal_served"),
            F.expr(f"count(*) {comparable} AS compared_batches"),
            F.expr(f"avg(greedy_total) {comparable} AS greedy_minutes"),
            F.expr(
                f"avg(least(optimal_total, greedy_total)) {comparable} AS optimal_minutes"
            ),
        )
        .withColumn("improvement", snap_to_zero(improvement()))
    )
