"""Exact assignment for batches with too many order-courier pairs for one task.

The pairs stay distributed across the cluster. Each task processes a small subset at a time, and
joins against the remaining pairs verify that excluding them does not affect the result.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.grid import finite
from doorstep.kernels import matching
from doorstep.operators.components import link_to_lowest
from doorstep.operators.skew import top_n_per_key, join_lookup, number_rows_globally
from doorstep.sources.scratch import (
    advance_state,
    materialise_step,
    materialise,
    release,
    make_scratch_folder,
)

ORDER_KEYS = ["batch_id", "i"]
COURIER_KEYS = ["batch_id", "j"]
_PAIR_COLUMNS = [*ORDER_KEYS, "j", "cost"]
_PRICED_PAIR_SCHEMA = "batch_id long, i long, j long, cost double, order_price string, courier_price string"
_GREEDY_CHOICE_SCHEMA = "batch_id long, turn_no long, greedy_j long, greedy_cost double"

# Maximum number of pairs per task (a few hundred megabytes).
MAX_TASK_PAIRS = 4_000_000

# Number of consecutive greedy turns (one per order) in a run. When a run has its own pass, each
# order needs only this many of its cheapest available couriers, so a task receives at most
# 2 * TURNS_PER_RUN**2 pairs.
TURNS_PER_RUN = 1_000


def oversized_batch_condition(pairs: DataFrame) -> Column | None:
    """Return a predicate matching batches too large for one task, or None if there are none."""
    batch_sizes = pairs.groupBy("batch_id").count()
    # At most one id is collected for every MAX_TASK_PAIRS rows.
    batch_ids = [
        row.batch_id
        for row in batch_sizes.filter(f"count > {MAX_TASK_PAIRS}").collect()
    ]
    return F.col("batch_id").isin(batch_ids) if batch_ids else None


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per pair with its minimum finite cost, or a null cost if it has none."""
    return pairs.groupBy(*ORDER_KEYS, "j").agg(
        F.min(finite(F.col("cost"))).alias("cost")
    )


def assign(pairs: DataFrame, methods: tuple[str, ...]) -> DataFrame:
    """Run the distributed equivalent of :func:`doorstep.operators.assignment.assign`.

    ``pairs`` must be the materialised output of :func:`deduplicate_pairs`.
    """
    feasible_pairs = pairs.filter("cost IS NOT NULL")
    plans = pairs.select(*ORDER_KEYS).distinct()
    if "optimal" in methods:
        optimal_pairs = _find_optimal_pairs(feasible_pairs)
        renames = {"j": "optimal_j", "cost": "optimal_cost"}
        plans = plans.join(
            optimal_pairs.withColumnsRenamed(renames), ORDER_KEYS, "left"
        )
    if "greedy" in methods:
        plans = plans.join(
            materialise_step(feasible_pairs, _assign_greedy), ORDER_KEYS, "left"
        )
    return plans


def _number_turns(pairs: DataFrame) -> DataFrame:
    """Rank each batch's orders by minimum cost as ``turn_no``, with pair counts as ``key_rows``."""
    key_rows = F.count("*").alias("key_rows")
    orders = materialise(
        pairs.groupBy(*ORDER_KEYS).agg(F.min("cost").alias("cheapest"), key_rows)
    )
    numbered = materialise(number_rows_globally(orders, ["batch_id", "cheapest", "i"]))
    batch_offsets = numbered.groupBy("batch_id").agg(
        F.min("place").alias("first"), key_rows
    )
    return join_lookup(
        numbered, batch_offsets, ["batch_id"], spread_by=["i"]
    ).selectExpr(*ORDER_KEYS, "key_rows", "bigint(place - first + 1) AS turn_no")


def _with_pass_numbers(turns: DataFrame) -> DataFrame:
    """Add the 1-based ``pass_no`` and the ``is_dense`` flag of each turn's run.

    Sparse runs share a pass as long as their pairs fit. A dense run is weighted at twice the pass
    capacity, so no other run's midpoint falls into the same pass.
    """
    pass_capacity = TURNS_PER_RUN**2
    batch_window = Window.partitionBy("batch_id")
    turns_with_run = turns.withColumn(
        "run", F.expr(f"(turn_no - 1) div {TURNS_PER_RUN}")
    )
    is_dense = F.sum("key_rows") > pass_capacity
    weight = F.when(is_dense, 2 * pass_capacity).otherwise(F.sum("key_rows"))
    midpoint = F.sum("weight").over(batch_window.orderBy("run")) - F.col("weight") / 2
    pass_no = F.dense_rank().over(batch_window.orderBy("stretch"))
    runs = (
        turns_with_run.groupBy("batch_id", "run")
        .agg(is_dense.alias("is_dense"), weight.alias("weight"))
        .withColumn("stretch", F.floor(midpoint / pass_capacity))
        .select("batch_id", "run", "is_dense", pass_no.alias("pass_no"))
    )
    return turns_with_run.join(runs, ["batch_id", "run"]).drop("run")


def _take_turns(pairs: DataFrame, earlier_choices: DataFrame) -> DataFrame:
    available = pairs.join(
        earlier_choices.selectExpr("batch_id", "greedy_j AS j"),
        COURIER_KEYS,
        "left_anti",
    )
    cheapest = top_n_per_key(
        available.filter("is_dense"), ORDER_KEYS, ["cost", "j"], TURNS_PER_RUN
    )
    candidates = cheapest.unionByName(available.filter("NOT is_dense"))
    return (
        candidates.groupBy("batch_id")
        .applyInArrow(matching.take_turns, _GREEDY_CHOICE_SCHEMA)
        .dropna()
    )


def _assign_greedy(pairs: DataFrame) -> DataFrame:
    """Assign orders greedily in passes, excluding couriers assigned in earlier passes.

    The pairs are stored partitioned by pass, so each is read once regardless of the number of
    passes, and each pass appends only its own assignments.
    """
    turns = materialise(_with_pass_numbers(_number_turns(pairs)))
    pairs_by_pass = join_lookup(pairs, turns, ORDER_KEYS, spread_by=["j"]).hint(
        "rebalance", "pass_no"
    )
    pairs_by_pass = materialise(pairs_by_pass, "pass_no")
    assignments_dir = make_scratch_folder(pairs.sparkSession)

    def read_assignments() -> DataFrame:
        return pairs.sparkSession.read.schema(_GREEDY_CHOICE_SCHEMA).parquet(
            assignments_dir
        )

    [n_passes] = turns.selectExpr("nvl(max(pass_no), 0)").first()
    for pass_no in range(1, n_passes + 1):
        assignments = _take_turns(
            pairs_by_pass.filter(F.col("pass_no") == pass_no), read_assignments()
        )
        assignments.write.mode("append").parquet(assignments_dir)
    return turns.select(*ORDER_KEYS, "turn_no").join(
        read_assignments(), ["batch_id", "turn_no"], "left"
    )


def _find_improving_pairs(pairs: DataFrame, matched_pairs: DataFrame) -> DataFrame:
    """Return the pairs with the most negative reduced cost for each order and each courier."""
    # Marked nondeterministic so that Spark does not evaluate the UDF again for the filter.
    reduced_cost = F.arrow_udf(matching.margins, "double").asNondeterministic()
    candidates = (
        pairs.join(matched_pairs.select(*ORDER_KEYS, "order_price"), ORDER_KEYS, "left")
        .join(
            matched_pairs.select(*COURIER_KEYS, "courier_price"), COURIER_KEYS, "left"
        )
        .select(
            *_PAIR_COLUMNS,
            reduced_cost("cost", "order_price", "courier_price").alias("margin"),
        )
        .filter("margin < 0")
        .selectExpr("*", "posexplode(array(i, j)) AS (side, member)")
    )
    sort_keys = ["margin", F.xxhash64("i", "j")]
    limit = matching.SHORTLISTED_PER_PASS
    top_pairs = top_n_per_key(
        candidates, ["batch_id", "side", "member"], sort_keys, limit
    )
    return top_pairs.select(*_PAIR_COLUMNS).distinct()


def _with_connected_components(pairs: DataFrame) -> DataFrame:
    """Add ``piece``, the id of each pair's connected component in the order-courier graph."""
    # Couriers sort before orders, so every order is linked to the lowest courier in its component.
    edges = pairs.selectExpr(
        "struct(batch_id, true AS is_order, i AS id) AS high",
        "struct(batch_id, false AS is_order, j AS id) AS low",
    )
    order_roots = link_to_lowest(edges).filter("high.is_order")
    return pairs.join(
        order_roots.selectExpr("high.batch_id", "high.id AS i", "low.id AS piece"),
        ORDER_KEYS,
    )


def _extend_and_solve_shortlist(
    additions: DataFrame, shortlist: DataFrame
) -> DataFrame:
    """Extend the shortlist and recompute its dual prices.

    A shortlist that is too large for one task is solved per connected component.
    """
    pairs = shortlist.unionByName(additions, allowMissingColumns=True)
    if oversized_batch_condition(pairs) is None:
        grouped = pairs.groupBy("batch_id")
    else:
        grouped = _with_connected_components(pairs).groupBy("batch_id", "piece")
    return grouped.applyInArrow(matching.price_shortlist, _PRICED_PAIR_SCHEMA)


def _find_optimal_pairs(pairs: DataFrame) -> DataFrame:
    """Solve a growing shortlist until no pair has a negative reduced cost (column generation).

    By duality the plan is then optimal among all pairs. A shortlist holds a few dozen pairs per
    order and courier, so its size is O(orders + couriers) rather than O(orders * couriers).
    """
    shortlist = pairs.sparkSession.createDataFrame([], _PRICED_PAIR_SCHEMA)
    while True:
        matched_pairs = shortlist.filter("order_price IS NOT NULL")
        additions = materialise(_find_improving_pairs(pairs, matched_pairs))
        if additions.isEmpty():
            return matched_pairs.select(*_PAIR_COLUMNS)
        shortlist = advance_state(
            shortlist, partial(_extend_and_solve_shortlist, additions)
        )
        release(additions)
