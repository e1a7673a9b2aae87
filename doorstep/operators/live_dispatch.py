"""Estimate delivery times for open orders and dispatch them to currently available couriers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.concurrency import run_concurrently
from doorstep.functions.grid import finite
from doorstep.functions.times import parse_export_time
from doorstep.operators import assignment
from doorstep.operators.cleaning import with_city, with_finite_coordinates
from doorstep.operators.features import with_spatiotemporal_features
from doorstep.operators.model_inputs import FEATURES, History
from doorstep.operators.pricing import COST_COLUMNS, with_pair_costs
from doorstep.operators.scoring import TreeModel, with_predictions
from doorstep.operators.skew import top_n_per_key, join_lookup, repartition_by_keys
from doorstep.settings import Settings
from doorstep.sources.scratch import checkpoint

# A round's cost matrix is computed in blocks of about this many orders by this many couriers.
BLOCK_SIDE = 256


def prepare_open_orders(open_orders: DataFrame, city_labels: DataFrame) -> DataFrame:
    """Deduplicate open orders and add row-level features, without filtering out any order."""
    year = Settings.of(open_orders.sparkSession).year
    orders = open_orders.dropDuplicates(["order_id"]).withColumn(
        "receipt_dt", parse_export_time(F.col("receipt_time"), year)
    )
    return with_spatiotemporal_features(
        with_finite_coordinates(with_city(orders, city_labels))
    ).select(
        "order_id",
        "round_id",
        "city",
        "delivery_user_id",
        "poi_lng",
        "poi_lat",
        "zone",
        "dist_m",
        "hour",
        "dayofweek",
        "is_weekend",
        "is_rush",
        "time_window",
    )


def estimates(features: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Predict the delivery-time interval for each open order in ``features``."""
    return with_predictions(features, models).select(
        "order_id", "round_id", "zone", *models
    )


def filter_located_reports(reports: DataFrame) -> DataFrame:
    """Keep the courier reports that have finite coordinates."""
    return reports.filter(
        finite(F.col("lng")).isNotNull() & finite(F.col("lat")).isNotNull()
    )


def free_couriers(reports: DataFrame) -> DataFrame:
    """Return the latest report with valid coordinates per courier and dispatch round."""
    latest_first = [F.desc("reported_at"), F.desc("report_id")]
    return top_n_per_key(
        filter_located_reports(reports), ["round_id", "delivery_user_id"], latest_first
    )


def compute_round_sizes(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Count the orders with a delivery location and the available couriers in each round."""
    members = orders.filter("zone IS NOT NULL").selectExpr(
        "round_id", "true AS is_order"
    )
    return (
        members.unionByName(couriers.selectExpr("round_id", "false AS is_order"))
        .groupBy("round_id")
        .agg(
            F.expr("count_if(is_order) AS n_orders"),
            F.expr("count_if(!is_order) AS n_couriers"),
        )
    )


def _join_orders_to_couriers(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Cross join orders and couriers per round, splitting large rounds into blocks across tasks."""
    large_rounds = (
        compute_round_sizes(orders, couriers)
        .selectExpr("*", "greatest(n_orders, n_couriers) AS key_rows")
        .filter(f"key_rows > {BLOCK_SIDE}")
    )
    n_row_blocks, n_col_blocks = (
        f"greatest(ceil({count_col} / {BLOCK_SIDE}), 1)"
        for count_col in ("n_orders", "n_couriers")
    )
    order_blocks = join_lookup(orders, large_rounds, ["round_id"]).selectExpr(
        *orders.columns,
        f"pmod(xxhash64(order_id), {n_row_blocks}) AS block_row",
        f"explode(sequence(0, {n_col_blocks} - 1)) AS block_col",
    )
    courier_blocks = join_lookup(
        couriers, large_rounds, ["round_id"], spread_by=["courier.id"]
    ).selectExpr(
        *couriers.columns,
        f"explode(sequence(0, {n_row_blocks} - 1)) AS block_row",
        f"pmod(xxhash64(courier.id), {n_col_blocks}) AS block_col",
    )
    join_keys = ["round_id", "block_row", "block_col"]
    # The merge hint prevents a broadcast based on a size estimate that ignores the exploded rows.
    return repartition_by_keys(order_blocks, *join_keys).join(
        repartition_by_keys(courier_blocks, *join_keys).hint("merge"), join_keys
    )


def round_cost_matrix(
    features: DataFrame,
    available_couriers: DataFrame,
    history: History,
    model: TreeModel,
) -> DataFrame:
    """Compute the cost of pairing each open order with its round's :func:`free_couriers`."""
    zoned_orders = features.filter("zone IS NOT NULL")
    orders = zoned_orders.select(
        "round_id", "order_id", "zone", "poi_lng", "poi_lat", *FEATURES
    )
    couriers = history.with_courier_mean(
        available_couriers, spread_by="report_id"
    ).selectExpr(
        "round_id",
        """struct(delivery_user_id AS id, lng, lat,
                  parcels AS courier_load, courier_avg_min) AS courier""",
    )
    checkpoint_jobs = (partial(checkpoint, df) for df in (orders, couriers))
    return with_pair_costs(
        _join_orders_to_couriers(
            *run_concurrently(features.sparkSession, *checkpoint_jobs)
        ),
        model,
    ).selectExpr(
        "round_id", "order_id", "courier.id AS delivery_user_id", *COST_COLUMNS
    )


def assign_rounds(cost_matrix: DataFrame, *methods: str) -> DataFrame:
    """Run :func:`doorstep.operators.assignment.assign` with each dispatch round as a batch."""
    pairs = cost_matrix.selectExpr(
        "round_id AS batch_id", "order_id AS i", "delivery_user_id AS j", "cost"
    )
    return assignment.assign(checkpoint(pairs), *methods)


def dispatch_plan(open_orders: DataFrame, cost_matrix: DataFrame) -> DataFrame:
    """Return each open order with its assigned courier, if any, and the totals for its round."""
    plans = checkpoint(assign_rounds(cost_matrix, "optimal", "greedy"))
    optimal_assignments = plans.selectExpr(
        "i AS order_id", "optimal_j AS delivery_user_id", "optimal_cost AS cost"
    )
    # Every pair is feasible, so greedy serves as many orders and can be cheaper only by rounding.
    totals = assignment.plan_totals(plans).selectExpr(
        "batch_id AS round_id",
        "n_orders AS key_rows",
        "optimal_served AS served",
        "least(optimal_total, greedy_total) AS total_cost",
        "greedy_total AS greedy_cost",
    )
    metric_cols = ["served", "total_cost", "greedy_cost"]
    orders = open_orders.select("order_id", "round_id").join(
        optimal_assignments, "order_id", "left"
    )
    return (
        join_lookup(orders, totals, ["round_id"])
        .fillna(0, metric_cols)
        .select("order_id", "round_id", "delivery_user_id", "cost", *metric_cols)
    )
