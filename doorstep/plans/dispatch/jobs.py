"""Jobs that compare optimal and greedy assignment on historical orders and dispatch open orders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.concurrency import run_concurrently
from doorstep.operators import assignment, batches, gains, live_dispatch, nearest
from doorstep.operators.batches import (
    AREA_BATCH_KEYS,
    SAMPLED_BATCH_KEYS,
    ZONE_BATCH_KEYS,
)
from doorstep.operators.features import find_window_peers
from doorstep.operators.model_inputs import (
    History,
    build_scoring_frame,
    with_model_features,
)
from doorstep.operators.pricing import (
    BATCH_MEMBER_COLUMNS,
    explode_batch_pairs,
    compute_batch_costs,
)
from doorstep.operators.scoring import TreeModel, load_median_model
from doorstep.plans.orders import (
    MODEL_SOURCE_COLUMNS,
    materialise_enriched,
    read_current_features,
    read_current_history,
    read_features,
    read_enriched,
    read_open_orders,
)
from doorstep.sources.inputs import read_input
from doorstep.sources.scratch import checkpoint, materialise
from doorstep.sources.store import Store

_POINT_COLUMNS = ("poi_lng", "poi_lat")


def _compute_zone_costs(features: DataFrame, trees: DataFrame) -> DataFrame:
    scoring_df, model = run_concurrently(
        features.sparkSession,
        lambda: build_scoring_frame(features),
        lambda: load_median_model(trees),
    )
    batch_members = batches.zone_batches(
        features, scoring_df.select("zone", "zone_orders", *BATCH_MEMBER_COLUMNS)
    )
    return compute_batch_costs(batch_members, ZONE_BATCH_KEYS, model)


def _prepare_sample(
    features: DataFrame, trees: DataFrame, sample_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, History, TreeModel]:
    """Return a materialised sample of orders, plus the history and model needed to score it."""
    return tuple(
        run_concurrently(
            features.sparkSession,
            lambda: materialise(sample_fn(features)),
            lambda: History.of(features),
            lambda: load_median_model(trees),
        )
    )


def _select_area_candidates(features: DataFrame) -> DataFrame:
    """Select candidate orders for area batches, with only the columns needed to compute costs."""
    required_columns = {*MODEL_SOURCE_COLUMNS, *BATCH_MEMBER_COLUMNS} - {
        "delivery_minutes"
    }
    return batches.first_orders_per_zone(
        features.select(*(c for c in features.columns if c in required_columns))
    )


def compute_radius_gains(features: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute the gain from optimal assignment at each dispatch radius.

    Model features are built only for the sampled orders.
    """
    candidates, history, model = _prepare_sample(
        features, trees, _select_area_candidates
    )
    scoring_df = with_model_features(candidates, history, among=features).select(
        *BATCH_MEMBER_COLUMNS
    )
    batch_costs = compute_batch_costs(
        batches.area_batches(candidates).join(scoring_df, "order_id"),
        AREA_BATCH_KEYS,
        model,
    )
    return gains.compute_gain_by_radius(
        gains.compute_batch_totals(batch_costs, AREA_BATCH_KEYS)
    )


def dispatch_stage(store: Store, features: DataFrame, trees: DataFrame) -> DataFrame:
    """Publish and return the overall gain across all zone batches."""
    totals = gains.compute_batch_totals(
        _compute_zone_costs(features, trees), ZONE_BATCH_KEYS
    )
    gain = gains.compute_overall_gain(totals, batches.eligible_zones(features))
    return store.replace("reports/dispatch", gain)


def radius_stage(store: Store, features: DataFrame, trees: DataFrame) -> DataFrame:
    """Publish and return the gain at each dispatch radius."""
    return store.replace("reports/radius", compute_radius_gains(features, trees))


def dispatch_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample batches of six orders and six couriers from each zone, without replacement."""
    return batches.zone_batches(
        materialise_enriched(spark, input_dir, "zone", "order_id", "delivery_user_id")
    )


def area_dispatch_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample one batch from each of the 1x1, 3x3 and 5x5 neighbourhoods of every zone."""
    return batches.area_batches(
        batches.first_orders_per_zone(read_enriched(spark, input_dir))
    )


def dispatch_cost_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each zone batch's order-courier costs: predicted delivery time plus travel time."""
    trees = read_input(spark, input_dir, "eta_trees")
    batch_costs = _compute_zone_costs(
        read_features(spark, input_dir, *_POINT_COLUMNS), trees
    )
    return explode_batch_pairs(batch_costs, ZONE_BATCH_KEYS)


def dispatch_gain(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the minutes saved by optimal over greedy assignment across all zone batches."""
    trees = read_input(spark, input_dir, "eta_trees")
    features = read_current_features(spark, input_dir, output_dir, *_POINT_COLUMNS)
    return dispatch_stage(Store(spark, output_dir), features, trees)


def dispatch_gain_by_radius(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the gain over greedy assignment for dispatch areas of 1x1, 3x3 and 5x5 zones."""
    trees = read_input(spark, input_dir, "eta_trees")
    features = read_current_features(spark, input_dir, output_dir, *_POINT_COLUMNS)
    return radius_stage(Store(spark, output_dir), features, trees)


def dispatch_gain_by_zone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the gain from optimal assignment per zone."""
    trees = read_input(spark, input_dir, "eta_trees")
    batch_costs = _compute_zone_costs(
        read_features(spark, input_dir, *_POINT_COLUMNS), trees
    )
    return gains.compute_gain_by_zone(
        gains.compute_batch_totals(batch_costs, ZONE_BATCH_KEYS)
    )


def sampled_dispatch_gain(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the gain quickly from 300 batches sampled uniformly across eligible zones.

    All orders are aggregated, but only sampled orders are shuffled and given model features.
    """
    trees = read_input(spark, input_dir, "eta_trees")
    features = read_features(spark, input_dir, *_POINT_COLUMNS)
    batch_members, history, model = _prepare_sample(
        features, trees, batches.sampled_batches
    )
    scoring_df = with_model_features(
        batch_members, history, among=find_window_peers(features, batch_members)
    )
    batch_costs = compute_batch_costs(scoring_df, SAMPLED_BATCH_KEYS, model)
    totals = checkpoint(
        gains.compute_batch_totals(batch_costs, [*SAMPLED_BATCH_KEYS, "order_ids"])
    )
    report = gains.compute_overall_gain(totals, batches.eligible_zones(features))
    Store(spark, output_dir).replace("reports/sampled_dispatch", report)
    return totals


def optimal_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the minimum-cost one-to-one assignment for each input cost matrix, of any shape."""
    return assignment.optimal_assignment(read_input(spark, input_dir, "pair_costs"))


def greedy_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign couriers with the greedy (lowest cost first) baseline for each input cost matrix."""
    return assignment.greedy_assignment(read_input(spark, input_dir, "pair_costs"))


def assignment_gain_by_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the gain over greedy assignment by number of orders and couriers."""
    return assignment.gain_by_size(read_input(spark, input_dir, "pair_costs"))


def _compute_round_costs(
    spark: SparkSession,
    input_dir: str,
    waiting: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    model = load_median_model(read_input(spark, input_dir, "eta_trees"))
    available_couriers = live_dispatch.free_couriers(
        read_input(spark, input_dir, "courier_reports")
    )
    history = read_current_history(spark, input_dir, output_dir)
    scoring_df = with_model_features(waiting, history)
    return live_dispatch.round_cost_matrix(
        scoring_df, available_couriers, history, model
    )


def round_cost_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cost of pairing each open order with each available courier in its round."""
    return _compute_round_costs(spark, input_dir, read_open_orders(spark, input_dir))


def round_assignment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign open orders to available couriers, minimising total minutes, and publish the plan."""
    open_orders = read_open_orders(spark, input_dir)
    plan = live_dispatch.dispatch_plan(
        open_orders, _compute_round_costs(spark, input_dir, open_orders, output_dir)
    )
    return Store(spark, output_dir).replace("dispatch_plan", plan)


def nearest_courier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count available couriers near each open order in its 15-minute window; find the nearest."""
    reports = read_input(spark, input_dir, "courier_reports")
    return nearest.find_nearest_couriers(
        read_input(spark, input_dir, "open_orders"), reports
    )
