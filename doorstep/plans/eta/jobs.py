"""Jobs that compute and evaluate ETA prediction bands from saved models or empirical quantiles."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.stats import QUANTILES
from doorstep.operators import empirical, evaluation, importance, live_dispatch
from doorstep.operators.model_inputs import (
    model_frame,
    build_scoring_frame,
    with_model_features,
    with_train_test_split,
)
from doorstep.operators.scoring import load_median_model, load_models, with_predictions
from doorstep.plans.orders import (
    materialise_enriched,
    read_current_history,
    read_features,
    read_enriched,
    read_open_orders,
)
from doorstep.sources.inputs import read_input
from doorstep.sources.scratch import checkpoint
from doorstep.sources.store import Store

BAND_TABLE = "empirical_bands"


def held_out_predictions(features: DataFrame, trees: DataFrame) -> DataFrame:
    """Score the test orders with the saved models. Training orders are not scored."""
    return with_predictions(model_frame(features).filter("is_test"), load_models(trees))


def compute_held_out_metrics(features: DataFrame, trees: DataFrame) -> DataFrame:
    """Evaluate the saved models on the test set."""
    train = with_train_test_split(features).filter("NOT is_test")
    return evaluation.evaluate(held_out_predictions(features, trees), train)


def importance_stage(store: Store, trees: DataFrame) -> DataFrame:
    """Publish and return the median model's feature importance report."""
    return store.replace(
        "reports/importance", importance.compute_gain_importance(trees)
    )


def get_or_create_bands(store: Store, input_dir: str) -> DataFrame:
    """Read the empirical bands from ``store``; if missing, fit on the training set and save."""
    if store.has(BAND_TABLE):
        return store.read(BAND_TABLE)
    train = with_train_test_split(read_enriched(store.spark, input_dir)).filter(
        "NOT is_test"
    )
    return store.replace(BAND_TABLE, empirical.fit_bands(train))


def _predict_held_out(spark: SparkSession, input_dir: str, *extra: str) -> DataFrame:
    trees = read_input(spark, input_dir, "eta_trees")
    return held_out_predictions(read_features(spark, input_dir, *extra), trees)


def eta_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the P10, P50 and P90 delivery time of every clean order with the saved models."""
    models = load_models(read_input(spark, input_dir, "eta_trees"))
    predictions = with_predictions(model_frame(read_features(spark, input_dir)), models)
    is_crossed = evaluation.is_crossed().alias("is_crossed")
    return predictions.select(
        "order_id", "is_test", "delivery_minutes", *QUANTILES, is_crossed
    )


def eta_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved models on the held-out orders: error, coverage and band width."""
    trees = read_input(spark, input_dir, "eta_trees")
    metrics = compute_held_out_metrics(read_features(spark, input_dir), trees)
    return Store(spark, output_dir).replace("reports/evaluation", metrics)


def eta_calibration_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the saved models' error and coverage by city, hour, day and depot."""
    return evaluation.calibration_by_segment(
        _predict_held_out(spark, input_dir, "ds", "from_dipan_id")
    )


def eta_band_adjustment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conformalise the saved models' prediction band to 80% coverage, without retraining."""
    return evaluation.conformalise_band(_predict_held_out(spark, input_dir))


def late_deliveries_by_courier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per courier how often and by how much held-out deliveries exceed the predicted P90."""
    return evaluation.late_deliveries_by_courier(_predict_held_out(spark, input_dir))


def eta_empirical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict bands for the held-out orders from empirical quantiles, without a trained model."""
    columns = ("order_id", "city", "zone", "hour", "delivery_minutes")
    orders = with_train_test_split(materialise_enriched(spark, input_dir, *columns))
    bands = checkpoint(empirical.fit_bands(orders.filter("NOT is_test")))
    return empirical.with_bands(orders.filter("is_test"), bands).select(
        "order_id", "delivery_minutes", "basis", "basis_rows", *QUANTILES
    )


def eta_method_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the saved models with empirical and constant quantiles on the held-out orders."""
    trees = read_input(spark, input_dir, "eta_trees")
    features = read_features(spark, input_dir)
    orders = with_train_test_split(features)
    test = orders.filter("is_test")
    bands = checkpoint(empirical.fit_bands(orders.filter("NOT is_test")))
    return evaluation.compare_methods(
        {
            "saved": held_out_predictions(features, trees),
            "empirical": empirical.with_bands(test, bands),
            "constant": empirical.with_overall_band(test, bands),
        }
    )


def feature_importance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the saved median model's feature importance by gain and by split count."""
    return importance_stage(
        Store(spark, output_dir), read_input(spark, input_dir, "eta_trees")
    )


def eta_permutation_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the increase in the median model's held-out error when each feature is permuted."""
    model = load_median_model(read_input(spark, input_dir, "eta_trees"))
    test = model_frame(read_features(spark, input_dir)).filter("is_test")
    return importance.compute_permutation_importance(test, model)


def eta_load_what_if(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per city how predictions change under a lower or higher courier load."""
    model = load_median_model(read_input(spark, input_dir, "eta_trees"))
    return importance.compute_load_sensitivity(
        build_scoring_frame(read_features(spark, input_dir)), model
    )


def open_order_eta(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a delivery-time band for each open order and publish the estimates."""
    models = load_models(read_input(spark, input_dir, "eta_trees"))
    open_orders = read_open_orders(spark, input_dir)
    scoring_df = with_model_features(
        open_orders, read_current_history(spark, input_dir, output_dir)
    )
    return Store(spark, output_dir).replace(
        "estimates", live_dispatch.estimates(scoring_df, models)
    )
