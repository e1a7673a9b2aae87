"""Jobs that train, save and evaluate the quantile models."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.stats import QUANTILES
from doorstep.operators import city_models, validation
from doorstep.operators.evaluation import evaluate
from doorstep.operators.training import (
    ForestSettings,
    predict_with_trained,
    train_models,
)
from doorstep.plans import published
from doorstep.plans.eta.jobs import importance_stage
from doorstep.plans.orders import read_current_features, read_features
from doorstep.plans.published import FEATURE_TABLE, MODEL_TABLE
from doorstep.sources.store import Store

SEARCH_REPORT = "reports/settings_search"


def train_stage(store: Store, features: DataFrame) -> DataFrame:
    """Train with :func:`load_best_settings` and publish models, held-out predictions and metrics.

    Returns the predictions, which are generated from the saved models.
    """
    dataset_df = validation.build_training_frame(features)
    train_df = dataset_df.filter("NOT is_test")
    trees_df = store.replace(
        MODEL_TABLE, train_models(train_df, load_best_settings(store))
    )
    scored_df = predict_with_trained(dataset_df.filter("is_test"), trees_df)
    predictions_df = store.replace(
        "held_out_predictions",
        scored_df.select("order_id", "delivery_minutes", *QUANTILES),
    )
    store.replace("reports/training", evaluate(predictions_df, train_df))
    return predictions_df


def load_best_settings(store: Store) -> ForestSettings:
    """Load the best hyperparameters from the latest search, or the defaults if none was run."""
    if not store.has(SEARCH_REPORT):
        return ForestSettings()
    best_row = store.read(SEARCH_REPORT).filter("is_best").first()
    return ForestSettings(
        **{field.name: best_row[field.name] for field in fields(ForestSettings)}
    )


def _load_features(store: Store, input_dir: str, *extra_cols: str) -> DataFrame:
    """Load the stored features, so experiments match training, or fall back to the input."""
    if store.has(FEATURE_TABLE):
        return published.load_stored_features(store)
    return read_features(store.spark, input_dir, *extra_cols)


def train_eta_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit P10, P50 and P90 models on the training set, save them and score the held-out orders."""
    return train_stage(
        Store(spark, output_dir), read_current_features(spark, input_dir, output_dir)
    )


def trained_feature_importance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the models and report feature importance for the saved median model."""
    store = Store(spark, output_dir)
    train_df = validation.build_training_frame(_load_features(store, input_dir)).filter(
        "NOT is_test"
    )
    trees_df = store.replace(
        MODEL_TABLE, train_models(train_df, load_best_settings(store))
    )
    importance_df = importance_stage(store, trees_df)
    return importance_df.selectExpr("feature", "nvl(gain_pct, 0) AS gain_pct", "splits")


def eta_cross_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate error and coverage on five folds, with no history leakage between folds."""
    store = Store(spark, output_dir)
    folds_df = validation.cross_validate(
        _load_features(store, input_dir), load_best_settings(store)
    )
    return store.replace("reports/cross_validation", folds_df)


def eta_forward_test(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run out-of-time validation: train on earlier days and score the latest week."""
    store = Store(spark, output_dir)
    features = _load_features(store, input_dir, "receipt_dt")
    predictions_df = validation.forward_test(features, load_best_settings(store))
    return store.replace("forward_predictions", predictions_df)


def eta_models_per_city(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save pooled models and models for each large city, then score held-out orders."""
    store = Store(spark, output_dir)
    dataset_df = validation.build_training_frame(
        _load_features(store, input_dir), None, "city"
    )
    trees_df = city_models.train_city_models(
        dataset_df.filter("NOT is_test"), load_best_settings(store)
    )
    saved_trees_df = store.replace("eta_trees_by_city", trees_df)
    return city_models.predict_by_city(
        dataset_df.filter("is_test"), saved_trees_df
    ).select(
        "order_id", "city", "model_scope", "train_rows", "delivery_minutes", *QUANTILES
    )


def eta_settings_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune tree count, depth and sampling rate for all later training in the same store."""
    store = Store(spark, output_dir)
    return store.replace(
        SEARCH_REPORT, validation.search_settings(_load_features(store, input_dir))
    )
