"""Model validation: cross-validation, out-of-time testing and hyperparameter search."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.concurrency import run_concurrently
from doorstep.functions.draws import BUCKETS, is_test_order, split_bucket
from doorstep.functions.stats import QUANTILES, pinball_loss
from doorstep.operators.evaluation import evaluate
from doorstep.operators.features import with_window_counts
from doorstep.operators.model_inputs import (
    FEATURES,
    HISTORY_FEATURES,
    build_fold_frames,
    model_frame,
)
from doorstep.operators.reports import union_all
from doorstep.operators.training import (
    ForestSettings,
    take_first_trees,
    max_concurrent_fits,
    predict_with_trained,
    train_models,
    train_to_depths,
)
from doorstep.sources.scratch import checkpoint, materialise

FOLDS = 5
FORWARD_DAYS = 7

# Default hyperparameter grid.
TREE_COUNTS = (4, 8, 16)
DEPTHS = (6, 9)
ROW_SHARES = (0.5, 0.8)


def build_training_frame(
    features: DataFrame, is_test: Column | None = None, *extra_cols: str
) -> DataFrame:
    """Build the model frame for a split, materialised because training reads it repeatedly."""
    frame = model_frame(features, is_test)
    return materialise(
        frame.select("order_id", "is_test", "delivery_minutes", *FEATURES, *extra_cols)
    )


def _fold_index() -> Column:
    return F.floor(split_bucket(F.col("order_id")) / (BUCKETS // FOLDS))


def _evaluate_fold(frame: DataFrame, fold: int, settings: ForestSettings) -> DataFrame:
    train = frame.filter("NOT is_test")
    trees = checkpoint(train_models(train, settings))
    metrics = evaluate(predict_with_trained(frame.filter("is_test"), trees), train)
    return metrics.withColumn("fold", F.lit(fold))


def cross_validate(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute error and coverage per fold, fitting models and history means on the other folds."""
    frames = build_fold_frames(features, _fold_index(), FOLDS)
    fold_tasks = (
        partial(_evaluate_fold, frame, fold, settings)
        for fold, frame in enumerate(frames)
    )
    max_concurrency = max_concurrent_fits(frames[0].count())
    return union_all(
        run_concurrently(features.sparkSession, *fold_tasks, at_most=max_concurrency)
    ).select(
        "fold",
        "train_rows",
        "test_rows",
        "baseline_mae",
        "mae",
        "p10_coverage",
        "p90_coverage",
    )


def forward_test(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict the latest week, fitting models and history means on the preceding days."""
    dated_features = features.withColumn("receipt_date", F.to_date("receipt_dt"))
    dates_desc = (
        dated_features.select("receipt_date").distinct().orderBy(F.desc("receipt_date"))
    )
    cutoff_date = dates_desc.limit(FORWARD_DAYS).agg(F.min("receipt_date")).first()[0]
    is_test = F.col("receipt_date") >= F.lit(cutoff_date).cast("date")
    frame = build_training_frame(dated_features, is_test, "receipt_date")
    trees = checkpoint(train_models(frame.filter("NOT is_test"), settings))
    return predict_with_trained(frame.filter("is_test"), trees).select(
        "order_id", "receipt_date", "delivery_minutes", *HISTORY_FEATURES, *QUANTILES
    )


def _evaluate_subforests(
    frame: DataFrame,
    grown: ForestSettings,
    tree_counts: Sequence[int],
    depths: Sequence[int],
) -> DataFrame:
    """Fit one forest and evaluate a subforest per tree count and depth, to avoid refitting."""
    forests = checkpoint(train_to_depths(frame.filter("NOT is_test"), grown, depths))
    actual = F.col("delivery_minutes")
    loss = sum(pinball_loss(actual, F.col(name), q) for name, q in QUANTILES.items())

    def evaluate_candidate(depth: int, num_trees: int) -> DataFrame:
        trees = take_first_trees(
            forests.filter(F.col("depth") == depth), num_trees, grown.trees
        )
        params = asdict(replace(grown, trees=num_trees, depth=depth))
        return predict_with_trained(frame.filter("is_test"), trees).agg(
            *(F.lit(value).alias(name) for name, value in params.items()),
            F.count("*").alias("validation_rows"),
            F.avg(loss / len(QUANTILES)).alias("pinball_loss"),
            F.expr("avg(abs(delivery_minutes - p50)) AS mae"),
            F.expr("avg(int(delivery_minutes BETWEEN p10 AND p90)) AS band_share"),
        )

    return union_all(starmap(evaluate_candidate, product(depths, tree_counts)))


def search_settings(
    features: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    subsampling_rates: Sequence[float] = ROW_SHARES,
) -> DataFrame:
    """Run a grid search with one row per combination; ``is_best`` flags the lowest validation loss.

    A quarter of the training orders are held out for validation. Test orders are not used.
    """
    train = materialise(
        with_window_counts(features).filter(~is_test_order(F.col("order_id")))
    )
    frame = build_training_frame(train, _fold_index() == 1)
    forest_configs = (
        ForestSettings(trees=max(tree_counts), row_share=rate)
        for rate in subsampling_rates
    )
    trials = (
        partial(_evaluate_subforests, frame, config, tree_counts, depths)
        for config in forest_configs
    )
    max_concurrency = max_concurrent_fits(frame.count())
    rank_window = Window.orderBy(
        F.asc_nulls_last("pinball_loss"), "trees", "depth", "row_share"
    )
    return union_all(
        run_concurrently(features.sparkSession, *trials, at_most=max_concurrency)
    ).withColumn("is_best", F.row_number().over(rank_window) == 1)
