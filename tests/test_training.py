"""Trained models are accurate on held-out orders, and those orders never leak into training."""

import time
from collections import defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.functions.draws import is_test_order
from doorstep.operators import city_models, scoring, training, validation
from doorstep.operators.model_inputs import FEATURES, build_fold_frames, model_frame
from doorstep.operators.training import (
    ForestSettings,
    predict_with_trained,
    train_models,
)
from doorstep.plans import published
from doorstep.plans.eta.jobs import eta_predictions
from doorstep.plans.orders import read_features
from doorstep.plans.published import FEATURE_TABLE, MODEL_TABLE
from doorstep.plans.training import jobs
from doorstep.sources.store import Store
from tests import brute_force
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    measure_shuffle_write,
    run_reference_sql,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=3, depth=3, min_leaf_rows=10)


@pytest.fixture(scope="module")
def input_dir(data_dir) -> str:
    """Return the path to a sample with about 3,000 test orders, enough to evaluate accuracy."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def trained(spark, input_dir, tmp_path_factory) -> Store:
    """Run the training job and return the store containing its outputs."""
    store = Store(spark, str(tmp_path_factory.mktemp("trained")))
    published.ensure_clean_table(store, input_dir)
    published.rebuild_derived_table(store, FEATURE_TABLE)
    jobs.train_eta_models(spark, input_dir, store.root)
    return store


def _assert_accurate(predictions_df):
    rows = predictions_df.select("delivery_minutes", "p10", "p50", "p90").collect()
    actual, *quantiles = np.array(rows).T
    assert (
        np.abs(actual - quantiles[1]).mean()
        <= 0.8 * np.abs(actual - actual.mean()).mean()
    )
    assert [(actual <= q).mean() for q in quantiles] == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.05
    )


def test_held_out_predictions_are_accurate_and_reported(trained, input_dir):
    _assert_accurate(trained.read("held_out_predictions"))
    report_df = trained.read("reports/training")
    baseline = run_reference_sql(input_dir, "eta_metrics").select(
        "train_rows, test_rows, baseline_mae"
    )
    assert_same_rows(report_df.select(*baseline.columns), baseline.fetchall())
    assert report_df.first().crossed_rows == 0


def test_saved_models_reproduce_published_predictions(trained, input_dir):
    trees = trained.read(MODEL_TABLE).filter("model_name = 'p90'").toArrow().to_pylist()
    test_inputs = (
        run_reference_sql(input_dir, "model_inputs")
        .filter("is_test")
        .select("order_id, features")
    )
    expected = [
        (
            order_id,
            sum(
                tree["leaf_value"][brute_force.find_leaf(tree, features)]
                for tree in trees
            ),
        )
        for order_id, features in test_inputs.fetchall()
    ]
    assert_same_rows(
        trained.read("held_out_predictions").select("order_id", "p90"), expected
    )


def test_historical_averages_have_high_feature_importance(spark, input_dir):
    report_df = jobs.trained_feature_importance(spark, input_dir)
    gain_pct = dict(report_df.select("feature", "gain_pct").collect())
    assert sum(gain_pct.values()) == pytest.approx(100, abs=0.6)
    assert (
        gain_pct["courier_avg_min"] + gain_pct["zone_avg_min"] >= 40
        and gain_pct["is_weekend"] < 5
    )


def test_p50_leaf_values_are_scaled_medians_of_training_labels(spark, awkward_dir):
    train_df = validation.build_training_frame(
        read_features(spark, awkward_dir)
    ).filter("NOT is_test")
    orders = train_df.select("delivery_minutes", *FEATURES).collect()
    for tree in (
        train_models(train_df, SMALL_FOREST_SETTINGS)
        .filter("model_name = 'p50'")
        .collect()
    ):
        labels_by_leaf = defaultdict(list)
        for minutes, *features in orders:
            labels_by_leaf[brute_force.find_leaf(tree.asDict(), features)].append(
                minutes
            )
        scaled_medians = [
            np.median(labels_by_leaf[leaf]) / 3 for leaf in range(len(tree.leaf_value))
        ]
        assert len(scaled_medians) > 2 and tree.leaf_value == pytest.approx(
            scaled_medians, rel=0.02
        )


def test_predictions_are_independent_of_test_labels_and_partitioning(
    spark, awkward_dir, settings, monkeypatch
):
    monkeypatch.setattr(training, "MIN_ROWS_PER_TASK", 50)

    def train_and_predict(features_df, shuffle_partitions):
        settings({"spark.sql.shuffle.partitions": shuffle_partitions})
        dataset_df = validation.build_training_frame(features_df)
        trees_df = train_models(dataset_df.filter("NOT is_test"), SMALL_FOREST_SETTINGS)
        predictions_df = predict_with_trained(dataset_df.filter("is_test"), trees_df)
        return predictions_df.drop("delivery_minutes").collect()

    features_df = read_features(spark, awkward_dir)
    altered_label = F.when(is_test_order(F.col("order_id")), 1.0).otherwise(
        F.col("delivery_minutes")
    )
    altered_df = features_df.withColumn("delivery_minutes", altered_label).repartition(
        3
    )
    expected = train_and_predict(features_df, "1")
    assert_same_rows(train_and_predict(altered_df, "4"), expected)
    assert_same_rows(train_and_predict(features_df, "32"), expected)


def test_every_cross_validation_fold_is_accurate(spark, input_dir):
    fold_metrics = {
        row.fold: row for row in jobs.eta_cross_validation(spark, input_dir).collect()
    }
    split = run_reference_sql(input_dir, "train_test_split")
    fold_sizes = dict(split.aggregate("bucket // 20, count(*)").fetchall())
    assert {fold: row.test_rows for fold, row in fold_metrics.items()} == fold_sizes
    for row in fold_metrics.values():
        assert row.train_rows + row.test_rows == sum(fold_sizes.values())
        assert row.mae <= 0.82 * row.baseline_mae
        assert [row.p10_coverage, row.p90_coverage] == pytest.approx(
            [0.1, 0.9], abs=0.05
        )


def test_forward_test_predicts_latest_week_from_earlier_days(spark, input_dir):
    predictions_df = jobs.eta_forward_test(spark, input_dir)
    _assert_accurate(predictions_df)
    expected = run_reference_sql(input_dir, "order_features").query(
        "orders",
        """WITH dated AS (
               SELECT *, dense_rank() OVER (ORDER BY receipt_dt::DATE DESC) > 7 AS is_old
               FROM orders)
           SELECT order_id, receipt_dt::DATE, coalesce(
               avg(delivery_minutes) FILTER (is_old AND zone IS NOT NULL) OVER (PARTITION BY zone),
               avg(delivery_minutes) FILTER (is_old) OVER ())
           FROM dated QUALIFY NOT is_old""",
    )
    actual_df = predictions_df.select("order_id", "receipt_date", "zone_avg_min")
    assert_same_rows(actual_df, expected.fetchall())


def test_forward_test_predictions_are_null_without_history(spark, awkward_dir):
    predictions_df = jobs.eta_forward_test(spark, awkward_dir).drop(
        "order_id", "delivery_minutes"
    )
    expected = [(date(2022, 3, day), *[None] * 5) for day in (12, 13, 14)]
    assert_same_rows(predictions_df.distinct(), expected)


def test_large_cities_get_dedicated_models(spark, input_dir, monkeypatch):
    monkeypatch.setattr(city_models, "SCORED_TOGETHER", 500)
    predictions_df = jobs.eta_models_per_city(spark, input_dir)
    _assert_accurate(predictions_df)
    orders = run_reference_sql(input_dir, "clean_orders")
    split = orders.join(run_reference_sql(input_dir, "train_test_split"), "order_id")
    train_counts = dict(
        split.aggregate("city, count(*) FILTER (NOT is_test)").fetchall()
    )
    expected = [
        (
            (order_id, "city", train_counts[city])
            if city is not None and train_counts[city] >= 1000
            else (order_id, "pooled", sum(train_counts.values()))
        )
        for order_id, city in split.filter("is_test")
        .select("order_id, city")
        .fetchall()
    ]
    assert_same_rows(
        predictions_df.select("order_id", "model_scope", "train_rows"), expected
    )


def test_best_hyperparameters_are_saved_and_reused(spark, sample_dir, tmp_path):
    trials = jobs.eta_settings_search(spark, sample_dir, str(tmp_path)).collect()
    assert len({(trial.trees, trial.depth, trial.row_share) for trial in trials}) == 12
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert best_trial.pinball_loss == min(trial.pinball_loss for trial in trials)
    best_settings = ForestSettings(
        trees=best_trial.trees, depth=best_trial.depth, row_share=best_trial.row_share
    )
    store = Store(spark, str(tmp_path))
    assert jobs.load_best_settings(store) == best_settings
    jobs.trained_feature_importance(spark, sample_dir, store.root)
    assert (
        store.read(MODEL_TABLE).count()
        == 3 * best_settings.trees
        != 3 * ForestSettings().trees
    )


def test_feature_importance_is_zero_for_empty_input(spark, empty_dir):
    report_df = jobs.trained_feature_importance(spark, empty_dir)
    assert_same_rows(report_df, [(feature, 0.0, 0) for feature in FEATURES])


def test_chunked_model_scoring_matches_reference(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(scoring, "CHUNK_LEAVES", 150)
    assert_matches_reference(
        eta_predictions(spark, awkward_dir), awkward_dir, "eta_predictions"
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_folds_share_one_materialised_dataframe(
    spark, awkward_dir, settings, broadcast_limit
):
    features_df = read_features(spark, awkward_dir)
    fold_col = F.pmod("order_id", F.lit(3))
    expected_df = model_frame(features_df, fold_col == 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    fold_dfs = build_fold_frames(features_df, fold_col, 3)
    assert len({frozenset(df.inputFiles()) for df in fold_dfs}) == 1
    assert_same_rows(fold_dfs[1], expected_df.select(*fold_dfs[1].columns))


def test_leaf_values_are_computed_without_shuffling_every_order(spark, monkeypatch):
    monkeypatch.setattr(training, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(training, "LEAVES_PER_PASS", 16)
    feature_exprs = (
        f"double(id % {i + 2}) AS {name}" for i, name in enumerate(FEATURES)
    )
    orders_df = spark.range(2000, numPartitions=2)
    train_df = orders_df.selectExpr(
        "id AS order_id", "1D + id % 30 AS delivery_minutes", *feature_exprs
    )
    trees_df = train_models(train_df, SMALL_FOREST_SETTINGS)
    shuffle_records, _ = measure_shuffle_write(spark, trees_df.collect)
    assert 0 < shuffle_records < 1000 and trees_df.count() == 9


def test_truncated_deep_forest_matches_shallow_forest(spark, awkward_dir):
    train_df = validation.build_training_frame(
        read_features(spark, awkward_dir)
    ).filter("NOT is_test")
    truncated_df = (
        training.train_to_depths(train_df, SMALL_FOREST_SETTINGS, [2, 5])
        .filter("depth = 2")
        .drop("depth")
    )
    shallow_df = train_models(train_df, replace(SMALL_FOREST_SETTINGS, depth=2))
    assert sorted(truncated_df.collect()) == sorted(shallow_df.collect()) != []


def test_grid_search_fits_one_forest_per_sampling_rate(spark, awkward_dir, monkeypatch):
    original_fit = training.RandomForestRegressor.fit
    fitted_depths = []

    def spy_fit(estimator, train_df):
        fitted_depths.append(estimator.getMaxDepth())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(training.RandomForestRegressor, "fit", spy_fit)
    trials_df = validation.search_settings(
        read_features(spark, awkward_dir), [2], [1, 3], [0.8]
    )
    assert sorted(trial.depth for trial in trials_df.collect()) == [
        1,
        3,
    ] and fitted_depths == [3]


def test_city_training_waits_when_pooled_training_fills_cache(spark, monkeypatch):
    events = []

    def fake_train_models(df, _):
        row_count = df.count()
        events.append(row_count)
        time.sleep(1)
        events.append(row_count)
        return spark.range(1)

    monkeypatch.setattr(city_models, "train_models", fake_train_models)
    monkeypatch.setattr(training, "MAX_CACHED_EXAMPLES", 30)
    train_df = spark.range(20).selectExpr("id AS order_id", "string(id % 2) AS city")
    assert city_models.train_city_models(train_df, min_rows=10).count() == 3
    assert events == [20, 20, 10, 10, 10, 10]
