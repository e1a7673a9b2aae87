"""The code paths for skewed keys and large tables preserve results and distribute work across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.cli import jobs
from doorstep.operators import areas, batches, features, gains, skew, staffing
from doorstep.operators.batches import ZONE_BATCH_KEYS
from doorstep.operators.selection import exact_quantiles
from doorstep.plans import published
from doorstep.plans.dispatch.jobs import _compute_zone_costs
from doorstep.plans.orders import read_features
from doorstep.sources import key_filter
from doorstep.sources.inputs import read_input
from doorstep.sources.store import Store
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    get_physical_plan,
    measure_shuffle_write,
)
from tests.made_up import make_raw_order, get_zone_center, write_tables


def _get_shuffle_partitionings_with_column(df, column: str) -> list[str]:
    """Return the output partitioning of each shuffle whose schema contains ``column``."""

    def collect_partitionings(node) -> list[str]:
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_match = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        return [node.outputPartitioning().toString()] * is_match + sum(
            map(collect_partitionings, children), []
        )

    return collect_partitionings(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "name",
    [
        "rejected_orders",
        "repeated_order_conflicts",
        "orders_per_city",
        "feature_summary",
        "model_frame",
        "eta_empirical",
        "eta_permutation_importance",
        "dispatch_batches",
        "dispatch_cost_matrix",
        "dispatch_gain_by_radius",
        "open_order_eta",
        "area_peak_calibration",
        "peak_queue_waits",
        "hotspot_staffing_by_hour",
        "backfill_known_history",
    ],
)
def test_results_match_reference_without_broadcast_joins(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_reference(jobs()[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_join_lookup_distributes_hot_key_across_tasks(
    spark, settings, as_if_huge, hot_key
):
    settings({"spark.sql.adaptive.enabled": "false"})
    orders_df = spark.range(3000).selectExpr(
        "id AS order_id", f"if(id < 2000, {hot_key}, id) AS key"
    )
    lookup_df = orders_df.groupBy("key").agg(
        F.count("*").alias("key_rows"), F.count("*").alias("size")
    )
    joined_df = skew.join_lookup(orders_df, lookup_df, ["key"])
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 3000 and max(rows_per_task) < 1000


def test_lookup_is_broadcast_only_up_to_row_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    orders_df = spark.range(100).selectExpr("id AS order_id", "id AS key")
    for num_rows, is_salted in [(10, False), (11, True)]:
        lookup_df = spark.range(num_rows).selectExpr(
            "id AS key", "1 AS key_rows", "id AS value"
        )
        assert (
            "salt" in get_physical_plan(skew.join_lookup(orders_df, lookup_df, ["key"]))
        ) == is_salted


def test_model_frame_shuffles_orders_twice(spark, sample_dir, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 20)
    assert (
        len(
            _get_shuffle_partitionings_with_column(
                jobs()["model_frame"](spark, sample_dir), "dist_m"
            )
        )
        == 2
    )


def test_batch_costs_and_totals_share_one_shuffle(spark, sample_dir, as_if_huge):
    features_df = read_features(spark, sample_dir, "poi_lng", "poi_lat")
    costs_df = _compute_zone_costs(
        features_df, read_input(spark, sample_dir, "eta_trees")
    )
    totals_df = gains.compute_batch_totals(costs_df, ZONE_BATCH_KEYS)
    assert len(_get_shuffle_partitionings_with_column(totals_df, "batch_no")) == 1
    assert not any(
        "order_id" in shuffle
        for shuffle in _get_shuffle_partitionings_with_column(totals_df, "order_id")
    )


def test_skewed_shift_is_simulated_across_tasks(placed, as_if_huge):
    shift_df = areas.zoned_orders(
        placed([make_raw_order(order_id) for order_id in range(30)])
    )
    waits_df = staffing.compute_queue_waits(shift_df)
    assert waits_df.select(F.spark_partition_id()).distinct().count() > 2


def test_global_row_numbers_are_consecutive_across_partitions(
    spark, settings, as_if_huge
):
    settings({"spark.sql.adaptive.enabled": "false"})
    numbered_df = skew.number_rows_globally(spark.range(1000), [F.desc("id")])
    assert_same_rows(numbered_df, [(i, 999 - i) for i in range(1000)])


def test_quantiles_are_exact_with_ties_and_clustered_values(spark, as_if_huge):
    rng = random.Random(3)
    values = [
        rng.choice([7.0, 1 + rng.random() * 1e-9, rng.gauss(0, 1e6)])
        for _ in range(40_000)
    ]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    probabilities = [0.0, 0.1, 0.4, 0.6, 0.9, 1.0]
    assert exact_quantiles(df, "x", probabilities) == pytest.approx(
        np.quantile(values, probabilities), 1e-14
    )


def test_plan_deduplicates_before_shuffle_and_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(jobs()["top_demand_windows"](spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    assert "TakeOrderedAndProject" in plan
    assert "typecode" not in plan


@pytest.mark.parametrize(
    "name", ["dispatch_cost_matrix", "area_order_counts", "nearest_courier"]
)
def test_pair_and_area_jobs_avoid_nested_loop_and_cartesian_joins(
    spark, sample_dir, name
):
    plan = get_physical_plan(jobs()[name](spark, sample_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_cleaning_does_not_shuffle_unique_orders(spark, tmp_path, as_if_huge):
    rng = random.Random(5)
    raw_orders = [
        make_raw_order(i % 500, seq=i, aoi_id=rng.randbytes(200).hex())
        for i in range(510)
    ]
    input_dir = write_tables(tmp_path, raw_deliveries=raw_orders)
    store = Store(spark)
    labels_df = read_input(spark, input_dir, "city_labels").limit(0)
    raw_df = read_input(spark, input_dir, "raw_deliveries")
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: published.publish_clean_table(store, raw_df, labels_df)
    )
    first_occurrences = [(row["order_id"], row["aoi_id"]) for row in raw_orders[:500]]
    assert_same_rows(
        store.read("clean_orders").select("order_id", "aoi_id"), first_occurrences
    )
    assert 0 < shuffle_bytes < 100 * len(raw_orders)


def test_saturated_key_filter_does_not_change_clean_orders(
    spark, awkward_dir, as_if_huge, monkeypatch
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 2)
    assert_matches_reference(
        jobs()["clean_orders"](spark, awkward_dir), awkward_dir, "clean_orders"
    )


def test_window_counts_are_exact_and_distributed_for_hot_and_null_keys(
    spark, settings, as_if_huge
):
    settings({"spark.sql.adaptive.enabled": "false"})
    zone_expr = (
        "CASE WHEN id < 1000 THEN 0 WHEN id >= 2000 THEN id % 400 + 1 END AS zone"
    )
    orders_df = spark.range(3000).selectExpr(
        "id AS order_id", zone_expr, "1 AS time_window"
    )
    counts_df = features.with_window_counts(orders_df, ["demand_density"])
    rows = counts_df.withColumn("task", F.spark_partition_id()).collect()
    zone_counts = Counter(row.zone for row in rows if row.zone is not None)
    assert len(rows) == 3000 and all(
        row.demand_density == zone_counts.get(row.zone) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_sampling_hashes_are_not_shuffled(spark):
    orders_df = spark.range(20_000).selectExpr("id AS order_id", "id % 10 AS zone")
    numbered_df = batches.number_in_sampling_order(orders_df, ["zone"], F.lit(2000))
    _, shuffle_bytes = measure_shuffle_write(spark, numbered_df.collect)
    assert 0 < shuffle_bytes < 20 * 20_000


@pytest.mark.parametrize(("limit", "shuffles"), [(60, 1), (59, 2)])
def test_window_counts_share_one_shuffle_unless_time_window_is_skewed(
    spark, as_if_huge, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(features, "MAX_QUARTER_HOUR_ROWS", limit)
    key_exprs = (
        "id % 2 AS zone",
        "id % 15 AS delivery_user_id",
        "id div 60 AS time_window",
    )
    counts_df = features.with_window_counts(
        spark.range(120).selectExpr("id AS order_id", *key_exprs)
    )
    assert (
        len(_get_shuffle_partitionings_with_column(counts_df, "order_id")) == shuffles
    )
    assert_same_rows(
        counts_df.groupBy("demand_density", "courier_load").count(), [(30, 4, 120)]
    )


def test_publishing_features_shuffles_each_order_once(spark, tmp_path, settings):
    raw_orders = [
        make_raw_order(i, f"03-0{1 + i % 2} 18:00:00", **get_zone_center(i // 4, 0))
        for i in range(2000)
    ]
    store = Store(spark, str(tmp_path / "out"))
    published.ensure_clean_table(
        store, write_tables(tmp_path / "in", raw_deliveries=raw_orders)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_records, _ = measure_shuffle_write(
        spark, lambda: published.rebuild_derived_table(store, "order_features")
    )
    assert len(raw_orders) <= shuffle_records < 1.1 * len(raw_orders)
    assert len(list((tmp_path / "out/order_features").rglob("*.parquet"))) == 2
    assert_same_rows(
        store.read("order_features").groupBy("demand_density").count(), [(2, 2000)]
    )


def test_splitting_days_across_partitions_preserves_features(
    spark, awkward_dir, as_if_huge, monkeypatch
):
    monkeypatch.setattr(features, "PIECE_ROWS", 10)
    assert_matches_reference(
        jobs()["order_features"](spark, awkward_dir), awkward_dir, "order_features"
    )
