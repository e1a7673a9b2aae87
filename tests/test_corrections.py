"""Tests that incremental correction jobs are resumable and idempotent."""

import pytest

from doorstep.errors import DoorstepError
from doorstep.operators import features
from doorstep.plans import published
from doorstep.plans.cleaning.jobs import clean_orders
from doorstep.plans.corrections import jobs
from doorstep.plans.eta.jobs import open_order_eta
from doorstep.plans.features.jobs import order_features
from doorstep.plans.staffing.jobs import peak_staffing_curve
from doorstep.sources.store import Store
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    measure_shuffle_write,
    run_reference_sql,
)
from tests.made_up import make_raw_order, get_zone_center, write_tables


@pytest.mark.parametrize(
    ("name", "interrupted"),
    [
        ("append_resent_orders", "clean_orders/updates_1/batch=0"),
        ("upsert_corrected_orders", "clean_orders/updates_1/batch=0"),
        ("refresh_history_means", "history_means/updates_1/batch=0"),
    ],
)
def test_interrupted_job_resumes_and_is_idempotent(
    spark, awkward_dir, tmp_path, crash_once, name, interrupted
):
    job = getattr(jobs, name)
    crash_once(interrupted)
    with pytest.raises(OSError, match="made-up"):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_reference(job(spark, awkward_dir, str(tmp_path)), awkward_dir, name)

    files_before = set(tmp_path.rglob("*"))
    assert_matches_reference(job(spark, awkward_dir, str(tmp_path)), awkward_dir, name)
    assert set(tmp_path.rglob("*")) == files_before


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    jobs.refresh_order_features(spark, awkward_dir, str(tmp_path))
    corrected_df = jobs.upsert_corrected_orders(spark, awkward_dir, str(tmp_path))
    rebuilt_df = features.order_features(corrected_df.drop("export_no"))
    assert_same_rows(Store(spark, str(tmp_path)).read("order_features"), rebuilt_df)

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/corrections"))
    invalid = run_reference_sql(awkward_dir, "converted(delivery_resends)").filter(
        "fault IS NOT NULL"
    )
    assert_same_rows(
        quarantine_df.select("seq", "reason"), invalid.select("seq, fault").fetchall()
    )


def test_refresh_removes_couriers_and_zones_without_orders(spark, tmp_path):
    moved_order = make_raw_order(
        1, minutes=10, export_no=1, delivery_user_id=2, **get_zone_center(5, 5)
    )
    input_dir = write_tables(
        tmp_path, raw_deliveries=[make_raw_order(1)], delivery_resends=[moved_order]
    )
    assert_same_rows(
        jobs.refresh_history_means(spark, input_dir),
        [("courier", "2", 1, 10.0), ("zone", "5_5", 1, 10.0), ("all", "all", 1, 10.0)],
    )


# Predicts 1 minute if the courier's mean delivery time is at most an hour, otherwise 2.
_TREE = {"tree_id": 0, "model_name": "p50", "split_feature": [9], "threshold": [60.0]}
_TREE |= {
    "missing_left": [True],
    "left_child": [-1],
    "right_child": [-2],
    "leaf_value": [1.0, 2.0],
}


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    """Return (input_dir, output_dir). Export 1 is entirely invalid and export 2 is valid."""
    resends = [make_raw_order(1, minutes=-5, export_no=1)]
    resends += [
        make_raw_order(order_id, minutes=90, export_no=2, seq=10 + order_id)
        for order_id in (1, 2)
    ]
    tables = {
        "raw_deliveries": [make_raw_order(1)],
        "delivery_resends": resends,
        "eta_trees": [_TREE],
    }
    input_dir = write_tables(
        tmp_path / "in", **tables, open_orders=[make_raw_order(9, round_id=1)]
    )
    return input_dir, str(tmp_path / "out")


@pytest.mark.parametrize("step", [1, -1])
def test_shared_tables_are_independent_of_job_order(spark, folders, step):
    refresh_jobs = [jobs.refresh_order_features, jobs.refresh_history_means]
    for job in [jobs.upsert_corrected_orders, *refresh_jobs][::step]:
        job(spark, *folders)
    store = Store(spark, folders[1])
    assert_same_rows(
        store.read("clean_orders").select("delivery_minutes"), zip([90.0, 90.0])
    )
    assert_same_rows(store.read("order_features").select("demand_density"), zip([2, 2]))
    assert_same_rows(
        store.read("history_means").select("avg_minutes").distinct(), [(90.0,)]
    )


@pytest.mark.parametrize(
    ("merge", "minutes", "eta"),
    [(jobs.upsert_corrected_orders, 90, 2), (jobs.append_resent_orders, 60, 1)],
)
def test_merged_export_propagates_to_staffing_and_scoring(
    spark, folders, merge, minutes, eta
):
    clean_orders(spark, *folders)
    order_features(spark, *folders)
    assert peak_staffing_curve(spark, *folders).first().avg_minutes == 30
    merge(spark, *folders)
    assert peak_staffing_curve(spark, *folders).first().avg_minutes == minutes
    assert open_order_eta(spark, *folders).first().p50 == eta
    assert Store(spark, folders[1]).version("order_features") == 1


def test_mixing_merge_strategies_raises(spark, folders):
    jobs.upsert_corrected_orders(spark, *folders)
    with pytest.raises(DoorstepError, match="follows 'latest wins'"):
        jobs.append_resent_orders(spark, *folders)


def test_incremental_update_reads_only_affected_partitions(spark, tmp_path):
    raw_orders = [
        make_raw_order(order_id, f"03-0{1 + order_id % 3} 18:00:00")
        for order_id in range(12)
    ]
    moved_order = make_raw_order(0, "03-02 18:00:00", export_no=1)
    input_dir = write_tables(
        tmp_path / "in", raw_deliveries=raw_orders, delivery_resends=[moved_order]
    )
    store = Store(spark, str(tmp_path / "out"))
    published.ensure_clean_table(store, input_dir)
    published.rebuild_derived_table(store, "order_features")
    (bucket,) = spark.sql("SELECT pmod(hash(0L), 32)").first()
    affected_partitions = [
        f"id_bucket={bucket}",
        "receipt_date=2022-03-01",
        "receipt_date=2022-03-02",
    ]
    for file in (tmp_path / "out").rglob("*.parquet"):
        if file.parent.name not in affected_partitions:
            file.write_text("corrupted on purpose, so that reading it would fail")

    jobs.upsert_corrected_orders(spark, input_dir, store.root)
    updated_df = published.sync_derived_table(store, "order_features").updated_rows()
    expected = [(0, 5), (1, 5), (4, 5), (7, 5), (10, 5), (3, 3), (6, 3), (9, 3)]
    assert_same_rows(updated_df.select("order_id", "demand_density"), expected)


def test_refresh_without_auto_broadcast_does_not_shuffle_history(
    spark, tmp_path, settings
):
    raw_orders = [
        make_raw_order(order_id, **get_zone_center(order_id // 2, 0))
        for order_id in range(2000)
    ]
    moved_orders = [
        make_raw_order(k, export_no=1 + k % 2, **get_zone_center(-1, 0))
        for k in (0, 3, 1996, 1999)
    ]
    input_dir = write_tables(
        tmp_path / "in", raw_deliveries=raw_orders, delivery_resends=moved_orders
    )
    store = Store(spark, str(tmp_path / "out"))
    changes = []
    published.ensure_clean_table(store, input_dir)
    published.rebuild_derived_table(store, "order_features")
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def refresh() -> None:
        changed_df = jobs.refresh_order_features(spark, input_dir, store.root)
        changes.extend(
            changed_df.select("order_id", "change_kind", "demand_density").collect()
        )

    shuffled_rows, _ = measure_shuffle_write(spark, refresh)
    expected = [(k, "moved", 4) for k in (0, 3, 1996, 1999)]
    expected += [(k, "density", 1) for k in (1, 2, 1997, 1998)]
    assert sorted(changes) == sorted(expected)
    assert 0 < shuffled_rows < len(raw_orders)
    rebuilt_df = features.order_features(store.read("clean_orders"))
    assert_same_rows(store.read("order_features"), rebuilt_df)
