"""Tests for cleaning rule edge cases and the outputs of the cleaning and feature jobs."""

import pyarrow.parquet as pq
import pytest

from doorstep.errors import MissingColumnError, MissingTableError
from doorstep.operators import audit, cleaning
from doorstep.plans.cleaning import jobs
from doorstep.plans.features.jobs import feature_stage, order_features
from doorstep.sources.store import Store
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.made_up import make_arrow_table, make_raw_order, write_tables


def _write_input_without_columns(directory, *columns: str) -> str:
    input_dir = write_tables(directory)
    raw_table = make_arrow_table("raw_deliveries", [make_raw_order(1)]).drop_columns(
        list(columns)
    )
    pq.write_table(raw_table, directory / "raw_deliveries.parquet")
    return input_dir


def test_rows_are_accepted_or_rejected_by_first_failed_rule(table):
    rows = [
        make_raw_order(1, minutes=1),
        make_raw_order(2, minutes=480),
        make_raw_order(3, minutes=59 / 60),
        make_raw_order(4, minutes=28801 / 60),
        make_raw_order(5, "12-31 23:50:00"),
        make_raw_order(6, sign_time=None),
        make_raw_order(6, seq=7),
        make_raw_order(8, "03-13 01:45:00", minutes=90),
    ]
    raw_df = table("raw_deliveries", rows)
    clean_df = cleaning.clean_orders(raw_df, table("city_labels", []))
    assert dict(clean_df.select("order_id", "delivery_minutes").collect()) == {
        1: 1,
        2: 480,
        8: 90,
    }
    assert dict(cleaning.rejected_orders(raw_df).select("seq", "reason").collect()) == {
        3: "too_short",
        4: "too_long",
        5: "too_short",
        6: "bad_time",
        7: "duplicate",
    }


def test_missing_rates_round_half_to_even(spark):
    raw_df = spark.range(20_000).selectExpr(
        "if(id < 1, NULL, 0) AS a",
        "if(id < 3, double('NaN'), 0) AS b",
        "if(id < 1, '', NULL) AS c",
    )
    expected = [
        ("a", 1, 0.0, False),
        ("b", 3, 0.0002, False),
        ("c", 19_999, 1.0, False),
    ]
    assert_same_rows(audit.missing_rates(raw_df), expected)


def test_rerun_overwrites_table_and_report(spark, awkward_dir, tmp_path):
    previous_input_dir = write_tables(
        tmp_path / "in", raw_deliveries=[make_raw_order(1)]
    )
    jobs.clean_orders(spark, previous_input_dir, str(tmp_path))
    jobs.clean_orders(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_matches_reference(store.read("clean_orders"), awkward_dir, "clean_orders")
    assert_matches_reference(store.read("reports/audit"), awkward_dir, "audit_report")

    feature_stage(store)
    assert_matches_reference(
        store.read("reports/features"), awkward_dir, "feature_summary"
    )


def test_cleaning_raises_on_missing_input_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="raw_deliveries"):
        jobs.clean_orders(spark, str(tmp_path))


@pytest.mark.parametrize("column", ["sign_time", "receipt_lng"])
def test_cleaning_raises_on_missing_required_column(spark, tmp_path, column):
    with pytest.raises(MissingColumnError, match=column):
        jobs.clean_orders(spark, _write_input_without_columns(tmp_path, column))


def test_distance_is_null_without_pickup_coordinates(spark, tmp_path):
    features_df = order_features(
        spark, _write_input_without_columns(tmp_path, "receipt_lng", "receipt_lat")
    )
    assert_same_rows(
        features_df.select("zone", "dist_m", "demand_density"), [("0_0", None, 1)]
    )


def test_drop_empty_columns_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = jobs.drop_empty_columns(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    dropped_columns = [("sign_lng",), ("sign_lat",), ("aoi_id",)]
    assert_same_rows(store.read("reports/dropped_columns"), dropped_columns)
    store.read("raw_trimmed").write.parquet(
        str(tmp_path / "again/raw_deliveries.parquet")
    )
    assert_same_rows(
        jobs.drop_empty_columns(spark, str(tmp_path / "again")), first_run_df
    )
