"""Year, duration bounds, peak hour and courier levels are configurable per job, session or scenario."""

from datetime import datetime

import pytest

from doorstep.cli import jobs
from doorstep.errors import DoorstepError
from doorstep.plans.overview.scenarios import SCENARIOS, run_scenarios
from doorstep.settings import Settings
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import make_raw_order, write_tables


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    """Write four simultaneous leap-day orders, one 24-hour order and one March morning order."""
    raw_orders = [
        make_raw_order(order_id, sign_time="02-29 18:10:00") for order_id in range(4)
    ]
    raw_orders = [row | {"receipt_time": "02-29 18:00:00"} for row in raw_orders]
    raw_orders += [
        make_raw_order(4, "03-02 12:00:00", minutes=1440),
        make_raw_order(5, "03-04 08:00:00"),
    ]
    return write_tables(tmp_path_factory.mktemp("settings"), raw_deliveries=raw_orders)


def test_each_scenario_uses_its_own_settings(spark, input_dir):
    default_levels, leap_levels, morning_levels = (
        scenario.courier_levels for scenario in SCENARIOS.values()
    )
    expected = [("default", level, 1, 0, *[None] * 5) for level in default_levels]
    expected += [
        ("leap", n, 6, 1, 0, 0, 4, 15.0 if n == 2 else 10.0, n == 4)
        for n in leap_levels
    ]
    expected += [("morning", n, 1, 1, 0, 0, 1, 30.0, n == 3) for n in morning_levels]
    assert_same_rows(run_scenarios(spark, input_dir), expected)


def test_default_scenario_matches_standalone_jobs(spark, awkward_dir):
    result_df = run_scenarios(spark, awkward_dir, scenarios={"usual": Settings()})
    expected_curve = run_reference_sql(awkward_dir, "peak_staffing_curve").select(
        "* EXCLUDE (saved_minutes)"
    )
    assert_same_rows(
        result_df.select(*expected_curve.columns), expected_curve.fetchall()
    )
    expected_area_orders = (
        run_reference_sql(awkward_dir, "busiest_area").select("area_orders").fetchall()
    )
    assert_same_rows(result_df.select("area_orders").distinct(), expected_area_orders)


def test_standalone_jobs_accept_custom_settings(spark, input_dir):
    custom_settings = Settings(year=2024, courier_levels=(4, 1))
    assert (
        jobs()["clean_orders"](spark, input_dir, settings=custom_settings).count() == 5
    )
    curve_df = jobs()["peak_staffing_curve"](spark, input_dir, settings=custom_settings)
    assert_same_rows(
        curve_df.select("n_couriers", "avg_minutes"), [(1, 25.0), (4, 10.0)]
    )


def test_jobs_read_settings_from_session_config(spark, input_dir, settings):
    settings({"spark.doorstep.year": "2023", "spark.doorstep.peak_hour": "8"})
    settings({"spark.doorstep.courier_levels": "7"})
    waits_df = jobs()["peak_queue_waits"](spark, input_dir).select(
        "n_couriers", "start_dt"
    )
    assert_same_rows(waits_df, [(7, datetime(2023, 3, 4, 8))])


@pytest.mark.parametrize(
    "change",
    [{"year": 22}, {"min_minutes": 500}, {"peak_hour": 24}, {"courier_levels": ()}],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(DoorstepError):
        Settings(**change)
