"""Spatial edge case tests for regions, dispatch areas, nearest couriers and backlogs."""

import random
from datetime import datetime

import pytest

from doorstep.operators import nearest, regions, staffing
from doorstep.plans.dispatch.jobs import nearest_courier
from doorstep.plans.staffing import jobs
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.made_up import make_raw_order, get_zone_center, write_tables


def _make_orders_in_zones(zones: list[tuple[int, int]]) -> list[dict]:
    return [
        make_raw_order(order_id, **get_zone_center(*zone))
        for order_id, zone in enumerate(zones)
    ]


def test_clusters_connect_across_many_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(regions, "TILE_ZONES", 4)
    rng = random.Random(2)
    diagonal_zones = [(k, -k) for k in range(-60, 60)]
    random_zones = [(rng.randint(70, 95), rng.randint(-12, 12)) for _ in range(260)]
    near_threshold_zones = [(60, -60)] * 11 + [(61, -61)] * 12
    orders = _make_orders_in_zones(
        (diagonal_zones + random_zones) * 12 + near_threshold_zones
    )
    input_dir = write_tables(tmp_path, raw_deliveries=orders)
    assert_matches_reference(
        jobs.busy_zone_clusters(spark, input_dir), input_dir, "busy_zone_clusters"
    )


def test_dispatch_areas_resolve_chained_ties_across_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(regions, "TILE_ZONES", 32)
    rng = random.Random(4)
    collinear_zones = [(-40, zcol) for zcol in range(-100, 100)]
    random_zones = [(rng.randint(-20, 60), rng.randint(-40, 40)) for _ in range(1500)]
    input_dir = write_tables(
        tmp_path, raw_deliveries=_make_orders_in_zones(collinear_zones + random_zones)
    )
    areas_df = jobs.separate_dispatch_areas(spark, input_dir)
    assert_matches_reference(areas_df, input_dir, "separate_dispatch_areas")


def test_busiest_area_center_is_limited_to_top_50_zones(spark, tmp_path):
    isolated_zones = [(100 + 10 * k, 0) for k in range(50)] * 2
    low_density_zones = [(zrow, zcol) for zrow in range(5) for zcol in range(5)]
    input_dir = write_tables(
        tmp_path,
        raw_deliveries=_make_orders_in_zones(isolated_zones + low_density_zones),
    )
    assert jobs.busiest_area(spark, input_dir).first()[:4] == (100, 0, 2, 2)


@pytest.mark.parametrize("box_points", [3, 500])
def test_nearest_courier_matches_reference_in_dense_areas(
    spark, tmp_path, monkeypatch, box_points
):
    monkeypatch.setattr(nearest, "BOX_POINTS", box_points)
    rng = random.Random(6)

    def sample_coord() -> float:
        return rng.choice(
            [50.0 * rng.randint(0, 6), rng.uniform(0, 40), rng.uniform(-2500, 2500)]
        )

    reports = [
        {"report_id": k, "round_id": 1, "delivery_user_id": rng.randrange(150)}
        | {"reported_at": datetime(2022, 3, 1, 18, rng.choice([0, 14, 15]))}
        | {"lng": sample_coord(), "lat": sample_coord()}
        for k in range(600)
    ]
    orders = [
        make_raw_order(
            k, round_id=1, poi_lng=sample_coord() + 25, poi_lat=sample_coord()
        )
        for k in range(150)
    ]
    input_dir = write_tables(tmp_path, open_orders=orders, courier_reports=reports)
    assert_matches_reference(
        nearest_courier(spark, input_dir), input_dir, "nearest_courier"
    )


def test_backlog_spans_midnight_and_excludes_delivered_orders(placed):
    orders = [
        make_raw_order(1, "03-01 23:00:00", 120),
        make_raw_order(2, "03-01 23:30:00", 30),
        make_raw_order(3, "03-02 00:00:00", 20),
        make_raw_order(4, "03-02 00:10:00", 5),
        make_raw_order(5, "03-01 23:50:00", 20, **get_zone_center(1, 1)),
    ]
    assert_same_rows(
        staffing.zone_peak_backlog(placed(orders)),
        [
            ("0_0", 4, 3, datetime(2022, 3, 2, 0, 10)),
            ("1_1", 1, 1, datetime(2022, 3, 1, 23, 50)),
        ],
    )
