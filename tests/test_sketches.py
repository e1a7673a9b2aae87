"""Sketch-based approximations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from doorstep.plans.features.jobs import approx_busy_blocks, approx_zone_coverage
from doorstep.plans.staffing.jobs import approx_area_service_times
from tests.comparing import run_reference_sql


@pytest.fixture(params=["awkward", "sf0.01"])
def input_dir(request, awkward_dir, data_dir) -> str:
    """Return the path to the edge-case tables, or to a sample large enough to make the sketches lossy."""
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def test_distinct_counts_are_within_five_percent(spark, input_dir):
    reference = run_reference_sql(input_dir, "order_features").query(
        "orders",
        """SELECT ['day', 'city', NULL, 'all'][grouping(city, ds) + 1], city, ds, count(*),
                  count(DISTINCT zone), count(DISTINCT zone_fine), count(DISTINCT delivery_user_id)
           FROM orders GROUP BY ROLLUP (city, ds)""",
    )
    exact_counts = {row[:4]: row[4:] for row in reference.fetchall()}
    approx_counts = {
        row[:4]: row[4:] for row in approx_zone_coverage(spark, input_dir).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for group_key, estimates in approx_counts.items():
        for estimate, count in zip(estimates, exact_counts[group_key]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_area_quantiles_are_within_two_percent_rank_error(spark, input_dir):
    areas = run_reference_sql(input_dir, "area_members").aggregate(
        "zrow, zcol, list(delivery_minutes)"
    )
    durations_by_area = {
        (zrow, zcol): sorted(values) for zrow, zcol, values in areas.fetchall()
    }
    estimates = approx_area_service_times(spark, input_dir).collect()
    assert len(estimates) == len(durations_by_area)
    for zrow, zcol, count, *quantiles in estimates:
        values, rank_tolerance = durations_by_area[zrow, zcol], 0.02 + 1 / count
        assert (
            count == len(values)
            and values[0] <= quantiles[0] <= quantiles[1] <= quantiles[2] <= values[-1]
        )
        for probability, estimate in zip([0.1, 0.5, 0.9], quantiles):
            assert bisect_left(values, estimate) / count <= probability + rank_tolerance
            assert (
                bisect_right(values, estimate) / count >= probability - rank_tolerance
            )


def test_busy_blocks_include_all_heavy_hitters_and_exclude_infrequent_blocks(
    spark, input_dir
):
    exact_counts = dict(
        run_reference_sql(input_dir, "zoned_orders")
        .aggregate("zone_fine, count(*)")
        .fetchall()
    )
    total = sum(exact_counts.values())
    busy_blocks = approx_busy_blocks(spark, input_dir).collect()
    assert {row.zone_fine for row in busy_blocks} >= {
        b for b, n in exact_counts.items() if n >= 0.002 * total
    }
    for block, estimate, total_orders in busy_blocks:
        assert total_orders == total and exact_counts[block] >= 0.001 * total
        assert abs(estimate - exact_counts[block]) <= 0.001 * total
