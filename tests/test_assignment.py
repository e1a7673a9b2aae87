"""Tests for optimal and greedy assignment, both in a single task and distributed with joins."""

import random
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import pytest

from doorstep.kernels import matching
from doorstep.operators import assignment, large_assignment, live_dispatch
from doorstep.plans.dispatch import jobs
from tests import brute_force, made_up
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    reference_round_matrices,
    run_reference_sql,
)

PAIR_COSTS = made_up.make_edge_case_tables()["pair_costs"]


def _make_pair_cost_rows(batch_id: int, costs: list[list[float | None]]) -> list[dict]:
    return [
        {"batch_id": batch_id, "i": i, "j": j, "cost": cost}
        for i, row in enumerate(costs)
        for j, cost in enumerate(row)
    ]


def _assert_optimal(rows: list[tuple], matrices: dict[int, brute_force.CostMatrix]):
    """Assert that (batch, order, courier, cost, served count, total cost) rows are optimal."""
    assert sorted(row[:2] for row in rows) == sorted(
        (b, i) for b in matrices for i in matrices[b]
    )
    for batch_id, matrix in matrices.items():
        plan = [row[1:] for row in rows if row[0] == batch_id]
        assert all(cost == matrix[i].get(j) for i, j, cost, *_ in plan)
        costs = {j: cost for _, j, cost, *_ in plan if j is not None}
        optimum = pytest.approx(brute_force.find_optimum(matrix))
        assert (len(costs), sum(costs.values())) == optimum
        assert all(row[3:] == optimum for row in plan)


def _compute_greedy_costs(matrix: brute_force.CostMatrix) -> list[float]:
    return [
        cost for _, _, cost in brute_force.greedy(matrix).values() if cost is not None
    ]


def test_optimal_assignment_matches_brute_force(spark, awkward_dir):
    plans = jobs.optimal_assignment(spark, awkward_dir).collect()
    _assert_optimal(plans, brute_force.build_cost_matrices(PAIR_COSTS))


def test_gain_by_size_matches_brute_force(spark, awkward_dir):
    by_size = defaultdict(list)
    for batch_id, matrix in brute_force.build_cost_matrices(PAIR_COSTS).items():
        couriers = {pair["j"] for pair in PAIR_COSTS if pair["batch_id"] == batch_id}
        greedy = _compute_greedy_costs(matrix)
        by_size[len(matrix), len(couriers)].append(
            (len(greedy), sum(greedy), *brute_force.find_optimum(matrix))
        )
    expected = []
    for size, batches in by_size.items():
        comparable = [batch for batch in batches if batch[0] == batch[2] > 0]
        greedy, optimal = (
            mean(b[k] for b in comparable) if comparable else None for k in (1, 3)
        )
        served = (sum(batch[k] for batch in batches) for k in (0, 2))
        improvement = (greedy - optimal) / greedy if greedy else None
        expected.append(
            (
                *size,
                len(batches),
                *served,
                len(comparable),
                greedy,
                optimal,
                improvement,
            )
        )
    assert_same_rows(jobs.assignment_gain_by_size(spark, awkward_dir), expected)


def test_shortlisting_finds_optimum_for_oversized_batches(table, monkeypatch):
    rng = random.Random(8)
    pairs = []
    for batch_id, (num_orders, num_couriers) in enumerate(
        [(50, 50), (90, 30), (30, 90), (60, 60)]
    ):
        cost_factors = [rng.uniform(0.5, 2) for _ in range(num_couriers)]
        costs = [
            [round(i * f + rng.uniform(-9, 9), 1) for f in cost_factors]
            for i in range(num_orders)
        ]
        pairs += _make_pair_cost_rows(batch_id, costs)
    # In batch 3, twenty orders compete for five couriers, so some orders and couriers go unmatched.
    pairs = [
        p for p in pairs if not (p["batch_id"] == 3 and p["i"] < 20 and p["j"] >= 5)
    ]

    # Force a huge cost on one of three orders; the smaller costs must not be lost to rounding.
    for batch_id in range(4, 10):
        costs = [[rng.uniform(5, 90) for _ in range(40)] for _ in range(40)]
        pairs += _make_pair_cost_rows(
            batch_id, [[*row[:2], *[1e18] * 38] for row in costs[:3]] + costs[3:]
        )

    def compute_batch_totals():
        rows_by_batch = defaultdict(list)
        for row in (
            assignment.optimal_assignment(table("pair_costs", pairs)).dropna().collect()
        ):
            rows_by_batch[row.batch_id, row.served].append(row)
        return [
            (
                *batch,
                len({row.j for row in rows}),
                sum(Fraction(row.cost) for row in rows),
            )
            for batch, rows in rows_by_batch.items()
        ]

    single_task_totals = compute_batch_totals()
    monkeypatch.setattr(large_assignment, "MAX_TASK_PAIRS", 1500)
    monkeypatch.setattr(matching, "SHORTLISTED_PER_PASS", 3)
    assert_same_rows(compute_batch_totals(), single_task_totals)


def test_splitting_finds_optimum_when_shortlist_exceeds_task_limit(table, monkeypatch):
    monkeypatch.setattr(large_assignment, "MAX_TASK_PAIRS", 3)
    rng = random.Random(5)
    pairs = [
        pair
        for batch in range(60)
        for pair in made_up.make_random_pair_costs(rng, batch, side=4)
    ]
    pairs += _make_pair_cost_rows(
        100, [[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [3.0, 6.0, 9.0]]
    )
    pairs += _make_pair_cost_rows(101, [[9.0, None], [1.0, None], [5.0, None]])
    pairs += [{"batch_id": 102, "i": k, "j": k // 2, "cost": 9.0 - k} for k in range(8)]
    plans = assignment.optimal_assignment(table("pair_costs", pairs)).collect()
    _assert_optimal(plans, brute_force.build_cost_matrices(pairs))


def test_greedy_assignment_matches_reference_for_oversized_batches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(large_assignment, "MAX_TASK_PAIRS", 5)
    monkeypatch.setattr(large_assignment, "TURNS_PER_RUN", 2)
    assert_matches_reference(
        jobs.greedy_assignment(spark, awkward_dir), awkward_dir, "greedy_assignment"
    )


def test_greedy_assignment_coalesces_sparse_turns_and_reads_each_pair_once(
    table, monkeypatch, as_if_huge
):
    rng = random.Random(9)
    pairs = [
        {"batch_id": 0, "i": i, "j": j, "cost": float(i // 3 + rng.randrange(4))}
        for i in range(300)
        for j in rng.sample(range(500), 450 if i in (110, 111, 290) else 2)
    ]
    single_task_rows = assignment.greedy_assignment(
        table("pair_costs", pairs)
    ).collect()
    original_take_turns = large_assignment._take_turns
    pair_counts = []

    def spy_take_turns(pairs_df, prior_assignments):
        pair_counts.append(pairs_df.count())
        return original_take_turns(pairs_df, prior_assignments)

    monkeypatch.setattr(large_assignment, "_take_turns", spy_take_turns)
    monkeypatch.setattr(large_assignment, "MAX_TASK_PAIRS", 800)
    monkeypatch.setattr(large_assignment, "TURNS_PER_RUN", 20)
    assert_same_rows(
        assignment.greedy_assignment(table("pair_costs", pairs)), single_task_rows
    )
    assert sum(pair_counts) == len(pairs) and len(pair_counts) <= 6


def test_round_assignment_is_optimal_and_includes_all_open_orders(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(live_dispatch, "BLOCK_SIDE", 2)
    matrices = reference_round_matrices(awkward_dir)
    plan = jobs.round_assignment(spark, awkward_dir).collect()
    _assert_optimal([(row.round_id, row.order_id, *row[2:6]) for row in plan], matrices)
    for row in plan:
        assert row.total_cost <= row.greedy_cost
        assert row.greedy_cost == pytest.approx(
            sum(_compute_greedy_costs(matrices[row.round_id]))
        )


def test_sampled_batches_are_unbiased_and_have_exact_totals(spark, awkward_dir):
    samples = jobs.sampled_dispatch_gain(spark, awkward_dir).collect()
    assert sorted(sample.draw_no for sample in samples) == list(range(1, 301))
    assert_same_rows(jobs.sampled_dispatch_gain(spark, awkward_dir).collect(), samples)
    gain_by_zone = run_reference_sql(awkward_dir, "dispatch_gain_by_zone")
    for metric in ("greedy_minutes", "optimal_minutes"):
        [(expected_mean,)] = gain_by_zone.aggregate(f"avg({metric})").fetchall()
        assert mean(sample[metric] for sample in samples) == pytest.approx(
            expected_mean, rel=0.15
        )

    eligible = (
        run_reference_sql(awkward_dir, "zone_profile")
        .filter("is_eligible")
        .select("zone")
        .fetchall()
    )
    zones = [sample.zone for sample in samples]
    assert set(zones) == {zone for (zone,) in eligible}
    assert max(map(zones.count, zones)) < 2 * 300 / len(eligible)

    zone_by_order = dict(
        run_reference_sql(awkward_dir, "order_features")
        .select("order_id, zone")
        .fetchall()
    )
    inputs = run_reference_sql(awkward_dir, "scoring_inputs").select(
        "order_id, poi_lng, poi_lat, features"
    )
    orders = {
        row[0]: (complex(*row[1:3]), row[3])
        for row in inputs.fetchall()
        if zone_by_order[row[0]]
    }
    trees = [
        t
        for t in made_up.make_edge_case_tables()["eta_trees"]
        if t["model_name"] == "p50"
    ]

    def compute_cost(order_id: int, courier_id: int) -> float:
        (point, order_features), (courier_point, courier_features) = (
            orders[order_id],
            orders[courier_id],
        )
        features = [
            courier_features[k] if k in (2, 9) else order_features[k] for k in range(11)
        ]
        eta = sum(
            tree["leaf_value"][brute_force.find_leaf(tree, features)] for tree in trees
        )
        return eta + abs(point - courier_point) / 250

    for sample in samples:
        ids = sample.order_ids
        assert len(set(ids)) == 12 and {
            zone_by_order[order_id] for order_id in ids
        } == {sample.zone}
        matrix = {
            i: {j: compute_cost(ids[i], ids[6 + j]) for j in range(6)} for i in range(6)
        }
        assert sample.optimal_minutes == pytest.approx(
            brute_force.find_optimum(matrix)[1]
        )
        assert sample.greedy_minutes == pytest.approx(
            sum(_compute_greedy_costs(matrix))
        )
