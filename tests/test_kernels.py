"""Tests comparing the executor-side kernels with brute force. No Spark session is required."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.kernels import leaf_masks, matching, queues
from tests import brute_force, made_up


@pytest.mark.parametrize("leaves", [[], [1], [2, 1, 63], [64, 65, 200], [20] * 70])
def test_leaf_mask_predictions_match_tree_traversal(leaves):
    rng = random.Random(len(leaves))
    trees = [made_up.make_random_tree(rng, num_leaves) for num_leaves in leaves]
    values = [None, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0, 5.0, 40.123, 100.0, 500.5, 1e9]
    rows = [rng.choices(values, k=11) for _ in range(1500)]
    expected = [
        sum(tree["leaf_value"][brute_force.find_leaf(tree, row)] for tree in trees)
        for row in rows
    ]
    features = list(np.array(rows, dtype=float).T)
    assert (
        leaf_masks.predict(leaf_masks.compile_trees(trees, 11), features).tolist()
        == expected
    )


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.integers())
def test_assignments_match_brute_force_for_any_matrix_shape(seed):
    pairs = made_up.make_random_pair_costs(random.Random(seed), batch_id=1, side=7)
    matrix = brute_force.build_cost_matrices(pairs)[1]
    plan = matching.assign_batch(
        made_up.make_arrow_table("pair_costs", pairs), ("optimal", "greedy")
    )
    rows = plan.to_pylist()

    served = [row for row in rows if row["optimal_j"] is not None]
    assert len({row["optimal_j"] for row in served}) == len(served)
    assert all(
        matrix[row["i"]][row["optimal_j"]] == row["optimal_cost"] for row in served
    )
    total_cost = sum(row["optimal_cost"] for row in served)
    assert (len(served), total_cost) == pytest.approx(brute_force.find_optimum(matrix))

    greedy = {
        row["i"]: (row["turn_no"], row["greedy_j"], row["greedy_cost"]) for row in rows
    }
    assert greedy == brute_force.greedy(matrix)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.integers())
def test_huge_costs_do_not_cause_precision_loss(seed):
    rng = random.Random(seed)
    pairs = [
        pair | {"cost": rng.choice([pair["cost"], 1e18, 1.7e308])}
        for pair in made_up.make_random_pair_costs(rng, batch_id=1)
    ]
    matrix = {
        order: {courier: Fraction(cost) for courier, cost in courier_costs.items()}
        for order, courier_costs in brute_force.build_cost_matrices(pairs)[1].items()
    }
    plan = matching.assign_batch(
        made_up.make_arrow_table("pair_costs", pairs), ("optimal",)
    )
    costs = plan["optimal_cost"].drop_null().to_pylist()
    assert (len(costs), sum(map(Fraction, costs))) == brute_force.find_optimum(matrix)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.integers(0, 10**6))
def test_shortlisting_matches_full_solve_with_huge_costs(seed):
    rng = np.random.default_rng(seed)
    shape = rng.choice([70, 70, 70, 100], 2).tolist()
    orders, couriers = np.nonzero(rng.random(shape) < 0.97)
    is_huge = (orders < 3) & (couriers > 1) | (
        rng.random(len(orders)) < rng.choice([0, 0.9])
    )
    costs = np.where(
        is_huge, rng.choice([1e18, 1.7e308]), rng.uniform(5, 90, len(orders))
    )
    pairs = matching.CandidatePairs(orders, couriers, costs, *shape)
    plan = matching.optimal_plan(pairs)
    actual_costs = costs[plan[plan != matching.NO_PAIR]]
    expected_costs = costs[matching._solve(pairs)[0]]
    assert len(actual_costs) == len(expected_costs)
    assert sum(map(Fraction, actual_costs)) == sum(map(Fraction, expected_costs))


def test_optimal_plan_for_large_product_matrix_is_antidiagonal():
    size = 60
    orders, couriers = np.divmod(np.arange(size * size), size)
    costs = (orders + 1.0) * (couriers + 1)
    plan = matching.optimal_plan(
        matching.CandidatePairs(orders, couriers, costs, size, size)
    )
    assert couriers[plan].tolist() == list(reversed(range(size)))


def _compute_wait_times(
    orders: list[tuple[int, int, int]], couriers: int, batch_rows: int
) -> list[int]:
    table = pa.table(
        dict(zip(["shift", "arrival", "service"], map(list, zip(*orders))))
    )
    table = table.append_column("level", pa.repeat(queues.ALL_LEVELS, len(orders)))
    batches = queues.add_waits(
        iter(table.to_batches(batch_rows)), ["shift"], {"wait": couriers}
    )
    return pa.Table.from_batches(batches)["wait"].to_pylist()


@pytest.mark.parametrize(
    ("couriers", "waits"), [(1, [0, 9, 18]), (2, [0, 0, 8]), (3, [0, 0, 0])]
)
def test_orders_wait_for_first_available_courier(couriers, waits):
    assert (
        _compute_wait_times(
            [(0, 0, 10), (0, 1, 10), (0, 2, 10)], couriers, batch_rows=10
        )
        == waits
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(-9, 9), st.integers(1, 9)), min_size=1
    )
    | st.lists(
        st.tuples(st.integers(0, 20), st.integers(-9, 9), st.integers(1, 9)),
        min_size=80,
    ),
    st.integers(1, 4),
    st.integers(1, 12) | st.just(60),
)
def test_wait_times_are_independent_of_record_batch_boundaries(
    orders, couriers, batch_rows
):
    orders.sort()
    finish_times, expected = {}, []
    for shift, arrival, service in orders:
        available_at = sorted(finish_times.setdefault(shift, [arrival] * couriers))[
            -couriers:
        ]
        expected.append(max(available_at[0] - arrival, 0))
        finish_times[shift].append(arrival + expected[-1] + service)
    assert _compute_wait_times(orders, couriers, batch_rows) == expected
