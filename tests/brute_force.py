"""Slow, simple reference implementations for verifying the production algorithms."""

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

CostMatrix = dict[int, dict[int, float]]


def build_cost_matrices(pairs: Iterable[dict]) -> dict[int, CostMatrix]:
    """Build a cost matrix per batch, keeping the lowest finite cost of each order-courier pair."""
    matrices: dict[int, CostMatrix] = defaultdict(dict)
    for pair in pairs:
        costs = matrices[pair["batch_id"]].setdefault(pair["i"], {})
        if pair["cost"] is not None and math.isfinite(pair["cost"]):
            costs[pair["j"]] = min(pair["cost"], costs.get(pair["j"], math.inf))
    return matrices


def find_optimum(matrix: CostMatrix) -> tuple[int, float]:
    """Return the size and cost of a minimum-cost maximum matching, using exhaustive search."""
    order_costs = list(matrix.values())

    @cache
    def search(index: int, assigned: frozenset) -> tuple[int, float]:
        if index == len(order_costs):
            return 0, 0
        candidates = [search(index + 1, assigned)]
        for courier in order_costs[index].keys() - assigned:
            served, cost = search(index + 1, assigned | {courier})
            candidates.append((served + 1, cost + order_costs[index][courier]))
        return min(candidates, key=lambda candidate: (-candidate[0], candidate[1]))

    return search(0, frozenset())


def greedy(matrix: CostMatrix) -> dict[int, tuple]:
    """Return each order's rank, courier and cost under cheapest-first greedy assignment."""
    plan = dict.fromkeys(matrix, (None, None, None))
    assigned = set()
    ranked_orders = sorted(
        (min(costs.values()), order) for order, costs in matrix.items() if costs
    )
    for rank, (_, order) in enumerate(ranked_orders, start=1):
        available = [
            (cost, courier)
            for courier, cost in matrix[order].items()
            if courier not in assigned
        ]
        cost, courier = min(available, default=(None, None))
        plan[order] = (rank, courier, cost)
        assigned.add(courier)
    return plan


def find_leaf(tree: dict, features: list[float | None]) -> int:
    """Traverse ``tree`` with ``features`` and return the leaf index."""
    node = 0 if tree["split_feature"] else -1
    while node >= 0:
        value = features[tree["split_feature"][node]]
        go_left = (
            tree["missing_left"][node]
            if value is None
            else value <= tree["threshold"][node]
        )
        node = tree["left_child" if go_left else "right_child"][node]
    return -node - 1
