"""Order-to-courier assignment for a batch that fits in a single task.

A *plan* is an array holding the index of each order's assigned pair, or ``NO_PAIR``. An optimal
plan has a *price* (dual variable) for every order and courier, zero if unmatched. A pair's cost
plus its two prices equals ``_UNSERVED_PENALTY`` if the pair is matched, and is at least that
otherwise. Prices are arbitrary-precision integers, so the very large costs that planners use to
mark last-resort pairs do not cause ordinary costs to lose precision.
"""

from collections.abc import Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NO_PAIR = -1

# Number of pairs added to the shortlist per order and per courier in each pass.
SHORTLISTED_PER_PASS = 8

# Costs are fixed-point in units of 2**-_UNIT_BITS. The unserved penalty exceeds any sum of costs.
_UNIT_BITS = 80
_UNSERVED_PENALTY = 1 << 1200


class CandidatePairs(NamedTuple):
    """The feasible pairs of a batch, sorted by order, with zero-based order and courier indices."""

    orders: np.ndarray
    couriers: np.ndarray
    costs: np.ndarray
    n_orders: int
    n_couriers: int

    def per_order(self) -> list[slice]:
        """Return each order's slice of the pair arrays."""
        offsets = np.searchsorted(self.orders, np.arange(self.n_orders + 1)).tolist()
        return list(map(slice, offsets, offsets[1:]))


def _to_fixed_point(costs: np.ndarray) -> list[int]:
    return [
        (num << _UNIT_BITS) // denom
        for num, denom in map(float.as_integer_ratio, costs)
    ]


def _split_price(price: int) -> tuple[int, int]:
    """Split a price into the nearest whole number of unserved penalties and a signed remainder."""
    penalties = (price + _UNSERVED_PENALTY // 2) // _UNSERVED_PENALTY
    return penalties, price - penalties * _UNSERVED_PENALTY


def _augment_matching(edge_costs: list[dict[int, int]], prices: list[int]) -> list[int]:
    """Return each order's courier using shortest augmenting paths (Jonker and Volgenant).

    Increases ``prices`` in place.
    """
    courier_by_order = [NO_PAIR] * len(edge_costs)
    order_by_courier = [NO_PAIR] * len(prices)
    for source in range(len(edge_costs)):
        order = source
        path_cost = 0
        heap = []
        distance = {}
        predecessor = {}
        visited = []
        while True:
            for courier, cost in edge_costs[order].items():
                new_distance = path_cost + cost + prices[courier]
                if courier not in distance or new_distance < distance[courier]:
                    distance[courier], predecessor[courier] = new_distance, order
                    # On equal distance an unmatched courier sorts first, which ends the search.
                    heappush(heap, (new_distance, order_by_courier[courier], courier))
            min_distance, order, courier = heappop(heap)
            while min_distance != distance[courier]:
                min_distance, order, courier = heappop(heap)
            if order == NO_PAIR:
                break
            visited.append(courier)
            path_cost = min_distance - edge_costs[order][courier] - prices[courier]
        for visited_courier in visited:
            prices[visited_courier] += min_distance - distance[visited_courier]
        while courier != NO_PAIR:
            order_by_courier[courier] = order = predecessor[courier]
            courier, courier_by_order[order] = courier_by_order[order], courier
    return courier_by_order


def _solve(
    pairs: CandidatePairs, initial_prices: Sequence[int] = ()
) -> tuple[np.ndarray, list[int], list[int]]:
    """Return a mask of the optimally matched pairs, the order prices and the courier prices.

    Warm-starting from the couriers' ``initial_prices`` shortens the searches, but is valid only if
    every courier is matched.
    """
    orders, couriers, costs, n_orders, n_couriers = pairs
    if n_orders > n_couriers:
        # Searches from the smaller side almost always find an unmatched node and terminate early.
        is_matched, *prices = _solve(
            CandidatePairs(couriers, orders, costs, n_couriers, n_orders)
        )
        return is_matched, *reversed(prices)
    # Give each order a dummy courier that represents leaving it unserved.
    edge_costs = [{n_couriers + order: _UNSERVED_PENALTY} for order in range(n_orders)]
    for order, courier, cost in zip(
        orders.tolist(), couriers.tolist(), _to_fixed_point(costs)
    ):
        edge_costs[order][courier] = cost
    warm_start = (
        n_orders == n_couriers == len(initial_prices)
        and _split_price(max(initial_prices))[0] == 0
    )
    prices = [*(initial_prices if warm_start else [0] * n_couriers), *[0] * n_orders]
    assignment = _augment_matching(edge_costs, prices)
    if warm_start and max(assignment) >= n_couriers:
        return _solve(pairs)
    order_prices = [
        _UNSERVED_PENALTY - edges[j] - prices[j]
        for edges, j in zip(edge_costs, assignment)
    ]
    return np.array(assignment)[orders] == couriers, order_prices, prices[:n_couriers]


def _compute_reduced_costs(
    pairs: CandidatePairs, order_prices: list[int], courier_prices: list[int]
) -> np.ndarray:
    """Return each pair's scaled reduced cost, negative exactly when it violates dual feasibility.

    Lower values mean larger violations; negative infinity means the pair may allow one more order
    to be served. Values are computed in floating point, scaled down to avoid overflow, and
    recomputed exactly where rounding error makes the sign ambiguous.
    """
    reduced_costs = pairs.costs / 2**64
    scale = 2 ** (64 + _UNIT_BITS)
    error_bound = 1e-15 * np.abs(reduced_costs) + 2 / scale
    net_penalties = -1
    for indices, prices in [
        (pairs.orders, order_prices),
        (pairs.couriers, courier_prices),
    ]:
        penalties, rem = np.array(
            [(penalties, rem / scale) for penalties, rem in map(_split_price, prices)]
        ).T
        net_penalties = net_penalties + penalties.astype(np.int8)[indices]
        reduced_costs = reduced_costs + rem[indices]
        error_bound += (1e-15 * np.abs(rem))[indices]
    ambiguous = np.flatnonzero(
        (net_penalties == 0) & (np.abs(reduced_costs) <= error_bound)
    )
    endpoints = zip(
        pairs.orders[ambiguous].tolist(), pairs.couriers[ambiguous].tolist()
    )
    reduced_costs[ambiguous] = [
        (cost + order_prices[order] + courier_prices[courier] - _UNSERVED_PENALTY)
        / scale
        for cost, (order, courier) in zip(
            _to_fixed_point(pairs.costs[ambiguous]), endpoints
        )
    ]
    return np.where(
        net_penalties == 0, reduced_costs, np.copysign(np.inf, net_penalties)
    )


def optimal_plan(pairs: CandidatePairs) -> np.ndarray:
    """Return the minimum-cost plan among those that serve the most orders.

    Uses column generation: solve a shortlist, add pairs with negative reduced cost, and repeat
    until none remain.
    """
    orders, couriers, costs, *shape = pairs
    is_active = np.full(len(costs), len(costs) <= 4 * SHORTLISTED_PER_PASS * sum(shape))
    prices = [], []
    while True:
        active = np.flatnonzero(is_active)
        shortlist = CandidatePairs(
            orders[active], couriers[active], costs[active], *shape
        )
        is_matched, *prices = _solve(shortlist, prices[1])
        if (
            is_active.all()
            or (reduced_costs := _compute_reduced_costs(pairs, *prices)).min() >= 0
        ):
            break
        # Break ties randomly; breaking them by cost would make all orders pick the same few couriers.
        candidates = np.random.default_rng(0).permutation(
            np.flatnonzero(reduced_costs < 0)
        )
        candidates = candidates[np.argsort(reduced_costs[candidates], kind="stable")]
        for keys in (orders[candidates], couriers[candidates]):
            sort_indices = np.argsort(
                keys.astype(np.min_scalar_type(keys.max())), kind="stable"
            )
            lagged_keys = np.pad(
                keys[sort_indices], (SHORTLISTED_PER_PASS, 0), constant_values=-1
            )
            is_active[
                candidates[sort_indices[keys[sort_indices] != lagged_keys[: len(keys)]]]
            ] = True
    plan = np.full(pairs.n_orders, NO_PAIR)
    plan[orders[active[is_matched]]] = active[is_matched]
    return plan


def greedy_plan(pairs: CandidatePairs, order_sequence: np.ndarray) -> np.ndarray:
    """Return a plan assigning each order in ``order_sequence`` its cheapest available courier."""
    pair_slices = pairs.per_order()
    plan = np.full(pairs.n_orders, NO_PAIR)
    is_assigned = np.zeros(pairs.n_couriers, bool)
    for order in order_sequence.tolist():
        pair_slice = pair_slices[order]
        available = pair_slice.start + np.flatnonzero(
            ~is_assigned[pairs.couriers[pair_slice]]
        )
        if len(available):
            plan[order] = available[pairs.costs[available].argmin()]
            is_assigned[pairs.couriers[plan[order]]] = True
    return plan


def _read_pairs(
    rows: pa.Table, order_column: str
) -> tuple[CandidatePairs, pa.Table, np.ndarray]:
    """Return a batch's feasible pairs (deduplicated by lowest cost), order keys and courier ids."""
    order_ids, orders = np.unique(rows[order_column].to_numpy(), return_inverse=True)
    courier_ids, couriers = np.unique(rows["j"].to_numpy(), return_inverse=True)
    costs = rows["cost"].to_numpy()
    is_feasible = np.isfinite(costs)
    pair_keys, inverse = np.unique(
        (orders * len(courier_ids) + couriers)[is_feasible], return_inverse=True
    )
    min_costs = np.full(len(pair_keys), np.inf)
    np.minimum.at(min_costs, inverse, costs[is_feasible])
    pairs = CandidatePairs(
        *np.divmod(pair_keys, len(courier_ids)),
        min_costs,
        len(order_ids),
        len(courier_ids),
    )
    order_keys = {
        "batch_id": pa.repeat(rows["batch_id"][0], len(order_ids)),
        order_column: order_ids,
    }
    return pairs, pa.table(order_keys), courier_ids


def _append_plan_columns(
    orders: pa.Table,
    prefix: str,
    plan: np.ndarray,
    pairs: CandidatePairs,
    courier_ids: np.ndarray,
) -> pa.Table:
    """Add each order's courier and cost as ``<prefix>j`` and ``<prefix>cost``."""
    pair_indices = pa.array(plan, mask=plan == NO_PAIR)
    orders = orders.append_column(
        f"{prefix}j", pa.array(courier_ids[pairs.couriers]).take(pair_indices)
    )
    return orders.append_column(
        f"{prefix}cost", pa.array(pairs.costs).take(pair_indices)
    )


def assign_batch(rows: pa.Table, methods: tuple[str, ...]) -> pa.Table:
    """Return one row per order in a batch, with the courier assigned by each of ``methods``."""
    pairs, orders, courier_ids = _read_pairs(rows, "i")
    if "optimal" in methods:
        orders = _append_plan_columns(
            orders, "optimal_", optimal_plan(pairs), pairs, courier_ids
        )
    if "greedy" in methods:
        min_costs = np.full(pairs.n_orders, np.inf)
        np.minimum.at(min_costs, pairs.orders, pairs.costs)
        order_sequence = np.argsort(min_costs, kind="stable")
        turn_no = pa.array(np.argsort(order_sequence) + 1, mask=np.isinf(min_costs))
        orders = orders.append_column("turn_no", turn_no)
        orders = _append_plan_columns(
            orders, "greedy_", greedy_plan(pairs, order_sequence), pairs, courier_ids
        )
    return orders


def take_turns(rows: pa.Table) -> pa.Table:
    """Greedily assign couriers to a chunk of orders, following their precomputed ``turn_no``."""
    pairs, orders, courier_ids = _read_pairs(rows, "turn_no")
    plan = greedy_plan(pairs, np.arange(pairs.n_orders))
    return _append_plan_columns(orders, "greedy_", plan, pairs, courier_ids)


def _read_prices(serialised: pa.Array) -> list[int]:
    return [
        int(penalties) * _UNSERVED_PENALTY + int(rem)
        for penalties, rem in map(str.split, serialised.to_pylist())
    ]


def price_shortlist(rows: pa.Table) -> pa.Table:
    """Recompute ``order_price`` and ``courier_price`` for a shortlist of distinct feasible pairs.

    Prices are serialised as strings for matched pairs and are null otherwise.
    """
    rows = rows.sort_by([("i", "ascending"), ("j", "ascending")])
    pairs, *_ = _read_pairs(rows, "i")
    is_matched, *prices = _solve(
        pairs, _read_prices(rows.drop_null().sort_by("j")["courier_price"])
    )
    rows = rows.select(["batch_id", "i", "j", "cost"])
    for name, indices, side_prices in zip(
        ["order_price", "courier_price"], pairs, prices
    ):
        serialised = pa.array(
            [f"{penalties} {rem}" for penalties, rem in map(_split_price, side_prices)],
            pa.string(),
        )
        rows = rows.append_column(
            name, serialised.take(pa.array(indices, mask=~is_matched))
        )
    return rows


def margins(
    costs: pa.Array, order_prices: pa.Array, courier_prices: pa.Array
) -> pa.Array:
    """Apply :func:`_compute_reduced_costs` to any pairs, using :func:`price_shortlist` prices."""
    encoded = [
        column.fill_null("0 0").dictionary_encode()
        for column in (order_prices, courier_prices)
    ]
    prices = [_read_prices(column.dictionary) for column in encoded]
    endpoints = (column.indices.to_numpy() for column in encoded)
    return pa.array(
        _compute_reduced_costs(
            CandidatePairs(*endpoints, costs.to_numpy(), *map(len, prices)), *prices
        )
    )
