"""Waiting times in a first-come-first-served queue (Kiefer and Wolfowitz, 1955)."""

from collections.abc import Iterator, Mapping, Sequence
from heapq import heapreplace

import numpy as np
import pyarrow as pa

# Sentinel for the ``level`` column: simulate the shift at every staffing level.
ALL_LEVELS = 0

_ALWAYS = np.iinfo(np.int64).min
_NEVER = np.iinfo(np.int64).max

# One vectorised step costs as much as processing this many orders with heaps, and more when the
# courier count exceeds _MAX_STEP_WIDTH.
_ORDERS_PER_STEP = 8
_MAX_STEP_WIDTH = 64


def _simulate_shifts_vectorised(
    arrivals: np.ndarray,
    service_times: np.ndarray,
    shifts: np.ndarray,
    courier_counts: np.ndarray,
) -> np.ndarray:
    """Return each order's service start time at each staffing level.

    ``shifts`` holds each shift's row offset and size. All shifts and levels advance in lockstep,
    one order per step.
    """
    offsets, sizes = shifts[np.argsort(-shifts[:, 1])].T
    max_size = sizes.max(initial=0)
    # A shift never needs more couriers than it has orders.
    capped_counts = np.minimum(courier_counts, max_size)[:, None]
    initial_free_at = np.where(
        np.arange(capped_counts.max() + 1) < capped_counts, _ALWAYS, _NEVER
    )
    free_at = np.tile(initial_free_at, (len(sizes), 1, 1))
    start_times = np.zeros((len(arrivals), len(courier_counts)), np.int64)
    for step, n_active in enumerate(
        np.searchsorted(-sizes, -np.arange(max_size)).tolist()
    ):
        rows = offsets[:n_active] + step
        active_free_at = free_at[:n_active]
        start_times[rows] = start = np.maximum(
            active_free_at[..., 0], arrivals[rows, None]
        )
        finish = (start + service_times[rows, None])[..., None]
        # Drop the earliest availability time and insert the new finish time in sorted order.
        active_free_at[..., :-1] = np.minimum(
            np.maximum(active_free_at[..., :-1], finish), active_free_at[..., 1:]
        )
    return start_times


def _simulate_single_shift(
    arrivals: list[int], service_times: list[int], free_at: list[int]
) -> list[int]:
    """Return service start times for one long shift at one staffing level.

    Updates the ``free_at`` heap in place.
    """
    start_times = []
    for arrival, service_time in zip(arrivals, service_times):
        start_times.append(start := free_at[0] if free_at[0] > arrival else arrival)
        heapreplace(free_at, start + service_time)
    return start_times


def add_waits(
    batches: Iterator[pa.RecordBatch], shift: Sequence[str], couriers: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Append a wait time column per entry in ``couriers``, null where ``level`` excludes it.

    Input must be sorted by the integer ``shift`` columns, ``level`` and service order. Batches are
    streamed: only the last shift's courier state is carried over to the next record batch.
    """
    courier_counts = np.array(list(couriers.values()))
    current_key = heaps = None
    for batch in (batch for batch in batches if batch.num_rows):
        keys = np.column_stack([batch[key].to_numpy() for key in (*shift, "level")])
        level_masks = (keys[:, -1:] == ALL_LEVELS) | (keys[:, -1:] == courier_counts)
        offsets = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(offsets, append=len(keys))
        is_wide = np.minimum(sizes, courier_counts.max()) > _MAX_STEP_WIDTH
        use_heap = is_wide | (sizes * _ORDERS_PER_STEP > len(keys))
        use_heap[[0, -1]] = True

        shifts = np.column_stack([offsets, sizes])
        arrivals = batch["arrival"].to_numpy()
        service_times = batch["service"].to_numpy()
        start_times = _simulate_shifts_vectorised(
            arrivals, service_times, shifts[~use_heap], courier_counts
        )
        for offset, size in shifts[use_heap].tolist():
            if not np.array_equal(keys[offset], current_key):
                current_key = keys[offset]
                heaps = [[_ALWAYS] * count for count in courier_counts]
            rows = slice(offset, offset + size)
            orders = arrivals[rows].tolist(), service_times[rows].tolist()
            for level in np.flatnonzero(level_masks[offset]):
                start_times[rows, level] = _simulate_single_shift(*orders, heaps[level])
        for name, start, level_mask in zip(couriers, start_times.T, level_masks.T):
            batch = batch.append_column(
                name, pa.array(start - arrivals, mask=~level_mask)
            )
        yield batch
