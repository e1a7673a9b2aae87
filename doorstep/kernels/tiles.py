"""Spatial neighbourhood operations on one tile of the zone grid and its surrounding halo.

``y`` and ``x`` are zone offsets from the halo's corner. ``is_own`` marks zones inside the tile.
"""

from itertools import product

import numpy as np
import pyarrow as pa


def label_pieces(tile: pa.Table) -> pa.Table:
    """Label each zone with the lowest ``cell`` of its 8-connected component in the tile and halo."""
    tile = tile.sort_by("cell")
    coords = list(zip(tile["y"].to_pylist(), tile["x"].to_pylist()))
    unvisited, component_ids = set(coords), {}
    for start, cell in zip(coords, tile["cell"].to_pylist()):
        stack = [start] if start in unvisited else []
        unvisited.discard(start)
        while stack:
            y, x = stack.pop()
            component_ids[y, x] = cell
            neighbours = unvisited.intersection(
                product((y - 1, y, y + 1), (x - 1, x, x + 1))
            )
            unvisited -= neighbours
            stack += neighbours
    return tile.append_column(
        "piece", pa.array(map(component_ids.get, coords), pa.int64())
    )


def accept_centres(tile: pa.Table, grid_size: int, radius: int) -> pa.Table:
    """Apply non-maximum suppression by rank and return the remaining candidates inside the tile.

    A candidate stays undecided if it could still be suppressed by another undecided candidate or
    by one beyond the halo.
    """
    sort_keys = [("area_orders", "descending"), ("centre_orders", "descending")]
    tile = tile.sort_by([*sort_keys, ("y", "ascending"), ("x", "ascending")])
    suppressed = np.zeros((grid_size, grid_size), bool)
    undecided = np.ones((grid_size, grid_size), bool)
    undecided[radius:-radius, radius:-radius] = False

    accepted = tile["is_accepted"].to_pylist()
    keep_mask = tile["is_own"].to_pylist()
    for i, (y, x) in enumerate(zip(tile["y"].to_pylist(), tile["x"].to_pylist())):
        if suppressed[y, x]:
            keep_mask[i] = False
            continue
        accepted[i] = accepted[i] or not undecided[y, x]
        target_mask = suppressed if accepted[i] else undecided
        target_mask[
            max(y - radius, 0) : y + radius + 1, max(x - radius, 0) : x + radius + 1
        ] = True
    updated_tile = tile.drop_columns("is_accepted").append_column(
        "is_accepted", pa.array(accepted)
    )
    return updated_tile.filter(keep_mask)
