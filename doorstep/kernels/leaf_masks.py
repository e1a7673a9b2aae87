"""Tree ensemble scoring with bitmasks, based on QuickScorer (Lucchese et al., 2015).

Each leaf is bounded by one interval per feature. A feature's thresholds divide it into bins, and
each bin has a bitmask of the leaves that cover it. ANDing one mask per feature gives exactly the
leaves that an order reaches, without traversing any tree.
"""

import numpy as np
import pyarrow as pa

WORD_BITS = 64

_LEAVES_PER_BLOCK = 64 * WORD_BITS
_ROWS_PER_STEP = 1024


def _compute_leaf_bounds(tree: dict, n_features: int) -> tuple[np.ndarray, ...]:
    """Return the lower bounds, upper bounds, null-routing flags and values of a tree's leaves.

    Leaves are padded to a word boundary with empty intervals, so a row sets at most one bit per word.
    """
    padded_size = -(-len(tree["leaf_value"]) // WORD_BITS) * WORD_BITS
    low = np.full((padded_size, n_features), np.inf)
    high = np.full((padded_size, n_features), -np.inf)
    takes_null = np.zeros((padded_size, n_features), bool)
    values = np.zeros(padded_size)
    values[: len(tree["leaf_value"])] = tree["leaf_value"]

    stack = [
        (0 if tree["split_feature"] else -1, [(-np.inf, np.inf, True)] * n_features)
    ]
    while stack:
        node, bounds = stack.pop()
        if node < 0:
            low[~node], high[~node], takes_null[~node] = zip(*bounds)
            continue
        feature = tree["split_feature"][node]
        threshold = tree["threshold"][node]
        lower, upper, allows_null = bounds[feature]
        left, right = list(bounds), list(bounds)
        left[feature] = (
            lower,
            min(upper, threshold),
            allows_null and tree["missing_left"][node],
        )
        right[feature] = (
            max(lower, threshold),
            upper,
            allows_null and not tree["missing_left"][node],
        )
        stack += [(tree["left_child"][node], left), (tree["right_child"][node], right)]
    return low, high, takes_null, values


def _build_feature_masks(
    low: np.ndarray, high: np.ndarray, takes_null: np.ndarray
) -> tuple:
    """Return a feature's upper bin edges and per-bin leaf masks, plus a final mask for nulls."""
    edges = np.unique(np.concatenate([low, high, [np.inf]]))
    covers_bin = np.vstack(
        [(low < edges[:, None]) & (edges[:, None] <= high), takes_null]
    )
    return edges, np.packbits(covers_bin, axis=1, bitorder="little").view("<u8")


def compile_trees(trees: list[dict], n_features: int) -> list[tuple]:
    """Compile trees into blocks of masks and leaf values, each sized to fit in a CPU cache."""
    if not trees:
        return []
    leaf_bounds = [_compute_leaf_bounds(tree, n_features) for tree in trees]
    low, high, takes_null, values = (
        np.concatenate(arrays) for arrays in zip(*leaf_bounds)
    )
    blocks = []
    for start in range(0, len(values), _LEAVES_PER_BLOCK):
        leaves = slice(start, start + _LEAVES_PER_BLOCK)
        masks = list(
            map(
                _build_feature_masks,
                low[leaves].T,
                high[leaves].T,
                takes_null[leaves].T,
            )
        )
        # A word with no bits set indexes the zero padding.
        blocks.append(
            (masks, np.pad(values[leaves].reshape(-1, WORD_BITS), ((0, 0), (0, 1))))
        )
    return blocks


def as_feature(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a float array, mapping null to NaN."""
    return np.asarray(values.to_numpy(zero_copy_only=False), float)


def predict(blocks: list[tuple], features: list[np.ndarray]) -> np.ndarray:
    """Sum each row's leaf values across all trees. NaN represents a null feature."""
    predictions = np.zeros(len(features[0]))
    for masks, values in blocks:
        # NaN sorts after every number, so it selects the null mask, which is stored last.
        feature_bins = [
            np.searchsorted(edges, x) for (edges, _), x in zip(masks, features)
        ]
        word_offsets = np.arange(len(values)) * (WORD_BITS + 1)
        for start in range(0, len(predictions), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            leaf_mask = ~np.uint64(0)
            for (_, mask), bins in zip(masks, feature_bins):
                leaf_mask &= mask.take(bins[rows], axis=0)
            leaf = np.bitwise_count(leaf_mask - np.uint64(1))
            predictions[rows] += values.take(word_offsets + leaf).sum(axis=1)
    return predictions
