"""Per-task partial aggregation of orders by decision tree leaf."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from doorstep.kernels.leaf_masks import as_feature

SCHEMA = "tree long, leaf long, label long, orders long, seconds long"


def _build_node_arrays(tree: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of each node's feature, threshold and two children.

    Leaves are stored after the split nodes and point to themselves.
    """
    n_splits = len(tree["split_feature"])
    children = np.array([tree["left_child"], tree["right_child"]], int).T.ravel()
    leaves = np.arange(n_splits, 2 * n_splits + 1)
    return (
        np.pad(np.array(tree["split_feature"], int), (0, len(leaves))),
        np.pad(np.array(tree["threshold"], float), (0, len(leaves))),
        np.concatenate(
            [np.where(children < 0, n_splits + ~children, children), leaves.repeat(2)]
        ),
    )


def _find_leaf_indices(nodes: tuple, depth: int, features: np.ndarray) -> np.ndarray:
    """Return each order's leaf index. ``features`` has one row per feature; NaN branches left."""
    feature, threshold, children = nodes
    order_indices = np.arange(features.shape[1])
    offsets = feature * len(order_indices)
    node = np.zeros_like(order_indices)
    for _ in range(depth):
        goes_right = features.take(offsets.take(node) + order_indices) > threshold.take(
            node
        )
        node = children.take(2 * node + goes_right)
    return node - len(feature) // 2


def add_up(
    trees: list[dict], depth: int, labels: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count orders and sum their seconds by tree, leaf and label.

    Input columns must be the label, the seconds and then the features.
    """
    nodes = list(map(_build_node_arrays, trees))
    histograms = [
        np.zeros((2, (len(t["threshold"]) + 1) * len(labels)), np.int64) for t in trees
    ]
    for batch in batches:
        label, seconds = (column.to_numpy() for column in batch.columns[:2])
        features = np.stack(list(map(as_feature, batch.columns[2:])))
        for tree_nodes, histogram in zip(nodes, histograms):
            bins = (
                _find_leaf_indices(tree_nodes, depth, features) * len(labels)
                + label
                - labels.start
            )
            np.add.at(histogram[0], bins, 1)
            np.add.at(histogram[1], bins, seconds)
    for tree, histogram in zip(trees, histograms):
        bins = np.flatnonzero(histogram[0])
        leaf, label_offset = np.divmod(bins, len(labels))
        columns = [
            np.full_like(bins, tree["tree"]),
            leaf,
            label_offset + labels.start,
            *histogram[:, bins],
        ]
        yield pa.record_batch(
            columns, names=["tree", "leaf", "label", "orders", "seconds"]
        )
