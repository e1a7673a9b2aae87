"""Predict delivery times with saved tree models."""

import math
from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import QUANTILES
from doorstep.kernels import leaf_masks
from doorstep.operators.model_inputs import FEATURES

# Trees are collected and broadcast in chunks of about this many leaves, twice the total for three
# 600-tree models. Even a small tree occupies a full word of the leaf bitmask.
CHUNK_LEAVES = 250_000


class TreeModel:
    """A tree ensemble whose column expressions sum over broadcast ``chunks`` of compiled trees."""

    def __init__(self, chunks: list[Broadcast]):
        self.is_empty = not chunks

        def predict_batch(features: list[np.ndarray]) -> np.ndarray:
            return leaf_masks.predict(
                [block for chunk in chunks for block in chunk.value], features
            )

        self._minutes = predict_batch

    def predict(self, **overrides: Column) -> Column:
        """Predict minutes from the row's feature columns, replacing any named in ``overrides``."""
        predict_batch = self._minutes

        @F.arrow_udf("double")
        def predict_minutes(*features: pa.Array) -> pa.Array:
            return pa.array(predict_batch(list(map(leaf_masks.as_feature, features))))

        return predict_minutes(*(overrides.get(name, name) for name in FEATURES))

    def predict_mixes(
        self, members: Column, source_indices: Mapping[str, Sequence[int]]
    ) -> Column:
        """Return an array of predictions from ``members``, an array of feature structs.

        Prediction ``k`` reads each feature from the member at ``source_indices[feature][k]``.
        """
        predict_batch = self._minutes
        index_matrix = np.array([source_indices[name] for name in FEATURES])

        @F.arrow_udf("array<double>")
        def predict_mixes(*features: pa.Array) -> pa.Array:
            inputs = [
                leaf_masks.as_feature(list_array.values)[
                    list_array.offsets.to_numpy()[:-1, None] + indices
                ]
                for list_array, indices in zip(features, index_matrix)
            ]
            offsets = (
                np.arange(len(features[0]) + 1, dtype=np.int32) * index_matrix.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets, predict_batch([values.ravel() for values in inputs])
            )

        return predict_mixes(*(members[name] for name in FEATURES))


def load_models(
    trees: DataFrame, names: Collection[str] = QUANTILES
) -> dict[str, TreeModel]:
    """Load the named models from a table with one row per tree. A model with no trees predicts 0."""
    selected = trees.filter(F.col("model_name").isin(*names)).drop("split_gain")
    padded_leaf_count = F.greatest(F.size("leaf_value"), F.lit(leaf_masks.WORD_BITS))
    n_chunks = math.ceil(
        (selected.agg(F.sum(padded_leaf_count)).first()[0] or 0) / CHUNK_LEAVES
    )
    chunks = {name: [] for name in names}
    for chunk_index in range(n_chunks):
        collected = selected.filter(
            F.pmod(F.xxhash64("tree_id"), F.lit(n_chunks)) == chunk_index
        ).collect()
        rows = sorted(
            (row.asDict() for row in collected), key=lambda tree: tree["tree_id"]
        )
        for name in {tree["model_name"] for tree in rows}:
            model_trees = [tree for tree in rows if tree["model_name"] == name]
            compiled = leaf_masks.compile_trees(model_trees, len(FEATURES))
            chunks[name].append(trees.sparkSession.sparkContext.broadcast(compiled))
    return {name: TreeModel(model_chunks) for name, model_chunks in chunks.items()}


def load_median_model(trees: DataFrame) -> TreeModel:
    """Load the P50 model, which dispatch uses to compute assignment costs."""
    return load_models(trees, ["p50"])["p50"]


def with_predictions(df: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Add one column of predicted minutes per model, named after the model."""
    return df.withColumns({name: model.predict() for name, model in models.items()})
