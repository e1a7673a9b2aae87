"""Train a quantile regression forest for the P10, P50 and P90 of delivery time.

MLlib has no quantile loss, so its random forest is used to group similar orders, and each leaf is
then assigned the quantiles of its training orders. A prediction averages these quantiles across
trees, a simplification of Meinshausen (2016). A single fit produces all three quantiles, with no
quantile crossing.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.draws import SEED
from doorstep.functions.stats import QUANTILES, duration_quantiles, safe_divide
from doorstep.functions.times import minutes_to_seconds
from doorstep.kernels import leaf_histograms
from doorstep.operators.model_inputs import FEATURES
from doorstep.operators.reports import union_all
from doorstep.operators.scoring import load_models
from doorstep.sources.schemas import get_schema_ddl
from doorstep.sources.scratch import make_scratch_folder

# Fill value for null features. It is below every real value, so nulls always go to the left child.
_MISSING_SENTINEL = -1_000_000

# The label is log minutes, quantised in steps of 1.6%. Integer sums are exact, so task completion
# order cannot change which split is chosen.
_STEPS_PER_LOG = 64

# Examples fill up to _SMALL_TASKS partitions of MIN_ROWS_PER_TASK rows, which then grow to at most
# _MAX_ROWS_PER_TASK. This ignores session config, so the model is reproducible on any cluster.
MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_SMALL_TASKS = 256

# Limit on total examples across concurrent fits, as MLlib caches about 200 bytes per example.
MAX_CACHED_EXAMPLES = 40_000_000

# Approximate number of leaves aggregated per pass. Each leaf takes about 6 KB in every task.
LEAVES_PER_PASS = 16_384


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters: tree count, depth, leaf size and subsampling rates."""

    trees: int = 12
    depth: int = 8
    min_leaf_rows: int = 50
    row_share: float = 0.8
    feature_share: float = 0.5


def max_concurrent_fits(num_examples: int) -> int:
    """Return how many fits of up to ``num_examples`` examples each can run concurrently."""
    return max(MAX_CACHED_EXAMPLES // max(num_examples, 1), 1)


def _label() -> Column:
    return F.rint(F.log("delivery_minutes") * _STEPS_PER_LOG)


def _build_examples(train: DataFrame, row_count: int) -> DataFrame:
    """Build features and labels, partitioned and sorted by order id as MLlib samples by position."""
    num_partitions = math.ceil(
        max(
            min(row_count / MIN_ROWS_PER_TASK, _SMALL_TASKS),
            row_count / _MAX_ROWS_PER_TASK,
        )
    )
    labelled = (
        train.select("order_id", "delivery_minutes", *FEATURES)
        .repartition(num_partitions, "order_id")
        .sortWithinPartitions("order_id")
        .fillna(_MISSING_SENTINEL, list(FEATURES))
        .withColumn("label", _label())
    )
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    return assembled.select("features", "label")


def _aggregate_leaf_totals(
    train: DataFrame, trees: list[dict], depth: int, labels: range
) -> DataFrame:
    """Pre-aggregate order counts and seconds into at most one row per task, tree, leaf and label."""
    seconds = minutes_to_seconds(F.col("delivery_minutes")).alias("seconds")
    labelled = train.select(_label().cast("bigint").alias("label"), seconds, *FEATURES)
    max_leaves = max(len(tree["threshold"]) + 1 for tree in trees)
    tree_batches = batched(trees, max(LEAVES_PER_PASS // max_leaves, 1))
    aggregators = (
        partial(leaf_histograms.add_up, list(batch), depth, labels)
        for batch in tree_batches
    )
    return union_all(
        labelled.mapInArrow(aggregator, leaf_histograms.SCHEMA)
        for aggregator in aggregators
    )


def _compute_leaf_quantiles(leaf_totals: DataFrame) -> DataFrame:
    """Compute leaf duration quantiles per depth and tree, with leaves ordered left to right."""
    histograms = leaf_totals.groupBy("depth", "tree", "leaf", "label").agg(
        F.sum("orders").alias("orders"),
        safe_divide(F.sum("seconds"), F.sum("orders") * 60).alias("delivery_minutes"),
    )
    return (
        histograms.groupBy("depth", "tree", "leaf")
        .agg(duration_quantiles(F.col("orders")).alias("quantiles"))
        .groupBy("depth", "tree")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(leaf, quantiles))).quantiles AS quantiles"
            )
        )
    )


def _extract_tree_splits(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> DataFrame:
    """Extract each tree's splits in the format of the model table.

    MLlib only exposes a forest's nodes in the saved model. Node ids are assigned depth first, so
    the root is 0 and the leaves are ordered left to right.
    """
    path = f"{make_scratch_folder(spark)}/forest"
    forest.save(path)
    node_sql = """struct(id, leftChild AS left, rightChild AS right, gain * rawCount AS gain,
                     split.featureIndex AS feature,
                     get(split.leftCategoriesOrThreshold, 0) AS threshold)"""
    trees = (
        spark.read.parquet(f"{path}/data")
        .selectExpr("treeID AS tree", "nodeData.*")
        .groupBy("tree")
        .agg(
            F.expr(
                f"sort_array(collect_list({node_sql}) FILTER (WHERE leftChild >= 0)) AS splits"
            ),
            F.expr(
                "sort_array(collect_list(id) FILTER (WHERE leftChild < 0)) AS leaves"
            ),
        )
    )
    reindex_sql = """child -> int(if(array_contains(leaves, child),
                                    -array_position(leaves, child),
                                    array_position(splits.id, child) - 1))"""
    return trees.selectExpr(
        "tree",
        "splits.feature AS split_feature",
        "splits.threshold AS threshold",
        "array_repeat(true, size(splits)) AS missing_left",
        f"transform(splits.left, {reindex_sql}) AS left_child",
        f"transform(splits.right, {reindex_sql}) AS right_child",
        f"transform(splits.gain, gain -> gain / {_STEPS_PER_LOG**2}) AS split_gain",
    )


def _truncate_tree(tree: dict, depth: int) -> dict:
    """Truncate a tree to ``depth`` levels, mapping old leaf indices to new ones in ``leaf_of``."""
    children: dict[int, list[int]] = {}
    leaf_mapping: list[int] = []

    def get_children(node: int) -> tuple[int, int]:
        return tree["left_child"][node], tree["right_child"][node]

    def count_leaves(node: int) -> int:
        return 1 if node < 0 else sum(map(count_leaves, get_children(node)))

    def prune(node: int, level: int) -> int:
        if node < 0 or level == depth:
            leaf_mapping.extend(
                [leaf_mapping[-1] + 1 if leaf_mapping else 0] * count_leaves(node)
            )
            return ~leaf_mapping[-1]
        new_index, children[node] = len(children), []
        children[node] = [prune(child, level + 1) for child in get_children(node)]
        return new_index

    prune(0 if tree["split_feature"] else -1, 0)
    split_fields = ("split_feature", "threshold", "missing_left", "split_gain")
    return tree | {
        **{name: [tree[name][node] for node in children] for name in split_fields},
        "left_child": [left for left, _ in children.values()],
        "right_child": [right for _, right in children.values()],
        "depth": depth,
        "leaf_of": leaf_mapping,
    }


def train_models(
    train: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train the P10, P50 and P90 models. Return one row per tree, or no rows for empty input.

    ``train`` is read several times, so it should be materialised.
    """
    return train_to_depths(train, settings, [settings.depth]).drop("depth")


def train_to_depths(
    train: DataFrame, settings: ForestSettings, depths: Collection[int]
) -> DataFrame:
    """Return the :func:`train_models` output for each of ``depths``, with a ``depth`` column.

    Trees grow level by level, so only the deepest forest is fitted and then truncated per depth.
    """
    spark, max_depth = train.sparkSession, max(depths)
    row_count, min_label, max_label = train.agg(
        F.count("*"), F.min(_label()), F.max(_label())
    ).first()
    if row_count == 0:
        return spark.createDataFrame([], get_schema_ddl("eta_trees")).withColumn(
            "depth", F.lit(max_depth)
        )
    forest = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=SEED,
    ).fit(_build_examples(train, row_count))

    tree_splits = _extract_tree_splits(spark, forest)
    full_trees = [row.asDict() for row in tree_splits.collect()]
    leaf_totals = _aggregate_leaf_totals(
        train, full_trees, max_depth, range(int(min_label), int(max_label) + 1)
    )
    truncated_trees = spark.createDataFrame(
        pa.Table.from_pylist(
            [
                _truncate_tree(tree, depth)
                for tree in full_trees
                for depth in set(depths)
            ]
        ),
        f"{tree_splits.schema.toNullable().toDDL()}, depth int, leaf_of array<int>",
    )
    remapped_totals = leaf_totals.join(F.broadcast(truncated_trees), "tree").withColumn(
        "leaf", F.expr("leaf_of[leaf]")
    )
    model_trees = truncated_trees.join(
        _compute_leaf_quantiles(remapped_totals), ["depth", "tree"]
    ).select("*", F.posexplode(F.lit(list(QUANTILES))).alias("model_no", "model_name"))
    return model_trees.selectExpr(
        f"bigint(tree * {len(QUANTILES)} + model_no) AS tree_id",
        "model_name",
        *tree_splits.drop("tree").columns,
        f"transform(quantiles, leaf -> leaf[model_no] / {settings.trees}) AS leaf_value",
        "depth",
    )


def take_first_trees(trees: DataFrame, num_trees: int, total_trees: int) -> DataFrame:
    """Return the first ``num_trees`` of ``total_trees`` trees, with leaf values rescaled."""
    return trees.filter(F.col("tree_id") < num_trees * len(QUANTILES)).withColumn(
        "leaf_value",
        F.transform("leaf_value", lambda value: value * total_trees / num_trees),
    )


def predict_with_trained(frame: DataFrame, trees: DataFrame) -> DataFrame:
    """Add ``p10``, ``p50`` and ``p90`` predictions, or nulls if the training set was empty."""
    null_prediction = F.lit(None).cast("double")
    return frame.withColumns(
        {
            name: null_prediction if model.is_empty else model.predict()
            for name, model in load_models(trees).items()
        }
    )
