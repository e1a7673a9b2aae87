"""Per-city delivery-time models for large cities, with pooled models for all other orders."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from doorstep.concurrency import run_concurrently
from doorstep.functions.stats import QUANTILES
from doorstep.kernels import leaf_masks
from doorstep.operators.model_inputs import FEATURES
from doorstep.operators.reports import union_all
from doorstep.operators.skew import join_lookup, repartition_by_keys
from doorstep.operators.training import (
    ForestSettings,
    max_concurrent_fits,
    train_models,
)
from doorstep.sources.scratch import materialise

MIN_CITY_ROWS = 1_000

# Approximate number of orders per scoring slice. A model's trees are replicated to each slice.
SCORED_TOGETHER = 200_000


def train_city_models(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    min_rows: int = MIN_CITY_ROWS,
) -> DataFrame:
    """Train all models and return their trees with ``city`` (null if pooled) and ``train_rows``.

    Each fit is a separate distributed job, so a city can be of any size. Orders are stored with
    one partition per large city, and each city fit reads only its own. The city fits combined can
    be as large as the pooled fit, so they run after it if there is no capacity for both.
    """
    cities = (
        train.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.count("*").alias("key_rows"))
    )
    eligible = cities.filter(F.col("key_rows") >= min_rows)
    eligible = materialise(
        eligible.withColumn("scope", F.monotonically_increasing_id())
    )
    city_orders = materialise(
        join_lookup(train, eligible, ["city"], how="inner"), "scope"
    )

    def fit(city: str | None, train_rows: int, scope: int | None) -> DataFrame:
        orders = train if city is None else city_orders.filter(F.col("scope") == scope)
        return train_models(orders, settings).withColumns(
            {
                "city": F.lit(city).cast("string"),
                "train_rows": F.lit(train_rows).cast("bigint"),
            }
        )

    total_rows = train.count()
    pooled = partial(fit, None, total_rows, None)
    # Schedule the largest cities first to avoid stragglers.
    per_city = [
        partial(fit, *row)
        for row in sorted(eligible.collect(), key=lambda r: -r.key_rows)
    ]
    phases = (
        [[pooled, *per_city]]
        if max_concurrent_fits(total_rows) > 1
        else [[pooled], per_city]
    )
    return union_all(
        trees
        for fits in phases
        for trees in run_concurrently(train.sparkSession, *fits)
    )


def predict_by_city(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Add ``model_scope``, ``train_rows`` and predictions from each order's city or pooled models.

    Orders and trees are cogrouped in one shuffle, regardless of the number of cities. ``df`` is
    read more than once, so it should be materialised.
    """
    models = trees.selectExpr("city", "city AS model_city", "train_rows").distinct()
    cities = (
        df.groupBy("city")
        .agg(F.count("*").alias("key_rows"))
        .join(models, "city", "left")
    )
    cities = materialise(cities)
    slice_counts = cities.groupBy(F.struct("model_city").alias("model")).agg(
        F.sum("key_rows").alias("key_rows"),
        F.ceil(F.sum("key_rows") / SCORED_TOGETHER).alias("slices"),
    )
    pooled_rows = models.filter("city IS NULL").select("train_rows").scalar()
    keyed_orders = join_lookup(df, cities, ["city"]).withColumn(
        "model", F.struct("model_city")
    )
    orders = join_lookup(keyed_orders, slice_counts, ["model"]).select(
        *df.columns,
        "model_city",
        F.expr("if(model_city IS NULL, 'pooled', 'city') AS model_scope"),
        F.coalesce("train_rows", pooled_rows, F.lit(0)).alias("train_rows"),
        F.expr("pmod(xxhash64(order_id), slices) AS slice"),
    )
    replicas = (
        trees.selectExpr(
            "*", "city AS model_city", "struct(city AS model_city) AS model"
        )
        .join(slice_counts, "model")
        .withColumn("slice", F.expr("explode(sequence(0L, slices - 1))"))
    )

    def score_slice(table: pa.Table, model_trees: pa.Table) -> pa.Table:
        features = [leaf_masks.as_feature(table[name]) for name in FEATURES]
        sorted_trees = model_trees.sort_by("tree_id").to_pylist()
        for name in QUANTILES:
            model = [tree for tree in sorted_trees if tree["model_name"] == name]
            minutes = leaf_masks.predict(
                leaf_masks.compile_trees(model, len(FEATURES)), features
            )
            predictions = (
                pa.array(minutes) if model else pa.nulls(len(table), pa.float64())
            )
            table = table.append_column(name, predictions)
        return table

    keys = ("model_city", "slice")
    left, right = (
        repartition_by_keys(side, *keys).groupBy(*keys)
        for side in (orders, materialise(replicas))
    )
    schema = StructType(
        [*orders.schema, *(StructField(name, DoubleType()) for name in QUANTILES)]
    )
    return (
        left.cogroup(right).applyInArrow(score_slice, schema.toNullable()).drop(*keys)
    )
