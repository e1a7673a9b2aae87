"""Compute the cost, in minutes, of assigning an order to a courier."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.grid import length, travel_minutes
from doorstep.operators.batches import BATCH_ROWS, BATCH_SIZE
from doorstep.operators.model_inputs import COURIER_FEATURES, FEATURES
from doorstep.operators.scoring import TreeModel
from doorstep.operators.skew import repartition_by_keys

COST_COLUMNS = ("eta_minutes", "travel_minutes", "cost")
BATCH_MEMBER_COLUMNS = ("order_id", "poi_lng", "poi_lat", *FEATURES)


def with_pair_costs(pairs: DataFrame, model: TreeModel) -> DataFrame:
    """Add the :data:`COST_COLUMNS`: predicted delivery time, courier travel time and their sum.

    Each row holds an order's features and delivery point, plus a ``courier`` struct with a position
    (``lng``, ``lat``) and the courier-specific features.
    """
    eta = model.predict(**{name: F.col(f"courier.{name}") for name in COURIER_FEATURES})
    distance = length(F.expr("poi_lng - courier.lng"), F.expr("poi_lat - courier.lat"))
    scored = pairs.withColumns(
        {"eta_minutes": eta, "travel_minutes": travel_minutes(distance)}
    )
    return scored.withColumn("cost", F.expr("eta_minutes + travel_minutes"))


def compute_batch_costs(
    members: DataFrame, keys: Sequence[str], model: TreeModel
) -> DataFrame:
    """Return one row of costs per batch. ``members`` must have the :data:`BATCH_MEMBER_COLUMNS`.

    ``order_ids`` lists the batch's orders, followed by those used as courier proxies. Each of the
    :data:`COST_COLUMNS` is an array over the 36 pairs, sorted by order and then by courier, so
    individual pairs are never shuffled.
    """
    member = F.struct(F.col("side") == "courier", "pos", *BATCH_MEMBER_COLUMNS)
    batches = (
        repartition_by_keys(members, *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(member)).alias("at"))
    )
    order_indices, courier_indices = zip(
        *product(range(BATCH_SIZE), range(BATCH_SIZE, BATCH_ROWS))
    )
    source_indices = {
        name: courier_indices if name in COURIER_FEATURES else order_indices
        for name in FEATURES
    }
    scored = batches.select(
        *keys,
        F.col("at.order_id").alias("order_ids"),
        "at.poi_lng",
        "at.poi_lat",
        model.predict_mixes(F.col("at"), source_indices).alias("eta_minutes"),
    )

    def compute_travel_time(order_idx: Column, courier_idx: Column) -> Column:
        lng, lat = F.col("poi_lng"), F.col("poi_lat")
        return travel_minutes(
            length(lng[order_idx] - lng[courier_idx], lat[order_idx] - lat[courier_idx])
        )

    index_arrays = (
        F.expr(f"array{indices}") for indices in (order_indices, courier_indices)
    )
    return scored.withColumn(
        "travel_minutes", F.zip_with(*index_arrays, compute_travel_time)
    ).selectExpr(
        *keys,
        "order_ids",
        "eta_minutes",
        "travel_minutes",
        "zip_with(eta_minutes, travel_minutes, (eta, travel) -> eta + travel) AS cost",
    )


def explode_batch_pairs(batch_costs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode :func:`compute_batch_costs` output into one row per order ``i`` and courier ``j``."""
    explode_sql = f"posexplode(arrays_zip({', '.join(COST_COLUMNS)})) AS (place, pair)"
    return batch_costs.selectExpr(*keys, "order_ids", explode_sql).selectExpr(
        *keys,
        f"int(place div {BATCH_SIZE}) AS i",
        f"place % {BATCH_SIZE} AS j",
        "order_ids[i] AS order_id",
        f"order_ids[{BATCH_SIZE} + j] AS courier_order_id",
        *(f"pair.{name}" for name in COST_COLUMNS),
    )
