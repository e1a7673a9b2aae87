"""Sample dispatch batches from historical orders.

The data does not record courier availability. A batch is therefore twelve orders from one
neighbourhood: six await dispatch, and the locations and couriers of the other six simulate the
available couriers. Batches are returned as one row per batch, ``side`` and ``pos``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.draws import SEED, key_to_fraction, sampling_key
from doorstep.operators.areas import ZONE_KEYS, aggregate_over_areas
from doorstep.operators.features import filter_zoned_orders
from doorstep.operators.skew import top_n_per_key, join_lookup, number_rows_per_key
from doorstep.sources.scratch import checkpoint

# Orders per batch, input rows per batch, and the number of batches sampled for a quick estimate.
BATCH_SIZE = 6
BATCH_ROWS = 2 * BATCH_SIZE
SAMPLED_BATCHES = 300

# Dispatch radii to compare, in zones, mapped to the approximate area width in kilometres.
RADIUS_KM = {0: 0.7, 1: 2.0, 2: 3.5}

ZONE_BATCH_KEYS = ("zone", "batch_no")
AREA_BATCH_KEYS = ("radius", *ZONE_KEYS)
SAMPLED_BATCH_KEYS = ("draw_no", "zone")


def number_in_sampling_order(
    df: DataFrame,
    keys: Sequence[str],
    key_rows: Column,
    id_col: str = "order_id",
    narrow: DataFrame | None = None,
) -> DataFrame:
    """Add ``place``, the row's index per key in sampling order, using ``number_rows_per_key``."""
    digest = sampling_key(F.col(id_col))
    return number_rows_per_key(
        df, keys, [digest, id_col], key_to_fraction(digest), key_rows, narrow
    )


def _side_and_pos(index_sql: str) -> list[str]:
    return [
        f"if({index_sql} < {BATCH_SIZE}, 'order', 'courier') AS side",
        f"int({index_sql} % {BATCH_SIZE}) AS pos",
    ]


def eligible_zones(orders: DataFrame) -> DataFrame:
    """Return the zones with enough orders for a batch, and their ``n_orders``."""
    zones = (
        orders.filter("zone IS NOT NULL")
        .groupBy("zone")
        .agg(F.count("*").alias("n_orders"))
    )
    return zones.filter(f"n_orders >= {BATCH_ROWS}")


def zone_batches(orders: DataFrame, enriched: DataFrame | None = None) -> DataFrame:
    """Split each zone's orders, in sampling order, into full batches and drop the remainder.

    If given, ``enriched`` must hold the same orders with a ``zone_orders`` column. Batch rows are
    then taken from it and keep its columns, which avoids joining them back.
    """
    zones = eligible_zones(orders).selectExpr(
        "zone", "n_orders zone_orders", "n_orders key_rows"
    )
    candidates = orders.select("zone", "order_id", "delivery_user_id")
    narrow = join_lookup(candidates, zones, ["zone"], how="inner")
    eligible = (
        narrow if enriched is None else enriched.filter(f"zone_orders >= {BATCH_ROWS}")
    )
    return (
        number_in_sampling_order(
            eligible, ["zone"], F.col("zone_orders"), narrow=narrow
        )
        .filter(f"place < zone_orders - zone_orders % {BATCH_ROWS}")
        .selectExpr(
            "zone",
            f"place div {BATCH_ROWS} AS batch_no",
            *_side_and_pos(f"place % {BATCH_ROWS}"),
            *eligible.drop("zone", "zone_orders").columns,
        )
    )


def first_orders_per_zone(orders: DataFrame) -> DataFrame:
    """Return each zone's first twelve orders in sampling order.

    The result also contains the first twelve orders of any area.
    """
    # The binary digest sorts the same as the hex string and is half the size.
    digest = F.unhex(sampling_key(F.col("order_id")))
    return top_n_per_key(
        filter_zoned_orders(orders), ZONE_KEYS, [digest, "order_id"], BATCH_ROWS
    )


def area_batches(first_orders: DataFrame) -> DataFrame:
    """Build one batch per zone and radius from the output of :func:`first_orders_per_zone`.

    Only ids are replicated to the areas, once for all radii, and then sorted in sampling order.
    """
    zones = first_orders.groupBy(*ZONE_KEYS).agg(
        F.expr("collect_list(struct(order_id)).order_id AS ids")
    )
    areas = aggregate_over_areas(
        zones, max(RADIUS_KM), F.expr("collect_list(struct(ring, ids)) AS near")
    )

    def add_sampling_keys(zone: Column) -> Column:
        return F.transform(
            zone["ids"],
            lambda x: F.struct(
                sampling_key(x), x.alias("order_id"), zone["ring"].alias("ring")
            ),
        )

    radius_entries = ", ".join(
        f"{radius}, slice(filter(drawn, it -> it.ring <= {radius}), 1, {BATCH_ROWS}).order_id"
        for radius in RADIUS_KM
    )
    return (
        areas.withColumn(
            "drawn", F.sort_array(F.flatten(F.transform("near", add_sampling_keys)))
        )
        # Inline the map: a named column would get a non-empty filter that recomputes every digest.
        .selectExpr(
            *ZONE_KEYS, f"explode(map({radius_entries})) AS (radius, order_ids)"
        )
        .filter(f"size(order_ids) = {BATCH_ROWS}")
        .selectExpr(*AREA_BATCH_KEYS, "posexplode(order_ids) AS (seat, order_id)")
        .selectExpr(*AREA_BATCH_KEYS, *_side_and_pos("seat"), "order_id")
    )


def sampled_batches(orders: DataFrame, draws: int = SAMPLED_BATCHES) -> DataFrame:
    """Build ``draws`` independent batches, uniformly sampling an eligible zone, then its orders."""
    zones = checkpoint(eligible_zones(orders))
    zone_count = zones.count()
    indices = orders.sparkSession.range(1, draws + 1, numPartitions=1).selectExpr(
        "int(id) AS draw_no",
        f"pmod(xxhash64(id, {SEED}), {max(zone_count, 1)}) AS place",
    )
    sampled_zones = number_in_sampling_order(zones, [], F.lit(zone_count), "zone").join(
        indices, "place"
    )
    candidates = orders.join(
        F.broadcast(sampled_zones.select(*SAMPLED_BATCH_KEYS)), "zone"
    )
    sort_keys = [F.xxhash64("draw_no", "order_id", F.lit(SEED)), "order_id"]
    return top_n_per_key(
        candidates, ["draw_no"], sort_keys, BATCH_ROWS, place="turn"
    ).selectExpr("draw_no", *_side_and_pos("(turn - 1)"), *orders.columns)
