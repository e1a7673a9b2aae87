"""Group zones into service regions and non-overlapping dispatch areas.

Both depend on arbitrarily long chains of neighbouring zones. The grid is partitioned into square
tiles, each a task with a bounded number of zones. Only chains that cross a tile boundary need
additional passes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from doorstep.functions.grid import cell_name
from doorstep.kernels import tiles
from doorstep.operators.areas import (
    AREA_RADIUS,
    ZONE_KEYS,
    aggregate_over_areas,
    zone_counts,
)
from doorstep.operators.batches import BATCH_ROWS
from doorstep.operators.components import link_to_lowest
from doorstep.operators.features import filter_zoned_orders
from doorstep.operators.skew import join_lookup, repartition_by_keys
from doorstep.sources.scratch import checkpoint

TILE_ZONES = 256

# Two areas overlap if their centres are within this distance. The tile margin is several times
# as wide, so nearly every candidate is resolved in the first pass.
_OVERLAP_REACH = 2 * AREA_RADIUS
_OVERLAP_MARGIN = 5 * _OVERLAP_REACH

_TILE = ("tile_row", "tile_col")


def _replicate_to_tiles(zones: DataFrame, margin: int) -> DataFrame:
    """Replicate each zone to its own tile and to every tile whose margin contains it."""

    def explode_tiles_sql(index_col: str) -> str:
        first, last = (
            f"floor(({index_col} + {offset}) / {TILE_ZONES})"
            for offset in (-margin, margin)
        )
        return f"explode(sequence({first}, {last}))"

    within_tile_sql = f"BETWEEN {margin} AND {margin + TILE_ZONES - 1}"
    replicated = (
        zones.selectExpr("*", f"{explode_tiles_sql('zrow')} AS tile_row")
        .selectExpr("*", f"{explode_tiles_sql('zcol')} AS tile_col")
        .selectExpr(
            "*",
            f"zrow - tile_row * {TILE_ZONES} + {margin} AS y",
            f"zcol - tile_col * {TILE_ZONES} + {margin} AS x",
        )
        .selectExpr("*", f"y {within_tile_sql} AND x {within_tile_sql} AS is_own")
    )
    return repartition_by_keys(replicated, *_TILE)


def select_non_overlapping_areas(peak_orders: DataFrame) -> DataFrame:
    """Greedily select areas, busiest first, skipping any that overlap an already selected area."""
    candidates = aggregate_over_areas(
        zone_counts(peak_orders),
        AREA_RADIUS,
        F.expr("sum(n_orders) FILTER (WHERE ring = 0) AS centre_orders"),
        F.sum("n_orders").alias("area_orders"),
    ).withColumn("is_accepted", F.lit(False))
    padded_size = TILE_ZONES + 2 * _OVERLAP_MARGIN

    # Each pass resolves at least the highest-ranked pending candidate, so the loop terminates.
    while True:
        tiled = _replicate_to_tiles(candidates, _OVERLAP_MARGIN)
        updated = tiled.groupBy(*_TILE).applyInArrow(
            lambda tile: tiles.accept_centres(tile, padded_size, _OVERLAP_REACH),
            tiled.schema.toNullable(),
        )
        candidates = checkpoint(updated.select(*candidates.columns))
        if candidates.filter("NOT is_accepted").isEmpty():
            return candidates.drop("is_accepted")


def _cell_id() -> Column:
    """Encode a zone as a single integer that sorts by ``zrow`` and then by ``zcol``."""
    return F.shiftleft("zrow", 32) + F.col("zcol")


def _zone_of_cell(cell_id: Column) -> Column:
    zrow = F.shiftright(cell_id + 2**31, 32)
    return cell_name(zrow, cell_id - F.shiftleft(zrow, 32))


def busy_zone_clusters(orders: DataFrame) -> DataFrame:
    """Group zones with enough orders for dispatch into service regions (connected components)."""
    eligible = zone_counts(filter_zoned_orders(orders)).filter(
        F.col("n_orders") >= BATCH_ROWS
    )
    tiled = _replicate_to_tiles(eligible.withColumn("cell", _cell_id()), margin=1)
    schema = StructType([*tiled.schema, StructField("piece", LongType())]).toNullable()
    local_components = checkpoint(
        tiled.groupBy(*_TILE).applyInArrow(tiles.label_pieces, schema)
    )

    # A boundary zone appears in up to four tiles, which connects their local components.
    edges = (
        local_components.withColumn(
            "low", F.min("piece").over(Window.partitionBy("cell"))
        )
        .filter("piece > low")
        .selectExpr("piece AS high", "low")
        .distinct()
    )
    zones = (
        local_components.filter("is_own")
        .join(link_to_lowest(edges), F.col("piece") == F.col("high"), "left")
        .select(*ZONE_KEYS, "n_orders", F.coalesce("low", "piece").alias("cluster"))
    )
    clusters = zones.groupBy("cluster").agg(
        F.count("*").alias("key_rows"),
        F.count("*").alias("cluster_zones"),
        F.sum("n_orders").alias("cluster_orders"),
    )
    return join_lookup(zones, clusters, ["cluster"], spread_by=ZONE_KEYS).select(
        cell_name(F.col("zrow"), F.col("zcol")).alias("zone"),
        "n_orders",
        _zone_of_cell(F.col("cluster")).alias("cluster_zone"),
        "cluster_zones",
        "cluster_orders",
    )
