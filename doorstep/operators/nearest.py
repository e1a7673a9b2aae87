"""Find available couriers near each open order without cross joining orders and reports.

Reports are grouped into bounding boxes, initially one per zone and 15-minute window. Distances to
individual points are computed only for leaf boxes, which hold few points. Larger boxes are split,
and each order searches only the child boxes that could still contain its nearest report.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.grid import cell_index, finite, length, travel_minutes
from doorstep.functions.times import parse_export_time, floor_to_quarter_hour
from doorstep.operators.areas import (
    ZONE_KEYS,
    count_distinct_over_areas,
    explode_to_neighbours,
)
from doorstep.operators.live_dispatch import filter_located_reports
from doorstep.operators.reports import union_all
from doorstep.operators.skew import join_lookup, repartition_by_keys
from doorstep.settings import Settings
from doorstep.sources.scratch import checkpoint, materialise

# Search radius in zones along each axis (a 5 by 5 neighbourhood).
NEAR_RADIUS = 2

# A box with more points than this is split into BOX_SPLIT by BOX_SPLIT child boxes.
BOX_POINTS = 64
BOX_SPLIT = 4

_ORDER_COLUMNS = ["order_id", "poi_lng", "poi_lat"]
_CELL_KEYS = ["time_window", *ZONE_KEYS]
_CELL_BOX_ID_SQL = "concat_ws('/', time_window, zrow, zcol)"


def _cell_columns(timestamp: Column, lng: Column, lat: Column) -> dict[str, Column]:
    return {
        "time_window": floor_to_quarter_hour(timestamp),
        "zrow": cell_index(lat),
        "zcol": cell_index(lng),
    }


def _count_nearby_couriers(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Count distinct nearby couriers for each zone and 15-minute window that has orders."""
    cells = orders.groupBy(*_CELL_KEYS).agg(F.count("*").alias("key_rows"))
    counts = count_distinct_over_areas(
        reports, NEAR_RADIUS, ["delivery_user_id"], "couriers", keys=["time_window"]
    )
    return cells.join(counts, _CELL_KEYS)


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    return points.groupBy("parent", "box").agg(
        F.count("*").alias("size"),
        F.expr("min(lng) AS west"),
        F.expr("max(lng) AS east"),
        F.expr("min(lat) AS south"),
        F.expr("max(lat) AS north"),
    )


def _prune_boxes(candidates: DataFrame) -> DataFrame:
    """Drop boxes whose minimum distance from an order exceeds that order's best upper bound."""
    lower_bound = length(
        F.expr("greatest(west - poi_lng, poi_lng - east, 0)"),
        F.expr("greatest(south - poi_lat, poi_lat - north, 0)"),
    )
    # Each box edge contains a point, so its farther endpoint bounds the nearest point's distance.
    lng_distances = "abs(poi_lng - west), abs(poi_lng - east)"
    lat_distances = "abs(poi_lat - south), abs(poi_lat - north)"
    upper_bound = F.least(
        length(F.expr(f"least({lng_distances})"), F.expr(f"greatest({lat_distances})")),
        length(F.expr(f"greatest({lng_distances})"), F.expr(f"least({lat_distances})")),
    )
    best_bound = F.min(upper_bound).over(Window.partitionBy("order_id"))
    return (
        repartition_by_keys(candidates, "order_id")
        .withColumn("bound", best_bound)
        .filter(lower_bound <= F.col("bound"))
    )


def _split_boxes(points: DataFrame) -> DataFrame:
    """Assign each point to a child box. Points on opposite edges never share a child."""

    def bucket_sql(coord_col: str, min_col: str, max_col: str) -> str:
        position = f"nvl(try_divide({coord_col} - {min_col}, {max_col} - {min_col}), 0)"
        return f"least(floor({BOX_SPLIT} * {position}), {BOX_SPLIT - 1})"

    child_id_sql = f"concat_ws('/', box, {bucket_sql('lng', 'west', 'east')}, {bucket_sql('lat', 'south', 'north')})"
    return points.selectExpr(
        "box AS parent", f"{child_id_sql} AS box", "lng", "lat", "courier"
    )


def _closest_point() -> Column:
    """Return the minimum ``(metres, courier)`` struct over a box's ``points``."""

    def to_distance_struct(point: Column) -> Column:
        metres = length(F.col("poi_lng") - point.lng, F.col("poi_lat") - point.lat)
        return F.struct(metres.alias("metres"), point.courier.alias("courier"))

    return F.array_min(F.transform("points", to_distance_struct)).alias("closest")


def _search_boxes(frontier: DataFrame, points: DataFrame) -> Iterator[DataFrame]:
    """Yield each order's ``closest`` point in every candidate leaf box, one level at a time.

    Each row of ``frontier`` pairs an order with a ``parent`` whose child boxes are searched.
    """
    needs_split = F.col("size") > BOX_POINTS
    while True:
        points = materialise(points)
        # Checkpoint because AQE only splits a skewed join if neither side is an aggregate.
        boxes = checkpoint(_compute_bounding_boxes(points))
        pruned = _prune_boxes(frontier.join(boxes, "parent"))
        candidates = materialise(pruned.select(*_ORDER_COLUMNS, "box", "size"))
        extents = boxes.drop("parent").withColumn("key_rows", F.col("size"))
        points_with_extents = join_lookup(
            points, extents, ["box"], spread_by=["lng", "lat"]
        )
        leaf_points = checkpoint(
            points_with_extents.filter(~needs_split)
            .groupBy("box")
            .agg(F.expr("collect_list(struct(lng, lat, courier)) AS points"))
        )
        yield candidates.filter(~needs_split).join(leaf_points, "box").select(
            "order_id", _closest_point()
        )
        if boxes.filter(needs_split).isEmpty():
            return
        frontier = candidates.filter(needs_split).selectExpr(
            *_ORDER_COLUMNS, "box AS parent"
        )
        points = _split_boxes(points_with_extents.filter(needs_split))


def _find_nearest_reports(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``nearest``, the minimum ``(metres, courier)``, per order with a nearby report."""
    points = (
        reports.groupBy(*_CELL_KEYS, "lng", "lat")
        .agg(F.min("delivery_user_id").alias("courier"))
        .selectExpr(
            f"{_CELL_BOX_ID_SQL} AS parent",
            f"{_CELL_BOX_ID_SQL} AS box",
            "lng",
            "lat",
            "courier",
        )
    )
    frontier = explode_to_neighbours(orders, NEAR_RADIUS).selectExpr(
        *_ORDER_COLUMNS, f"{_CELL_BOX_ID_SQL} AS parent"
    )
    candidates = union_all(_search_boxes(frontier, points))
    return candidates.groupBy("order_id").agg(F.min("closest").alias("nearest"))


def find_nearest_couriers(
    open_orders: DataFrame, courier_reports: DataFrame
) -> DataFrame:
    """Return each open order's nearby courier count and nearest courier in its 15-minute window."""
    lng = finite(F.col("poi_lng"))
    lat = finite(F.col("poi_lat"))
    received_at = parse_export_time(
        F.col("receipt_time"), Settings.of(open_orders.sparkSession).year
    )
    orders = checkpoint(
        open_orders.withColumns(_cell_columns(received_at, lng, lat))
        .select("order_id", "poi_lng", "poi_lat", *_CELL_KEYS)
        .distinct()
    )
    reports = filter_located_reports(courier_reports).withColumns(
        _cell_columns(F.col("reported_at"), F.col("lng"), F.col("lat"))
    )
    valid_orders = orders.dropna(subset=_CELL_KEYS)
    return (
        join_lookup(orders, _count_nearby_couriers(valid_orders, reports), _CELL_KEYS)
        .join(_find_nearest_reports(valid_orders, reports), "order_id", "left")
        .select(
            "order_id",
            F.expr("nvl(couriers, 0) AS couriers"),
            F.col("nearest.courier").alias("nearest_user_id"),
            travel_minutes(F.col("nearest.metres")).alias("travel_minutes"),
        )
    )
