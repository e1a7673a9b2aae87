"""Square grid cells, distances and travel times for projected coordinates in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell sizes for neighbourhood zones and street blocks, and urban courier speed (15 km/h).
ZONE_METRES = 700
BLOCK_METRES = 200
COURIER_METRES_PER_MINUTE = 250.0


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < float("inf"), value)


def cell_index(metres: Column, cell_size: int = ZONE_METRES) -> Column:
    """Return the grid row or column of a coordinate, rounding towards negative infinity."""
    return F.floor(metres / cell_size)


def cell_name(row: Column, col: Column) -> Column:
    """Format a cell name as ``row_col``, or return null if either index is null."""
    return F.concat(row.cast("string"), F.lit("_"), col.cast("string"))


def cell_of(lng: Column, lat: Column, cell_size: int = ZONE_METRES) -> Column:
    """Return the name of the grid cell containing a point."""
    return cell_name(cell_index(lat, cell_size), cell_index(lng, cell_size))


def parse_zone_indices(zone: Column) -> dict[str, Column]:
    """Parse a zone name into ``zrow`` and ``zcol`` index columns."""
    return {
        "zrow": F.substring_index(zone, "_", 1).try_cast("bigint"),
        "zcol": F.substring_index(zone, "_", -1).try_cast("bigint"),
    }


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of a displacement."""
    return F.sqrt(dx * dx + dy * dy)


def travel_minutes(metres: Column) -> Column:
    """Convert a distance to courier travel time in minutes."""
    return metres / COURIER_METRES_PER_MINUTE
