"""Jobs that identify demand hotspots and estimate courier staffing levels."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.concurrency import run_concurrently
from doorstep.operators import areas, regions, sketches, staffing
from doorstep.plans import published
from doorstep.plans.orders import read_enriched
from doorstep.settings import Settings
from doorstep.sources.scratch import checkpoint, materialise
from doorstep.sources.store import Store


def select_peak_hotspot_orders(
    features: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Return the peak-hour orders of the busiest area."""
    return areas.hotspot_orders(
        checkpoint(areas.peak_orders(features, settings)), settings
    )


def staffing_stage(
    store: Store, features: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Publish the busiest-area report and its staffing curve, and return the curve."""
    hotspot_df = select_peak_hotspot_orders(features, settings)
    curve_df, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            "reports/staffing", staffing.staffing_curve(hotspot_df, settings)
        ),
        lambda: store.replace(
            "reports/busiest_area", areas.hotspot_calibration(hotspot_df)
        ),
    )
    return curve_df


def _read_peak_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return checkpoint(areas.peak_orders(read_enriched(spark, input_dir)))


def area_order_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the orders around every zone, for areas from 1x1 to 7x7 zones."""
    return areas.area_order_counts(read_enriched(spark, input_dir))


def busiest_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the busiest peak-hour area and measure its arrival rate and delivery times."""
    return areas.hotspot_calibration(
        select_peak_hotspot_orders(read_enriched(spark, input_dir))
    )


def area_peak_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure peak-hour arrival rate and delivery times for the area around every zone."""
    return areas.area_peak_calibration(_read_peak_orders(spark, input_dir))


def approx_area_service_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the delivery-time quantiles of the area around every zone, over all hours."""
    return sketches.area_service_times(read_enriched(spark, input_dir))


def city_hour_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the busiest area for each city and hour of the day."""
    return areas.city_hour_hotspots(read_enriched(spark, input_dir))


def separate_dispatch_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select non-overlapping peak-hour areas, busiest first, to be staffed independently."""
    return regions.select_non_overlapping_areas(
        areas.peak_orders(read_enriched(spark, input_dir))
    )


def busy_zone_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster adjacent zones that have enough orders for dispatch into service regions."""
    return regions.busy_zone_clusters(read_enriched(spark, input_dir))


def peak_staffing_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings | None = None,
) -> DataFrame:
    """Compute the busiest area's time per order by courier level and flag the efficient level."""
    store = Store(spark, output_dir)
    if output_dir is None:
        return staffing_stage(
            store, read_enriched(spark, input_dir, settings), settings
        )
    return staffing_stage(store, published.load_stored_features(store), settings)


def peak_queue_waits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the queue wait of each peak-hour order in the busiest area, by courier level."""
    return staffing.compute_queue_waits(
        select_peak_hotspot_orders(read_enriched(spark, input_dir))
    )


def area_staffing_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the efficient and observed peak-hour courier counts around every zone."""
    return staffing.area_staffing_levels(_read_peak_orders(spark, input_dir))


def hotspot_staffing_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a shift plan for the busiest area: the efficient level for every hour of the day."""
    orders_df = materialise(areas.zoned_orders(read_enriched(spark, input_dir)))
    return staffing.staffing_by_hour(areas.hotspot_orders(orders_df))


def zone_peak_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute peak concurrent orders per zone, i.e. the couriers needed for zero wait time."""
    return staffing.zone_peak_backlog(read_enriched(spark, input_dir))
