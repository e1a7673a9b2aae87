"""Jobs that build the feature table, model inputs, and zone, courier and hourly profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.draws import split_bucket
from doorstep.operators import features, model_inputs, profiles, sketches
from doorstep.operators.known_history import known_history
from doorstep.operators.model_inputs import FEATURES
from doorstep.plans import published
from doorstep.plans.orders import (
    materialise_enriched,
    read_clean,
    read_features,
    read_enriched,
)
from doorstep.settings import Settings
from doorstep.sources.scratch import materialise
from doorstep.sources.store import Store


def feature_stage(store: Store) -> DataFrame:
    """Rebuild and return the feature table from the stored clean table, and publish its summary."""
    feature_df = published.rebuild_derived_table(store, published.FEATURE_TABLE)
    store.replace("reports/features", profiles.feature_summary(feature_df))
    return feature_df


def order_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings | None = None,
) -> DataFrame:
    """Add zones, distance, calendar flags and demand density to every clean order.

    If ``output_dir`` is given, it must contain a clean table. Otherwise the input is cleaned first.
    """
    store = Store(spark, output_dir)
    if output_dir is None:
        published.ensure_clean_table(store, input_dir, settings)
    return feature_stage(store)


def daily_feature_partitions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feature table partitioned by ``ds`` and return a summary of each partition.

    The pipeline's own feature table is partitioned by receipt date. This copy is for consumers
    that query by the exports' day key, which can differ from the receipt date.
    """
    feature_df = features.order_features(materialise(read_clean(spark, input_dir)))
    store = Store(spark, output_dir)
    # Rebalance to write few files per day while still splitting days too large for one task.
    published_df = store.replace(
        "order_features_by_day", feature_df.hint("rebalance", "ds"), ("ds",)
    )
    return profiles.summarise_days(published_df)


def feature_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute feature sanity-check statistics: zones, demand density, distance and rush share."""
    columns = ("zone", "zone_fine", "dist_m", "is_rush", "time_window")
    return profiles.feature_summary(materialise_enriched(spark, input_dir, *columns))


def zone_window_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders per zone and 15-minute window."""
    return features.count_orders_per_window(
        read_enriched(spark, input_dir), "zone", "n_orders"
    )


def courier_window_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders received per courier and 15-minute window."""
    return profiles.aggregate_courier_windows(read_enriched(spark, input_dir))


def top_demand_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 (zone, 15-minute window) pairs by demand."""
    return profiles.top_demand_windows(read_enriched(spark, input_dir))


def train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the clean orders deterministically into 80% train and 20% test."""
    split = model_inputs.with_train_test_split(read_clean(spark, input_dir))
    return split.select(
        "order_id", split_bucket(F.col("order_id")).alias("bucket"), "is_test"
    )


def model_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the label and model features, computing history from training orders only."""
    model_df = model_inputs.model_frame(read_features(spark, input_dir))
    return model_df.select("order_id", "is_test", "delivery_minutes", *FEATURES)


def scoring_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the model features for dispatch, computing history from all clean orders."""
    scoring_df = model_inputs.build_scoring_frame(read_features(spark, input_dir))
    return scoring_df.select("order_id", "delivery_user_id", "zone", *FEATURES)


def backfill_known_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish point-in-time courier and zone history as of each order's receipt time."""
    keys = ("order_id", "delivery_user_id", "zone")
    timestamp_columns = ("receipt_dt", "sign_dt")
    orders = materialise_enriched(
        spark, input_dir, *keys, *timestamp_columns, "delivery_minutes"
    )
    return Store(spark, output_dir).replace("known_history", known_history(orders))


def zone_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each zone: location, volume, couriers, delivery times and dispatch eligibility."""
    columns = ("zone", "zone_fine", "delivery_user_id", "delivery_minutes")
    return profiles.zone_profile(materialise_enriched(spark, input_dir, *columns))


def courier_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each courier: volume, peak load and pace relative to their zones' baseline."""
    columns = (
        "delivery_user_id",
        "city",
        "zone",
        "ds",
        "time_window",
        "delivery_minutes",
    )
    return profiles.courier_profile(materialise_enriched(spark, input_dir, *columns))


def hourly_demand_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report demand and delivery times by city and hour to validate assumed rush and peak hours."""
    return profiles.hourly_demand_profile(read_enriched(spark, input_dir))


def approx_zone_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct zone, block and courier counts per city and day, per city and overall."""
    return sketches.zone_coverage(read_enriched(spark, input_dir))


def approx_busy_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find heavy hitters: 200 m blocks with a disproportionate share of all deliveries."""
    return sketches.busy_blocks(read_enriched(spark, input_dir))
