"""Shared readers for clean orders, features and delivery history."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import cleaning, features
from doorstep.operators.live_dispatch import prepare_open_orders
from doorstep.operators.model_inputs import History
from doorstep.plans import published
from doorstep.settings import Settings
from doorstep.sources.inputs import read_input
from doorstep.sources.scratch import checkpoint, materialise
from doorstep.sources.store import Store

MODEL_SOURCE_COLUMNS = (
    "order_id",
    "city",
    "delivery_user_id",
    "zone",
    "delivery_minutes",
    "dist_m",
    "hour",
    "dayofweek",
    "is_weekend",
    "is_rush",
    "time_window",
)


def read_clean(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Read and clean the input orders without materialising the result, for single-pass jobs."""
    raw = read_input(spark, input_dir, "raw_deliveries")
    return cleaning.clean_orders(
        raw, read_input(spark, input_dir, "city_labels"), settings
    )


def read_enriched(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Read and clean the input orders, adding zone, distance and calendar columns."""
    return features.with_spatiotemporal_features(read_clean(spark, input_dir, settings))


def materialise_enriched(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Materialise the given columns of :func:`read_enriched`, for multi-pass jobs."""
    return materialise(read_enriched(spark, input_dir).select(*columns))


def read_features(
    spark: SparkSession, input_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialise the source columns of the model features, plus ``extra_columns``."""
    return materialise_enriched(spark, input_dir, *MODEL_SOURCE_COLUMNS, *extra_columns)


def read_open_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read, deduplicate and checkpoint the orders awaiting dispatch."""
    open_orders = read_input(spark, input_dir, "open_orders")
    return checkpoint(
        prepare_open_orders(open_orders, read_input(spark, input_dir, "city_labels"))
    )


def read_current_features(
    spark: SparkSession, input_dir: str, output_dir: str | None, *extra_columns: str
) -> DataFrame:
    """Read the feature table, which must already exist in ``output_dir``.

    If ``output_dir`` is None, compute the features from the input instead.
    """
    if output_dir is None:
        return read_features(spark, input_dir, *extra_columns)
    return published.load_stored_features(Store(spark, output_dir))


def read_current_history(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> History:
    """Read the delivery history from ``output_dir``, including corrections.

    If ``output_dir`` is None, compute the history from the input instead.
    """
    if output_dir is None:
        return History.of(read_enriched(spark, input_dir))
    return published.load_stored_history(Store(spark, output_dir), input_dir)
