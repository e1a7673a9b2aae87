"""Deduplicate and validate the raw order export, recording why rows are rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.grid import finite
from doorstep.functions.times import parse_export_time, seconds_between
from doorstep.operators.skew import top_n_per_key, join_lookup
from doorstep.settings import Settings
from doorstep.sources.key_filter import split_by_bloom_filter
from doorstep.sources.schemas import TABLE_SCHEMAS

# Maximum number of city labels to inline as a map literal; larger lookups use a join.
MAX_INLINE_LABELS = 50

COORDINATES = ("poi_lng", "poi_lat", "receipt_lng", "receipt_lat")
CLEAN_COLUMNS = tuple(TABLE_SCHEMAS["clean_orders"])


def with_parsed_times(raw: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Add ``receipt_dt``, ``sign_dt`` and ``delivery_minutes``; null where a time is invalid.

    ``time_fault`` holds the validation error: ``bad_time``, ``too_short``, ``too_long`` or null.
    """
    settings = Settings.of(raw.sparkSession, settings)
    minutes = F.col("delivery_minutes")
    timestamps = {
        "receipt_dt": parse_export_time(F.col("receipt_time"), settings.year),
        "sign_dt": parse_export_time(F.col("sign_time"), settings.year),
    }
    time_fault = (
        F.when(minutes.isNull(), "bad_time")
        .when(minutes < settings.min_minutes, "too_short")
        .when(minutes > settings.max_minutes, "too_long")
    )
    return (
        raw.withColumns(timestamps)
        .withColumn(
            "delivery_minutes",
            seconds_between(F.col("receipt_dt"), F.col("sign_dt")) / 60,
        )
        .withColumn("time_fault", time_fault)
    )


def deduplicate_orders(
    raw: DataFrame, settings: Settings | None = None, sifted: bool = False
) -> DataFrame:
    """Return the earliest row of each order with parsed times, even if that row is invalid.

    If ``sifted``, a Bloom filter of duplicate ids, built in an extra pass, lets other orders skip
    the shuffle. This is worthwhile for large, materialised exports when most columns are selected.
    """
    if not sifted:
        return top_n_per_key(with_parsed_times(raw, settings), ["order_id"], ["seq"])
    candidates, unique = split_by_bloom_filter(
        raw, find_duplicate_orders(raw), ["order_id"]
    )
    return with_parsed_times(unique, settings).unionByName(
        deduplicate_orders(candidates, settings)
    )


def with_city(df: DataFrame, city_labels: DataFrame) -> DataFrame:
    """Add ``city``: the readable label of ``from_city_name``, falling back to the name itself."""
    labels = city_labels.select("from_city_name", "city_label")
    label_rows = labels.head(MAX_INLINE_LABELS + 1)
    if len(label_rows) > MAX_INLINE_LABELS:
        labelled = df.join(labels, "from_city_name", "left")
    else:
        # Unlike a join, an expression is pruned from the query plan when the city is unused.
        label_map = F.create_map(*(F.lit(value) for row in label_rows for value in row))
        label = label_map.cast("map<string, string>")[F.col("from_city_name")]
        labelled = df.withColumn("city_label", label)
    return labelled.withColumn("city", F.expr("nvl(city_label, from_city_name)")).drop(
        "city_label"
    )


def with_finite_coordinates(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite coordinates with nulls."""
    return df.withColumns({c: finite(F.col(c)) for c in COORDINATES if c in df.columns})


def to_clean_orders(
    parsed: DataFrame, city_labels: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the valid rows of ``parsed`` with the clean table's columns and ``extra_columns``."""
    orders = with_finite_coordinates(
        with_city(parsed.filter("time_fault IS NULL"), city_labels)
    )
    return orders.select(
        *[c for c in CLEAN_COLUMNS if c in orders.columns], *extra_columns
    )


def clean_orders(
    raw: DataFrame,
    city_labels: DataFrame,
    settings: Settings | None = None,
    sifted: bool = False,
) -> DataFrame:
    """Return the first row of each order if it has valid times and a plausible duration."""
    return to_clean_orders(deduplicate_orders(raw, settings, sifted), city_labels)


def to_rejected_orders(flagged: DataFrame) -> DataFrame:
    """Return the duplicate and invalid rows of ``flagged`` with their raw columns and ``reason``.

    ``delivery_minutes`` is populated only for rows rejected because of their duration.
    """
    is_duplicate = F.col("is_repeat")
    return (
        flagged.withColumn(
            "reason", F.when(is_duplicate, "duplicate").otherwise(F.col("time_fault"))
        )
        .filter("reason IS NOT NULL")
        .withColumn(
            "delivery_minutes", F.when(~is_duplicate, F.col("delivery_minutes"))
        )
        .drop("receipt_dt", "sign_dt", "time_fault", "is_repeat")
    )


def find_duplicate_orders(raw: DataFrame) -> DataFrame:
    """Return each duplicated order id with its ``first_seq`` and row count (``key_rows``)."""
    orders = raw.groupBy("order_id")
    counts = orders.agg(F.min("seq").alias("first_seq"), F.count("*").alias("key_rows"))
    return counts.filter("key_rows > 1")


def flag_duplicates(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``is_repeat``, given the output of :func:`find_duplicate_orders`."""
    return (
        join_lookup(df, duplicates, ["order_id"], spread_by=["seq"])
        .withColumn("is_repeat", F.expr("nvl(seq != first_seq, false)"))
        .select(*df.columns, "is_repeat")
    )


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Return every raw row that :func:`clean_orders` drops, with the rejection reason."""
    return to_rejected_orders(
        flag_duplicates(with_parsed_times(raw), find_duplicate_orders(raw))
    )
