"""Data quality audit: missing values in the raw export, removal counts and clean order metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.stats import (
    duration_quantiles,
    mean_duration,
    quantile_columns,
    safe_divide,
)
from doorstep.operators import cleaning
from doorstep.operators.reports import unpivot_metrics, union_all
from doorstep.operators.skew import join_lookup, number_rows_globally
from doorstep.settings import Settings


def count_non_missing(df: DataFrame) -> DataFrame:
    """Return each column's position and count of non-null, non-NaN values, in a single scan."""

    def profile_column(position: int, name: str, dtype: str) -> Column:
        value = (
            f"nanvl(`{name}`, NULL)" if dtype in ("double", "float") else f"`{name}`"
        )
        return F.struct(
            F.lit(name), F.lit(position), F.expr(f"count({value})"), F.expr("count(*)")
        )

    profiles = [
        profile_column(pos, *field) for pos, field in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(F.array(*profiles).alias("columns"))
        .select(F.inline("columns"))
        .toDF("column_name", "column_no", "present_rows", "table_rows")
    )


def missing_rates(raw: DataFrame) -> DataFrame:
    """Return the missing value count and rate of each order column, and whether it is empty."""
    # Use decimal division so that exact ties round half to even.
    rate_sql = (
        "try_divide(cast(table_rows - present_rows AS decimal(18, 0)), table_rows)"
    )
    return count_non_missing(raw.drop("seq", "file_name")).selectExpr(
        "column_name",
        "table_rows - present_rows AS missing_rows",
        f"double(bround({rate_sql}, 4)) AS missing_rate",
        "present_rows = 0 AS is_empty",
    )


def empty_columns(raw: DataFrame) -> DataFrame:
    """Return the names of the order columns whose values are all missing."""
    return missing_rates(raw).filter("is_empty").select("column_name")


def _removal_counts(
    raw: DataFrame, keys: Sequence[str], settings: Settings | None = None
) -> DataFrame:
    """Count rows per ``keys`` by cleaning outcome. Deduplication runs across all of ``raw``."""
    outcome = F.coalesce("time_fault", F.lit("clean"))
    deduplicated = cleaning.deduplicate_orders(raw, settings).select(
        *keys, outcome.alias("kind")
    )
    raw_rows = raw.select(*keys, F.lit("raw").alias("kind"))
    outcomes = ("bad_time", "too_short", "too_long", "clean")
    return (
        raw_rows.unionByName(deduplicated)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(kind = 'raw') AS raw_rows"),
            F.expr(
                "count_if(kind = 'raw') - count_if(kind != 'raw') AS duplicate_rows"
            ),
            *(F.expr(f"count_if(kind = '{kind}') AS {kind}_rows") for kind in outcomes),
        )
        .withColumn("retention", safe_divide("clean_rows", "raw_rows"))
    )


def cleaning_funnel(raw: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Return one row counting the raw rows removed at each cleaning step and those retained."""
    return _removal_counts(raw, [], settings).selectExpr(
        "raw_rows",
        "duplicate_rows",
        "bad_time_rows",
        "too_short_rows + too_long_rows AS implausible_rows",
        "clean_rows",
        "retention",
    )


def daily_cleaning_funnel(raw: DataFrame, city_labels: DataFrame) -> DataFrame:
    """Return the funnel per day and city, counting each raw row under its own day and city."""
    return _removal_counts(cleaning.with_city(raw, city_labels), ["ds", "city"])


def repeated_order_conflicts(raw: DataFrame) -> DataFrame:
    """Report the conflicting columns of each duplicated order.

    ``usable_copy_lost`` flags orders whose first row is invalid while a later duplicate is valid.
    """
    columns = [name for name in raw.columns if name not in ("seq", "order_id")]
    versions = (
        join_lookup(
            raw,
            cleaning.find_duplicate_orders(raw),
            ["order_id"],
            spread_by=["seq"],
            how="inner",
        )
        .groupBy("order_id", *columns)
        .agg(F.count("*").alias("copies"), F.min("seq").alias("seq"))
    )
    is_valid = F.isnull("time_fault")
    # Wrap values in a struct so that min and max do not skip nulls.
    conflicts = (
        F.expr(f"if(min(struct({c})) = max(struct({c})), NULL, '{c}')") for c in columns
    )
    return (
        cleaning.with_parsed_times(versions)
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("seq").alias("kept_seq"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *conflicts).alias("differing_columns"),
            (F.bool_or(is_valid) & ~F.min_by(is_valid, "seq")).alias(
                "usable_copy_lost"
            ),
        )
    )


def duration_summary(clean: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quantiles of delivery time."""
    minutes = F.col("delivery_minutes")
    return clean.agg(
        F.count("*").alias("n_orders"),
        mean_duration(minutes).alias("mean_minutes"),
        F.stddev_samp(minutes).alias("std_minutes"),
        F.min(minutes).alias("min_minutes"),
        duration_quantiles().alias("quantiles"),
        F.max(minutes).alias("max_minutes"),
    ).select(
        "n_orders",
        "mean_minutes",
        "std_minutes",
        "min_minutes",
        *quantile_columns("quantiles", "_minutes"),
        "max_minutes",
    )


def orders_per_city(clean: DataFrame) -> DataFrame:
    """Count orders per city and rank the cities by descending count."""
    cities = (
        clean.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.count("*").alias("n_orders"))
    )
    ranked = number_rows_globally(cities, [F.desc("n_orders"), "city"])
    return ranked.selectExpr("city", "n_orders", "int(place + 1) AS city_rank")


def duration_report(summary: DataFrame) -> DataFrame:
    """Unpivot a duration summary into report rows, rounded half to even to one decimal."""
    return unpivot_metrics(summary, "duration").withColumn(
        "value", F.bround("value", 1)
    )


def audit_report(
    raw: DataFrame, clean: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Report missing rates, removal counts, duration summary and orders per city in long format."""
    return union_all(
        [
            unpivot_metrics(missing_rates(raw), "missing", "column_name"),
            unpivot_metrics(cleaning_funnel(raw, settings), "funnel"),
            duration_report(duration_summary(clean)),
            unpivot_metrics(orders_per_city(clean), "cities", "city"),
        ]
    )
