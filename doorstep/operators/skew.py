"""Skew-resistant joins, row numbering and running sums for data with hot keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.sources.scratch import checkpoint
from doorstep.sources.sizes import broadcast_limit, is_broadcastable

# Lookup tables with up to this many rows (tens of megabytes) are broadcast.
MAX_BROADCAST_ROWS = 500_000

# Keys with more than SLICE_ROWS rows are split into slices of about that size, up to MAX_SLICES.
SLICE_ROWS = 5_000
MAX_SLICES = 20_000

# Only the largest keys are salted, which bounds the size of the hot key broadcast. Any other key
# holds at most 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Approximate number of rows sampled per full slice when detecting hot keys.
_SAMPLES_PER_SLICE = 50


def slice_count(row_count: Column) -> Column:
    """Return the number of slices for a key with ``row_count`` rows."""
    return F.least(
        F.greatest(F.ceil(row_count / SLICE_ROWS), F.lit(1)), F.lit(MAX_SLICES)
    )


def _salt(keys: Sequence[str], spread_by: Sequence[str], num_salts: Column) -> Column:
    # Null join keys never match, so these rows can go to any partition.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    return F.pmod(
        F.xxhash64(*spread_by), F.when(has_null_key, MAX_SLICES).otherwise(num_salts)
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    num_salts = slice_count(F.col("key_rows"))
    hot_keys = (
        lookup_df.filter(f"key_rows > {SLICE_ROWS}")
        .orderBy(F.desc("key_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("salts"))
    )
    salt = _salt(keys, spread_by, F.expr("nvl(salts, 1)"))
    salted = df.join(F.broadcast(hot_keys), keys, "left").withColumn("salt", salt)
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("key_rows")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt", "salts")


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table with one row per key, flagged if it is known to be broadcastable.

    Its ``key_rows`` column is the approximate row count per key on the other side of the join.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def measure(cls, lookup_df: DataFrame) -> "Lookup":
        """Build a lookup, checkpointing and counting it unless Spark's size estimate is small."""
        if is_broadcastable(lookup_df):
            return cls(lookup_df, True)
        checkpointed = checkpoint(lookup_df)
        if (
            broadcast_limit(lookup_df.sparkSession) >= 0
            and checkpointed.count() <= MAX_BROADCAST_ROWS
        ):
            return cls(F.broadcast(checkpointed), True)
        return cls(checkpointed, False)

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join the lookup table to ``df``. See :func:`join_lookup`."""
        if self.is_small:
            return df.join(self.table.drop("key_rows"), list(keys), how)
        return _salted_join(df, self.table, list(keys), spread_by, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = ("order_id",),
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` (see :class:`Lookup`) to ``df``, avoiding skew from hot keys.

    A small lookup table is broadcast, so ``df`` is not shuffled. Otherwise hot keys are salted by
    ``spread_by``, and only their lookup rows are replicated, once per salt.
    """
    return Lookup.measure(lookup_df).join(df, keys, spread_by, how)


def with_salt(df: DataFrame, keys: Sequence[str], narrow: DataFrame) -> DataFrame:
    """Add ``salt`` to split hot and null keys, and ``key_rows``, each hot key's exact row count.

    Other keys get a single salt and null ``key_rows``. ``narrow`` is a cheap projection of the
    same orders. It is sampled to detect hot keys, so sampling only affects partitioning.
    """
    sample_interval = max(SLICE_ROWS // _SAMPLES_PER_SLICE, 1)
    candidate_keys = (
        narrow.filter(F.pmod(F.xxhash64("order_id"), F.lit(sample_interval)) == 0)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") * sample_interval > SLICE_ROWS)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_rows = narrow.join(F.broadcast(candidate_keys), list(keys), "left_semi")
    hot_keys = hot_rows.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    salt = _salt(keys, ["order_id"], slice_count(F.col("key_rows")))
    return df.join(F.broadcast(hot_keys), list(keys), "left").withColumn("salt", salt)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in column ``place`` if given.

    Spark also applies row number limits of up to 1,000 before the shuffle, so each map task
    emits at most ``n`` rows per key regardless of its input size.
    """
    rank_col = place or "_place"
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(F.col(rank_col) <= n)
    return top_rows if place else top_rows.drop(rank_col)


def _number_slices(
    sliced: DataFrame,
    rows_to_count: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number rows per key and ``slice``, offset by earlier slices' sizes in ``rows_to_count``."""
    slice_keys = [*keys, "slice"]
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets = (
        rows_to_count.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, (cumulative_count - F.col("count")).alias("offset"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    return (
        sliced.withColumn("place", slice_row_number)
        .join(offsets, slice_keys, "left")
        .withColumn("place", F.expr("nvl(offset, 0) + place - 1"))
        .drop("slice", "offset")
    )


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    fraction: Column,
    key_rows: Column,
    narrow: DataFrame | None = None,
) -> DataFrame:
    """Add ``place``, the 0-based row number within each key. Keys must not be null.

    Keys with large ``key_rows`` are sliced by ``fraction``, which must be in [0, 1) and
    non-decreasing along ``order_by``. Slices are sorted independently and only their counts are
    combined, so no task sorts an entire hot key. Counting takes a second pass, over the cheaper
    projection ``narrow`` if given. Expressions in ``order_by`` are evaluated after the shuffle.
    """
    num_slices = slice_count(key_rows)
    sliced, rows_to_count = (
        source_df.withColumn("slice", F.floor(fraction * num_slices))
        for source_df in (df, df if narrow is None else narrow)
    )
    repartitioned = sliced.repartition(*keys, "slice")
    return _number_slices(
        repartitioned, rows_to_count.filter(num_slices > 1), keys, order_by
    )


def number_rows_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``place``, the 0-based global row number. Only small inputs use a single partition."""
    if is_broadcastable(df):
        return df.withColumn(
            "place", F.row_number().over(Window.orderBy(*order_by)) - 1
        )
    # Range boundaries are sampled, so checkpoint to keep them stable across both reads.
    sliced = checkpoint(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    return _number_slices(sliced, sliced, [], order_by)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order_by: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum per key for each entry in ``values``, ordered by ``order_by``.

    ``slice_expr`` must be non-decreasing along ``order_by`` and yield slices that fit in a task.
    Slices are summed independently and only their totals are combined. ``df`` is read twice.
    """
    sliced = df.withColumn("slice", slice_expr)
    slice_keys = [*keys, "slice"]
    key_window = Window.partitionBy(*keys).orderBy("slice")
    offset_exprs = (
        (F.sum(F.sum(value)).over(key_window) - F.sum(value)).alias(name)
        for name, value in values.items()
    )
    offsets = sliced.groupBy(*slice_keys).agg(F.struct(*offset_exprs).alias("offset"))
    slice_window = Window.partitionBy(*slice_keys).orderBy(order_by)
    sums = {
        name: F.sum(value).over(slice_window) + F.col("offset")[name]
        for name, value in values.items()
    }
    return sliced.join(offsets, slice_keys).withColumns(sums).drop("slice", "offset")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before expensive per-row work.

    Adaptive execution sizes partitions by bytes and would otherwise coalesce to too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
