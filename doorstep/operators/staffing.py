"""Estimate how many couriers an area needs by simulating a queue of its historical orders.

A *shift* is one hour of one date in one area. Its orders are served first come, first served at
each staffing level, using their actual delivery times. Shifts are independent and run in parallel,
as do the staffing levels of a hot shift. A single level cannot be split, because each wait depends
on all earlier orders. It is never collected in memory, though: Spark sorts it, spilling if needed,
and streams its orders through a task whose only state is one number per courier.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from doorstep.functions.stats import safe_divide, snap_to_zero
from doorstep.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    minutes_to_seconds,
)
from doorstep.kernels import queues
from doorstep.operators.areas import (
    AREA_RADIUS,
    ZONE_KEYS,
    explode_to_areas,
    count_distinct_over_areas,
)
from doorstep.operators.skew import MAX_HOT_KEYS, repartition_by_keys
from doorstep.settings import Settings

# A staffing level is efficient if its mean time is within this factor of the best.
EFFICIENT_FACTOR = 1.10

# Shifts with more orders than this are simulated with one task per staffing level.
HOT_SHIFT_ORDERS = 50_000

_SHIFT_KEYS = (*ZONE_KEYS, "day", "hour")
_SECONDS_PER_DAY = 24 * 60 * 60


def _wait_columns(orders: DataFrame, settings: Settings | None) -> dict[str, int]:
    levels = Settings.of(orders.sparkSession, settings).courier_levels
    return {f"wait_{level}": level for level in levels}


def _simulate_queue(orders: DataFrame, wait_cols: Mapping[str, int]) -> DataFrame:
    """Return each order's arrival, service time and wait per staffing level, in whole seconds.

    Orders in a hot shift produce one row per level, with the other wait columns null.
    """
    arrivals = orders.select(
        *ZONE_KEYS,
        F.unix_date(F.to_date("receipt_dt")).alias("day"),
        "hour",
        "order_id",
        epoch_seconds(F.col("receipt_dt")).alias("arrival"),
        minutes_to_seconds(F.col("delivery_minutes")).alias("service"),
    )
    hot_shift_counts = (
        arrivals.groupBy(*_SHIFT_KEYS).count().filter(F.col("count") > HOT_SHIFT_ORDERS)
    )
    hot_shifts = F.broadcast(
        hot_shift_counts.orderBy(F.desc("count"), *_SHIFT_KEYS).limit(MAX_HOT_KEYS)
    )
    levels = F.when(F.isnull("count"), F.lit([queues.ALL_LEVELS]))
    replicated = arrivals.join(hot_shifts, list(_SHIFT_KEYS), "left").select(
        *arrivals.columns,
        F.explode(levels.otherwise(F.lit([*wait_cols.values()]))).alias("level"),
    )
    schema = StructType(
        [*replicated.schema, *(StructField(name, LongType()) for name in wait_cols)]
    )
    return (
        repartition_by_keys(replicated, *_SHIFT_KEYS, "level")
        .sortWithinPartitions(*_SHIFT_KEYS, "level", "arrival", "order_id")
        .mapInArrow(
            partial(queues.add_waits, shift=_SHIFT_KEYS, couriers=wait_cols), schema
        )
    )


def compute_queue_waits(
    orders: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Return each order's simulated start, finish and wait times at each staffing level."""
    wait_cols = _wait_columns(orders, settings)
    stack_args = ", ".join(f"{level}, {name}" for name, level in wait_cols.items())
    waits_by_level = _simulate_queue(orders, wait_cols).selectExpr(
        f"stack({len(wait_cols)}, {stack_args}) AS (n_couriers, wait)",
        "order_id",
        "arrival",
        "service",
    )
    return waits_by_level.filter("wait IS NOT NULL").select(
        "n_couriers",
        "order_id",
        from_epoch_seconds(F.expr("arrival + wait")).alias("start_dt"),
        from_epoch_seconds(F.expr("arrival + wait + service")).alias("finish_dt"),
        F.expr("wait / 60 AS wait_minutes"),
    )


def compute_staffing_levels(
    orders: DataFrame, keys: Sequence[str], settings: Settings | None = None
) -> DataFrame:
    """Compute the ``curve`` of mean minutes in the system by level, and its metrics, per ``keys``.

    Dates are weighted equally in each mean, regardless of order volume.
    """
    wait_cols = _wait_columns(orders, settings)
    minutes_sql = ", ".join(
        f"sum({wait_col} + service) / (60 * count({wait_col}))"
        for wait_col in wait_cols
    )
    shifts = (
        _simulate_queue(orders, wait_cols)
        .groupBy(*_SHIFT_KEYS)
        .agg(
            F.count(min(wait_cols)).alias("n_orders"),
            F.expr(f"array({minutes_sql}) AS minutes"),
        )
    )
    curve_sql = ", ".join(
        f"struct({level} AS n_couriers, avg(minutes[{index}]) AS avg_minutes)"
        for index, level in enumerate(wait_cols.values())
    )
    curves = shifts.groupBy(*keys).agg(
        F.sum("n_orders").alias("n_orders"),
        F.count("*").alias("n_dates"),
        F.expr(f"array({curve_sql}) AS curve"),
    )
    best_minutes = F.array_min("curve.avg_minutes")
    efficient_level = F.filter(
        "curve", lambda level: level.avg_minutes <= EFFICIENT_FACTOR * best_minutes
    )[0]
    return curves.withColumns(
        {
            "understaffed_minutes": F.expr("curve[0].avg_minutes"),
            "best_minutes": best_minutes,
            "efficient_couriers": efficient_level.n_couriers,
            "efficient_minutes": efficient_level.avg_minutes,
        }
    )


def staffing_curve(orders: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Return mean order time and marginal saving by area and level, flagging the efficient one."""
    curves = compute_staffing_levels(orders, ZONE_KEYS, settings)
    levels = curves.select(*ZONE_KEYS, "efficient_couriers", F.inline("curve"))
    prev_minutes = F.lag("avg_minutes").over(
        Window.partitionBy(*ZONE_KEYS).orderBy("n_couriers")
    )
    return levels.select(
        "n_couriers",
        *ZONE_KEYS,
        "avg_minutes",
        snap_to_zero(prev_minutes - F.col("avg_minutes")).alias("saved_minutes"),
        F.expr("n_couriers = efficient_couriers AS is_efficient"),
    )


def staffing_by_hour(orders: DataFrame) -> DataFrame:
    """Return the efficient number of couriers for each hour of the day in a single area."""
    return compute_staffing_levels(orders, ["hour"]).drop("curve", "best_minutes")


def area_staffing_levels(peak_orders: DataFrame) -> DataFrame:
    """Return the efficient and observed courier counts for the area around each zone."""
    levels = compute_staffing_levels(
        explode_to_areas(peak_orders, ["order_id"]), ZONE_KEYS
    )
    dated_orders = peak_orders.withColumn("day", F.to_date("receipt_dt"))
    courier_days = count_distinct_over_areas(
        dated_orders, AREA_RADIUS, ["day", "delivery_user_id"], "courier_days"
    )
    return levels.join(courier_days, list(ZONE_KEYS)).select(
        *ZONE_KEYS,
        F.col("n_orders").alias("area_orders"),
        "understaffed_minutes",
        "best_minutes",
        "efficient_couriers",
        "efficient_minutes",
        safe_divide("courier_days", "n_dates").alias("observed_couriers"),
    )


def zone_peak_backlog(orders: DataFrame) -> DataFrame:
    """Return each zone's peak number of concurrent orders and when it was first reached.

    Orders still open at midnight are carried over into the next day's count. Each zone and day can
    then be summed independently, over at most one row per second regardless of order volume.
    """
    intervals = orders.filter("zone IS NOT NULL").select(
        "zone",
        epoch_seconds(F.col("receipt_dt")).alias("received"),
        epoch_seconds(F.col("sign_dt")).alias("signed"),
    )
    midnight_sql = f"signed - pmod(signed, {_SECONDS_PER_DAY})"
    events = intervals.selectExpr(
        "zone",
        f"""stack(3, received, 1, 1,
                     {midnight_sql}, int(received < {midnight_sql}), 0,
                     signed, -1, 0) AS (moment, change, orders)""",
    )
    deltas = (
        events.filter("change != 0")
        .groupBy("zone", "moment")
        .agg(F.sum("change").alias("change"), F.sum("orders").alias("orders"))
    )
    daily_window = Window.partitionBy(
        "zone", F.expr(f"moment div {_SECONDS_PER_DAY}")
    ).orderBy("moment")
    first_peak = F.min_by("moment", F.struct(-F.col("under_way"), "moment"))
    return (
        deltas.withColumn("under_way", F.sum("change").over(daily_window))
        .groupBy("zone")
        .agg(
            F.sum("orders").alias("n_orders"),
            F.max("under_way").alias("max_under_way"),
            from_epoch_seconds(first_peak).alias("first_peak_dt"),
        )
    )
