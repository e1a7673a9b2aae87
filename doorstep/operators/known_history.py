"""Point-in-time courier and zone features as of each order's receipt time.

Orders are pre-aggregated per key and second. Running sums, computed in daily blocks, then give the
features for all orders at once, without a range join and without any task sorting a whole hot key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.times import floor_to_quarter_hour, minutes_to_seconds
from doorstep.operators.skew import join_lookup, with_running_sums

_SCOPES = {"by_courier": ["delivery_user_id"], "by_zone": ["zone"], "by_all": []}


def _with_point_in_time_stats(
    df: DataFrame, orders: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Add a struct ``name`` with ``orders`` statistics per ``keys`` as of each row's receipt time.

    ``signed`` and ``mean`` are the count and mean duration of deliveries completed before that
    time. ``received`` counts the orders in the 15-minute window up to and including that time.
    """
    valid_orders = orders.dropna(subset=["receipt_dt", *keys]).withColumn(
        "seconds", minutes_to_seconds(F.col("delivery_minutes"))
    )
    events = valid_orders.selectExpr(
        *keys,
        """stack(2, receipt_dt, 1, 0, 0L, sign_dt, 0, 1, seconds)
               AS (moment, key_rows, signed, seconds)""",
    )
    event_totals = events.groupBy(*keys, "moment").agg(
        *(F.sum(metric).alias(metric) for metric in ("key_rows", "signed", "seconds"))
    )
    sum_cols = {"all_signed": F.col("signed"), "all_seconds": F.col("seconds")}
    day = F.to_date("moment")
    event_time = F.col("moment")
    window_spec = Window.partitionBy(*keys, floor_to_quarter_hour(event_time)).orderBy(
        event_time
    )
    stats = F.struct(
        F.expr("all_signed - signed AS signed"),
        F.expr("try_divide(all_seconds - seconds, 60 * (all_signed - signed)) AS mean"),
        F.sum("key_rows").over(window_spec).alias("received"),
    )
    receipts = with_running_sums(event_totals, keys, day, "moment", sum_cols).filter(
        "key_rows > 0"
    )
    lookup = receipts.select(
        *keys, event_time.alias("receipt_dt"), "key_rows", stats.alias(name)
    )
    return join_lookup(df, lookup, [*keys, "receipt_dt"])


def known_history(orders: DataFrame) -> DataFrame:
    """Compute each order's history features and window counts without leaking future data.

    A courier or zone with no prior deliveries falls back to the mean of all prior deliveries.
    ``orders`` is scanned several times, so it should be materialised.
    """
    enriched = orders
    for name, keys in _SCOPES.items():
        enriched = _with_point_in_time_stats(enriched, orders, keys, name)
    return enriched.selectExpr(
        "order_id",
        "receipt_dt",
        "nvl(by_courier.signed, 0) AS courier_orders",
        "nvl(by_courier.mean, by_all.mean) AS courier_avg_min",
        "nvl(by_zone.signed, 0) AS zone_orders",
        "nvl(by_zone.mean, by_all.mean) AS zone_avg_min",
        "by_courier.received AS load_so_far",
        "by_zone.received AS density_so_far",
    )
