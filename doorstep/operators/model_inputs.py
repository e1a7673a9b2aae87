"""The eleven features used to predict delivery time."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.draws import is_test_order
from doorstep.functions.times import cyclical_hour_columns, minutes_to_seconds
from doorstep.operators.features import WINDOW_COUNTS, with_window_counts
from doorstep.operators.skew import Lookup, join_lookup, number_rows_globally
from doorstep.sources.scratch import materialise

# The model features, ordered by the feature indices used in saved trees.
FEATURES = (
    "dist_m",
    "demand_density",
    "courier_load",
    "hour_sin",
    "hour_cos",
    "dayofweek",
    "is_weekend",
    "is_rush",
    "city_code",
    "courier_avg_min",
    "zone_avg_min",
)
HISTORY_FEATURES = ("courier_avg_min", "zone_avg_min")
COURIER_FEATURES = ("courier_load", "courier_avg_min")

UNKNOWN_CITY = -1

_MEAN_MINUTES_SQL = "try_divide(sum(seconds), 60 * sum(timed_orders))"


def aggregate_courier_visits(
    orders: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Materialise order counts and total seconds per courier, zone and city in a single pass.

    Each courier serves only a few zones, so the result is much smaller than ``orders``. If
    ``condition`` is given, only the durations of matching rows are summed.
    """
    seconds = minutes_to_seconds(F.col("delivery_minutes"))
    durations = orders.withColumn(
        "seconds", seconds if condition is None else F.when(condition, seconds)
    )
    return materialise(
        durations.groupBy("delivery_user_id", "zone", "city").agg(
            F.expr("count(*) AS n_orders"),
            F.expr("count(seconds) AS timed_orders"),
            F.expr("sum(seconds) AS seconds"),
        )
    )


def _encode_cities(cities: DataFrame) -> DataFrame:
    return number_rows_globally(cities, ["city"]).selectExpr(
        "city", "key_rows", "int(place) AS city_code"
    )


@dataclass(frozen=True)
class History:
    """Historical delivery aggregates by courier, zone and city."""

    couriers: DataFrame
    zones: DataFrame
    cities: DataFrame
    overall: DataFrame

    @classmethod
    def of(cls, orders: DataFrame, condition: Column | None = None) -> "History":
        """Aggregate ``orders``. If ``condition`` is given, the means use only matching rows."""
        return cls.from_visits(aggregate_courier_visits(orders, condition))

    @classmethod
    def of_each(cls, orders: DataFrame, conditions: Mapping[str, Column]) -> "History":
        """Aggregate like :meth:`of` for several ``conditions`` in a single pass.

        Each mean is a struct with one field per condition. A field is null if the courier or zone
        has no durations matching that condition.
        """
        seconds = minutes_to_seconds(F.col("delivery_minutes"))
        durations = orders.withColumns(
            {name: F.when(cond, seconds) for name, cond in conditions.items()}
        )
        visits = durations.groupBy("delivery_user_id", "zone", "city").agg(
            F.expr("count(*) AS n_orders"),
            *(
                F.expr(f"struct(count({name}) AS n, sum({name}) AS s) AS {name}")
                for name in conditions
            ),
        )
        means = (
            f"try_divide(sum({name}.s), 60 * sum({name}.n)) AS {name}"
            for name in conditions
        )
        return cls.from_visits(materialise(visits), f"struct({', '.join(means)})")

    @classmethod
    def from_visits(
        cls, visits: DataFrame, mean_sql: str = _MEAN_MINUTES_SQL
    ) -> "History":
        """Roll up :func:`aggregate_courier_visits` by courier, by zone, by city and overall."""
        mean = F.expr(mean_sql)

        def aggregate_by(key: str, *aggregates: Column) -> DataFrame:
            non_null = visits.filter(f"{key} IS NOT NULL")
            return non_null.groupBy(key).agg(
                F.expr("sum(n_orders) AS key_rows"), *aggregates
            )

        return cls(
            couriers=aggregate_by("delivery_user_id", mean.alias("courier_avg_min")),
            zones=aggregate_by(
                "zone",
                mean.alias("zone_avg_min"),
                F.expr("sum(n_orders) AS zone_orders"),
            ),
            cities=_encode_cities(aggregate_by("city")),
            overall=visits.agg(mean.alias("avg_minutes")),
        )

    @classmethod
    def from_means(cls, means: DataFrame) -> "History":
        """Load a stored table of ``n_orders`` and ``avg_minutes`` per ``kind`` and ``member``."""

        def select_kind(kind: str, *columns: str) -> DataFrame:
            return means.filter(F.col("kind") == kind).selectExpr(
                *columns, "n_orders AS key_rows"
            )

        courier_id_sql = "try_cast(member AS bigint)"
        zone_orders_sql = "n_orders AS zone_orders"
        return cls(
            couriers=select_kind(
                "courier",
                f"{courier_id_sql} delivery_user_id",
                "avg_minutes courier_avg_min",
            ),
            zones=select_kind(
                "zone", "member AS zone", "avg_minutes AS zone_avg_min", zone_orders_sql
            ),
            cities=_encode_cities(select_kind("city", "member AS city")),
            overall=select_kind("all", "avg_minutes").drop("key_rows"),
        )

    def with_courier_mean(
        self, df: DataFrame, spread_by: str = "order_id"
    ) -> DataFrame:
        """Add ``courier_avg_min``, using the overall mean for null or unknown couriers."""
        joined = join_lookup(
            df, self.couriers, ["delivery_user_id"], spread_by=[spread_by]
        )
        return self._or_overall(joined, "courier_avg_min")

    def with_zone_mean(self, df: DataFrame, spread_by: str = "order_id") -> DataFrame:
        """Add ``zone_avg_min``, using the overall mean for null or unknown zones."""
        joined = join_lookup(
            df, self.zones.drop("zone_orders"), ["zone"], spread_by=[spread_by]
        )
        return self._or_overall(joined, "zone_avg_min")

    def with_load_and_mean(
        self,
        orders: DataFrame,
        among: DataFrame,
        count_col: str,
        is_subset: bool = True,
    ) -> DataFrame:
        """Add a window count and the historical mean for the same key, in at most one shuffle.

        If the means are too large to broadcast, they are joined to the window aggregates rather
        than directly to the orders.
        """
        key = WINDOW_COUNTS[count_col]
        is_zone = key == "zone"
        means = Lookup.measure(self.zones if is_zone else self.couriers)
        if means.is_small or count_col in orders.columns:
            with_counts = with_window_counts(orders, [count_col], among, is_subset)
            joined = means.join(with_counts, [key], ["order_id"])
        else:
            # Wrap the join key in a struct so that null time windows also match.
            window_key = F.struct("time_window").alias("slot")
            count_exprs = F.expr("count(*) AS key_rows"), F.expr(
                "nullifzero(count(time_window))"
            )
            windows = (
                among.filter(f"{key} IS NOT NULL")
                .groupBy(key, window_key)
                .agg(*count_exprs)
            )
            windows = means.join(
                windows.toDF(key, "slot", "key_rows", count_col), [key], ["slot"]
            )
            joined = join_lookup(
                orders.select("*", window_key), windows, [key, "slot"]
            ).drop("slot")
        return self._or_overall(
            joined, "zone_avg_min" if is_zone else "courier_avg_min"
        )

    def with_codes(self, orders: DataFrame) -> DataFrame:
        """Add the numeric encodings of city and hour."""
        encoded = join_lookup(orders, self.cities, ["city"]).fillna(
            UNKNOWN_CITY, ["city_code"]
        )
        return encoded.withColumns(cyclical_hour_columns(F.col("hour")))

    def _or_overall(self, df: DataFrame, mean_col: str) -> DataFrame:
        return df.withColumn(mean_col, F.coalesce(mean_col, self.overall.scalar()))


def with_model_features(
    orders: DataFrame, history: History, among: DataFrame | None = None
) -> DataFrame:
    """Add the remaining model features to orders that already have location and time features.

    If ``orders`` is a subset of the orders used for density and load, pass the full set as ``among``.
    """
    df = history.with_codes(orders)
    is_subset = among is not None
    for count_col in WINDOW_COUNTS:
        df = history.with_load_and_mean(
            df, among if is_subset else orders, count_col, is_subset
        )
    return df


def with_train_test_split(orders: DataFrame) -> DataFrame:
    """Add ``is_test``, which is true for the 20% of orders in the holdout set."""
    return orders.withColumn("is_test", is_test_order(F.col("order_id")))


def model_frame(features: DataFrame, is_test: Column | None = None) -> DataFrame:
    """Build training and evaluation features, excluding test durations to avoid target leakage."""
    split = (
        with_train_test_split(features)
        if is_test is None
        else features.withColumn("is_test", is_test)
    )
    return with_model_features(split, History.of(split, ~F.col("is_test")))


def build_fold_frames(
    features: DataFrame, fold: Column, n_folds: int
) -> list[DataFrame]:
    """Return the :func:`model_frame` label and features with each fold held out in turn.

    Only the historical mean features vary by fold, so all folds share one materialised table.
    """
    split = features.withColumn("fold", fold)
    train_filters = {
        f"without_{fold_index}": F.col("fold") != fold_index
        for fold_index in range(n_folds)
    }
    history = History.of_each(split, train_filters)
    df = with_model_features(split, history)
    materialised = materialise(
        df.select("order_id", "fold", "delivery_minutes", *FEATURES)
    )
    overall_means = history.overall.first().avg_minutes

    def build_fold_frame(name: str) -> DataFrame:
        fallback = F.lit(overall_means[name]).cast("double")
        means = {
            mean_col: F.coalesce(f"{mean_col}.{name}", fallback)
            for mean_col in HISTORY_FEATURES
        }
        return materialised.withColumns(
            {"is_test": ~train_filters[name], **means}
        ).drop("fold")

    return list(map(build_fold_frame, train_filters))


def build_scoring_frame(features: DataFrame) -> DataFrame:
    """Build features for dispatch, which can use the full delivery history."""
    return with_model_features(features, History.of(features))
