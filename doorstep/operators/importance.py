"""Feature importance and sensitivity analysis for the median model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.stats import safe_divide
from doorstep.operators.batches import number_in_sampling_order
from doorstep.operators.model_inputs import FEATURES, HISTORY_FEATURES
from doorstep.operators.scoring import TreeModel
from doorstep.sources.scratch import checkpoint

ASSUMED_LOADS = (1, 2, 4, 8, 16)


def compute_gain_importance(trees: DataFrame, model_name: str = "p50") -> DataFrame:
    """Compute each feature's total training gain and split count in a saved model."""
    splits = trees.filter(F.col("model_name") == model_name).select(
        F.inline(F.arrays_zip("split_feature", "split_gain"))
    )
    all_features = trees.sparkSession.range(len(FEATURES), numPartitions=1).selectExpr(
        "int(id) AS split_feature", "double(NULL) AS split_gain"
    )
    feature_stats = (
        splits.unionByName(all_features)
        .groupBy("split_feature")
        .agg(
            F.expr("nvl(sum(split_gain), 0) AS gain"),
            F.count("split_gain").alias("splits"),
        )
    )
    total_gain = F.sum("gain").over(Window.partitionBy())
    return feature_stats.select(
        F.lit(list(FEATURES))[F.col("split_feature")].alias("feature"),
        "gain",
        "splits",
        F.bround(safe_divide(100 * F.col("gain"), total_gain), 1).alias("gain_pct"),
        F.row_number()
        .over(Window.orderBy(F.desc("gain"), "split_feature"))
        .alias("gain_rank"),
    )


def history_gain_share(importance: DataFrame) -> DataFrame:
    """Return one row with the share of total gain from courier and zone history features."""
    history_gain = F.sum(
        F.when(F.col("feature").isin(*HISTORY_FEATURES), F.col("gain"))
    )
    return importance.agg(
        safe_divide(history_gain, F.sum("gain")).alias("history_gain_share")
    )


def compute_permutation_importance(test_df: DataFrame, model: TreeModel) -> DataFrame:
    """Measure the change in MAE when each feature is taken from the next row in sampling order."""
    test_rows = checkpoint(test_df.select("order_id", "delivery_minutes", *FEATURES))
    row_count = test_rows.count()
    numbered = checkpoint(number_in_sampling_order(test_rows, [], F.lit(row_count)))
    shifted = numbered.select(
        F.pmod(F.col("place") - 1, F.lit(max(row_count, 1))).alias("place"),
        F.struct(*FEATURES).alias("next"),
    )
    predictions = {
        "base": model.predict(),
        **{name: model.predict(**{name: F.col(f"next.{name}")}) for name in FEATURES},
    }
    errors = (
        numbered.join(shifted, "place")
        .select("delivery_minutes", *(p.alias(name) for name, p in predictions.items()))
        .selectExpr(
            *(f"avg(abs(delivery_minutes - {name})) AS {name}" for name in predictions)
        )
    )
    return errors.unpivot("base", list(FEATURES), "feature", "scrambled_mae").select(
        "feature",
        F.col("base").alias("base_mae"),
        "scrambled_mae",
        safe_divide("scrambled_mae", "base").alias("error_ratio"),
    )


def compute_load_sensitivity(features: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the mean prediction per city with courier load set to each of ``ASSUMED_LOADS``."""
    scenarios = features.select(
        "city",
        model.predict().alias("current"),
        *(
            model.predict(courier_load=F.lit(load)).alias(f"load_{load}")
            for load in ASSUMED_LOADS
        ),
    )
    map_entries_sql = ", ".join(f"{load}, avg(load_{load})" for load in ASSUMED_LOADS)
    city_stats = scenarios.groupBy("city").agg(
        F.count("*").alias("n_orders"),
        F.avg("current").alias("current_minutes"),
        F.expr(f"map({map_entries_sql}) AS assumed"),
    )
    return city_stats.select(
        "*", F.explode("assumed").alias("assumed_load", "assumed_minutes")
    ).select("city", "assumed_load", "n_orders", "assumed_minutes", "current_minutes")
