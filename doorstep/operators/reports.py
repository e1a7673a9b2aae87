"""Build long-format reports, so that results with different schemas can share one table."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_metrics(
    df: DataFrame, section: str, subject_col: str | None = None
) -> DataFrame:
    """Unpivot ``df`` into one ``(section, subject, metric, value)`` row per metric value.

    If ``df`` has several rows, ``subject_col`` names the column that identifies each of them.
    """
    metrics = [name for name in df.columns if name != subject_col]
    wide_df = df.selectExpr(
        f"string({subject_col or 'NULL'}) AS subject",
        *(f"double({m}) AS {m}" for m in metrics),
    )
    long_df = wide_df.unpivot("subject", metrics, "metric", "value")
    return long_df.select(F.lit(section).alias("section"), "*")
