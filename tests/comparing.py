"""Helpers for comparing job output with reference SQL results from DuckDB."""

import math
import uuid
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from doorstep import statements
from tests import brute_force
from tests.made_up import INPUT_TABLES


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        str(round(value, 5) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs have the same rows, in any order and within floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@cache
def _connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(input_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(input_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query. Shared steps are computed once per input directory."""
    connection = _connect_duckdb(input_dir)
    for table, sql in statements.resolve_steps(query_name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {table} AS {sql}")
    return connection.table(table)


def assert_matches_reference(actual: DataFrame, input_dir: str, query_name: str):
    """Assert that ``actual`` has the same columns and rows as the named reference query."""
    expected = run_reference_sql(input_dir, query_name)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def reference_round_matrices(input_dir: str) -> dict[int, brute_force.CostMatrix]:
    """Return the reference cost matrix for every dispatch round that has open orders."""
    pair_columns = "round_id, order_id, delivery_user_id, cost"
    costs = run_reference_sql(input_dir, "round_cost_matrix").select(pair_columns)
    orders = run_reference_sql(input_dir, "open_order_eta").select(
        "round_id, order_id, NULL, NULL"
    )
    fields = ["batch_id", "i", "j", "cost"]
    return brute_force.build_cost_matrices(
        dict(zip(fields, row)) for row in costs.union(orders).fetchall()
    )


def measure_shuffle_write(spark, action) -> tuple[int, int]:
    """Run ``action`` and return the number of shuffle records and bytes it writes."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = list(map(context.statusStore().lastStageAttempt, stage_ids))
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )
