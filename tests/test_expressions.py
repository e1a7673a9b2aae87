"""Edge case tests for timestamp, grid cell and sampling expressions."""

import hashlib
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from doorstep.functions import draws, grid, times
from tests.comparing import collect_rows


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a column expression over values of a given data type."""

    def evaluate(expression, data_type: str, values) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            result for (result,) in collect_rows(df.select(expression(F.col("value"))))
        ]

    return evaluate


def test_timestamps_parse_without_leading_zeros(apply):
    inputs = ["03-08 07:01:05", "3-8 7:1:5"]
    assert (
        apply(times.parse_export_time, "string", inputs)
        == [datetime(2022, 3, 8, 7, 1, 5)] * 2
    )


def test_invalid_and_malformed_timestamps_parse_to_null(apply):
    # Synthetic timestamps, deliberately invalid.
    inputs = [
        None,
        "",
        "xx",
        "02-29 10:00:00",
        "04-31 10:00:00",
        "00-10 10:00:00",
        "13-01 1:1:1",
    ]
    inputs += [
        "03-08 24:00:00",
        "03-08 10:60:00",
        "03-08 10:00:60",
        "03-08 10:00",
        "03-08T10:00:00",
    ]
    inputs += [
        "03-08 10:00:00\n",
        "03-08  10:00:00",
        "03-08 10:00:00.5",
        "０3-08 10:00:00",
    ]
    assert set(apply(times.parse_export_time, "string", inputs)) == {None}


def test_leap_day_parses_in_leap_year(apply):
    parsed = apply(
        lambda col: times.parse_export_time(col, 2024), "string", ["2-29 0:0:0"]
    )
    assert parsed == [datetime(2024, 2, 29)]


def test_quarter_hour_start_is_inclusive(apply):
    timestamps = ["03-13 02:00:00", "03-13 02:14:59", "03-13 02:15:00"]
    starts = apply(
        lambda col: times.floor_to_quarter_hour(times.parse_export_time(col)),
        "string",
        timestamps,
    )
    assert starts == [datetime(2022, 3, 13, 2, minute) for minute in (0, 0, 15)]


def test_calendar_columns_use_monday_start_and_exact_rush_hour_boundaries(apply):
    def extract_calendar_features(col):
        columns = times.calendar_columns(times.parse_export_time(col))
        return F.array(columns["dayofweek"], columns["is_weekend"], columns["is_rush"])

    expected = {
        "03-07 10:59:59": [0, 0, 0],
        "03-11 11:00:00": [4, 0, 1],
        "03-12 14:00:00": [5, 1, 0],
        "03-13 19:59:59": [6, 1, 1],
        None: [None, None, None],
    }
    assert apply(extract_calendar_features, "string", expected) == list(
        expected.values()
    )


def test_cell_indices_round_towards_negative_infinity(apply):
    metres = [0.0, -0.0, -0.1, 699.9, 700.0, -7581140.0, None]
    cells = apply(lambda lat: grid.cell_of(F.lit(1400.0), lat), "double", metres)
    assert cells == ["0_2", "0_2", "-1_2", "0_2", "1_2", "-10831_2", None]


def test_zone_names_parse_into_indices(apply):
    indices = apply(
        lambda z: F.array(*grid.parse_zone_indices(z).values()),
        "string",
        ["-3_12", "a_b"],
    )
    assert indices == [[-3, 12], [None, None]]


def test_non_finite_values_become_null(apply):
    assert apply(grid.finite, "double", [-1.5, nan, inf, -inf]) == [
        -1.5,
        None,
        None,
        None,
    ]


def test_split_bucket_uses_md5_of_order_id(apply):
    ids = [0, 17, -17, 2**63 - 1]
    expected = [
        int(hashlib.md5(str(k).encode()).hexdigest()[:8], 16) % 100 for k in ids
    ]
    assert apply(draws.split_bucket, "bigint", ids) == expected
