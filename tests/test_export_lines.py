"""Tests for validating CSV lines and reading exports from text files.

All lines are synthetic, and many are deliberately malformed.
"""

import csv

import pytest

from doorstep.operators import export_lines
from doorstep.plans.cleaning import jobs
from doorstep.sources.schemas import ORDER_FIELDS
from doorstep.sources.text_files import read_export_lines
from tests.comparing import assert_same_rows
from tests.made_up import format_csv_line, make_raw_order, write_tables


@pytest.fixture
def judge(table):
    """Return a function that validates text lines as a single export file."""

    def validate(lines):
        rows = [
            {"seq": k, "file_name": "a", "line": line} for k, line in enumerate(lines)
        ]
        return export_lines.validate_lines(table("export_lines", rows))

    return validate


def _make_export_line(**overrides) -> str:
    return format_csv_line(make_raw_order(1) | overrides)


def test_lines_are_classified_by_first_matching_rule(judge):
    expected = {
        "": "skipped",
        ",".join(ORDER_FIELDS): "skipped",
        "order_id,and then anything": "skipped",
        "   ": "bad_shape",
        _make_export_line() + ",": "bad_shape",
        _make_export_line(typecode="x").replace(",x,", ',a"b,'): "bad_shape",
        _make_export_line(typecode="x").replace(",x,", ',"a"b,'): "bad_shape",
        _make_export_line(typecode="x").replace(",x,", ',"a"",'): "bad_shape",
        _make_export_line(typecode="x", order_id="?").replace(
            ",x,", ', "a",'
        ): "bad_shape",
        _make_export_line(order_id=2**63): "bad_number",
        _make_export_line(order_id="1.0"): "bad_number",
        _make_export_line(order_id=" 1"): "bad_number",
        _make_export_line(order_id="١"): "bad_number",
        _make_export_line(order_id=None, ds=2**31): "bad_number",
        **{
            _make_export_line(poi_lng=text): "bad_number"
            for text in ["1e999", "inf", "1d", "0x1", ".5", "na"]
        },
        _make_export_line(order_id="NULL"): "no_order_id",
        _make_export_line(order_id=-(2**63), ds="+007", poi_lng="-1.5E+3"): "accepted",
        _make_export_line(typecode='",' * 20_000): "accepted",
    }
    assert dict(judge(expected).select("line", "outcome").collect()) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_rows_round_trip_with_every_null_token(judge, quoting):
    row = make_raw_order(
        5, from_city_name=" 北港市", typecode='a "b", c', aoi_id="none", ds=None
    )
    lines = [
        format_csv_line(row, token, quoting) for token in export_lines.MISSING_TOKENS
    ]
    parsed_df = export_lines.accepted_rows(judge(lines)).drop("seq", "file_name")
    assert_same_rows(parsed_df, [tuple(map(row.get, ORDER_FIELDS))] * len(lines))


def test_line_numbers_are_consecutive_across_files_and_partitions(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "b.csv").write_text("".join(f"{k}\r\n" for k in range(900, 910)))
    (tmp_path / "a.csv").write_text("".join(f"{k}\n" for k in range(900)))
    lines_df = read_export_lines(spark, str(tmp_path)).select("seq", "line")
    assert_same_rows(lines_df, [(k, str(k)) for k in range(910)])


def test_csv_cleaning_quarantines_invalid_lines_before_deduplication(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    (tmp_path / "in/exports").mkdir()
    lines = [
        ",".join(ORDER_FIELDS),
        _make_export_line(ds="?"),
        _make_export_line(delivery_user_id=2),
        _make_export_line(),
    ]
    (tmp_path / "in/exports/a.csv").write_text("\n".join(lines))
    clean_df = jobs.clean_order_files(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(clean_df.select("order_id", "delivery_user_id"), [(1, 2)])
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine/lines/version_1"))
    assert_same_rows(
        quarantine_df.select("seq", "line", "fault"), [(1, lines[1], "bad_number")]
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    header = ",".join(ORDER_FIELDS)
    (exports_dir := tmp_path / "in/exports").mkdir()
    (exports_dir / "a.csv").write_text(_make_export_line())
    (exports_dir / "b.csv").write_text(
        f"\n{header.replace('lng,poi_lat', 'lat,poi_lng')}\n{_make_export_line()}"
    )
    (exports_dir / "c.csv").write_text(f"{header.upper()}\n{_make_export_line()}")
    orders_df = jobs.read_order_files(spark, input_dir).select(
        "seq", "poi_lng", "poi_lat"
    )
    assert_same_rows(orders_df, [(0, 300.0, 400.0), (3, 400.0, 300.0)])
