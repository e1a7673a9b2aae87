"""Tests for importing CSV export files and text models from tables and directories.

All files are synthetic, and many are deliberately malformed.
"""

import csv
import random
import re

import pyarrow.parquet as pq
import pytest

from doorstep.errors import DoorstepError, MissingColumnError
from doorstep.operators import export_records
from doorstep.operators.export_lines import MISSING_TOKENS, REQUIRED_FIELDS
from doorstep.operators.importance import compute_gain_importance
from doorstep.plans import importing
from doorstep.plans.cleaning import jobs
from doorstep.sources.inputs import read_input
from doorstep.sources.schemas import ORDER_FIELDS
from doorstep.sources.store import Store
from tests.comparing import assert_same_rows
from tests.made_up import format_csv_line, make_raw_order, write_tables

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",]*'
_NUMERIC_TYPE_SPECS = {
    "bigint": (r"[+-]?[0-9]+", int, 2**63),
    "int": (r"[+-]?[0-9]+", int, 2**31),
    "double": (r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", float, 2**1024),
}


def _parse_csv_records(content: str) -> list[list[str]]:
    """Parse CSV text character by character into unquoted fields; a malformed record yields []."""
    raw_records, in_quotes = [""], False
    for char in content.removeprefix("\ufeff"):
        in_quotes ^= char == '"'
        if char == "\n" and not in_quotes:
            raw_records[-1:] = [raw_records[-1].removesuffix("\r"), ""]
        else:
            raw_records[-1] += char
    rows = (
        re.findall(f"({_CSV_FIELD_PATTERN}),", f"{text},")
        * bool(re.fullmatch(f"(?:({_CSV_FIELD_PATTERN}),)*", f"{text},"))
        for text in filter(None, raw_records)
    )
    return [
        [field[1:-1].replace('""', '"') if field[:1] == '"' else field for field in row]
        for row in rows
    ]


def _validate_record(header: list[str], fields: list[str]) -> str | list:
    if not set(REQUIRED_FIELDS) <= set(header):
        return "bad_header"
    if len(fields) != len(header):
        return "bad_shape"
    values = []
    for name, data_type in ORDER_FIELDS.items():
        text = fields[header.index(name)] if name in header else ""
        values.append(None if text in MISSING_TOKENS else text)
        if data_type in _NUMERIC_TYPE_SPECS and values[-1]:
            pattern, convert, limit = _NUMERIC_TYPE_SPECS[data_type]
            if not re.fullmatch(pattern, text) or not -limit <= convert(text) < limit:
                return "bad_number"
            values[-1] = convert(text)
    return "no_order_id" if values[0] is None else values


def _build_expected_rows(files: dict[str, str]) -> list[tuple]:
    rows = []
    for name in sorted(files):
        header, *records = _parse_csv_records(files[name]) or [[]]
        for record_no, outcome in enumerate(
            (_validate_record(header, fields) for fields in records), start=1
        ):
            values = (
                [outcome, *[None] * 15]
                if isinstance(outcome, str)
                else [None, *outcome]
            )
            rows.append((name, record_no, len(rows) + 1, *values))
    return rows


@pytest.fixture(scope="module")
def files(sample_dir) -> dict[str, str]:
    """Return the sample exports plus randomly truncated ones, keyed by file name."""
    sample_rows = pq.read_table(f"{sample_dir}/export_files.parquet").to_pylist()
    rng = random.Random(1)
    header = ",".join(ORDER_FIELDS)
    lines = [
        format_csv_line(make_raw_order(1, typecode=code), quoting=csv.QUOTE_ALL)
        for code in ["a\r\n\nb", '"']
    ]
    content = "\r\n".join(
        ["\ufeff", header, *lines, "", header, 'stray"', 'quotes"', *lines]
    )
    truncated_files = {
        f"cut_{k}.csv": content[: rng.randrange(len(content))] for k in range(20)
    }
    truncated_files["Open.csv"] = f"{header}\n{format_csv_line(make_raw_order(2))}\r"
    return {row["file_name"]: row["content"] for row in sample_rows} | truncated_files


def test_import_from_table_matches_reference_parser(
    spark, tmp_path, files, monkeypatch
):
    monkeypatch.setattr(export_records, "BLOCK_LINES", 3)
    rows = [{"file_name": name, "content": content} for name, content in files.items()]
    input_dir = write_tables(tmp_path / "in", export_files=rows)
    output_dir = str(tmp_path / "out")
    expected = _build_expected_rows(files)
    assert_same_rows(
        importing.import_export_files(spark, input_dir, output_dir), expected
    )
    accepted = [(row[2], *row[4:]) for row in expected if not row[3]]
    assert_same_rows(read_input(spark, output_dir, "raw_deliveries"), accepted)
    quarantine_df = Store(spark, output_dir).read("quarantine/records").drop("text")
    assert_same_rows(quarantine_df, [(*row[:2], row[3]) for row in expected if row[3]])


def test_import_from_directory_matches_reference_parser(
    spark, tmp_path, files, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "exports").mkdir()
    for name, content in files.items():
        (tmp_path / "exports" / name).write_bytes(content.encode())
    assert_same_rows(
        importing.import_export_files(spark, str(tmp_path)), _build_expected_rows(files)
    )


def test_import_maps_columns_by_header(spark, tmp_path):
    row = make_raw_order(3, from_city_name="上海市", remark="ignored")
    header = sorted([*row, "aoi_id", "from_dipan_id", "typecode"])
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header)
        writer.writeheader()
        writer.writerow(row)
    importing.import_exports(spark, str(tmp_path / "export.csv"), str(tmp_path / "in"))
    clean_df = jobs.clean_orders(spark, str(tmp_path / "in"))
    actual_df = clean_df.select("order_id", "city", "poi_lat", "delivery_minutes")
    assert_same_rows(actual_df, [(3, "Shanghai", 400.0, 30.0)])


def test_import_raises_on_missing_timestamp_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("order_id,ds\n1,301\n")
    with pytest.raises(MissingColumnError, match="receipt_time"):
        importing.import_exports(
            spark, str(tmp_path / "export.csv"), str(tmp_path / "in")
        )


_TEXT_MODEL = """tree
version=v4
objective=quantile
feature_names=hour_sin courier_avg_min dist_m

Tree=0
num_leaves=4
split_feature=1 2 0
split_gain=5.5 2 1
threshold=61.5 1e+300 -0.25
decision_type=2 8 2
left_child=1 -1 -2
right_child=2 -3 -4
leaf_value=90.5 93 -1.25 7
is_linear=0
shrinkage=1


Tree=1
num_leaves=1
split_feature=
split_gain=
threshold=
decision_type=
left_child=
right_child=
leaf_value=0.5


end of trees

feature_importances:
threshold=1
is_linear=1
"""
_SPLITS = [
    [9, 0, 3],
    [61.5, 1e300, -0.25],
    [True, False, False],
    [1, -1, -2],
    [2, -3, -4],
]
_EXPECTED_TREES = [
    (*_SPLITS, [5.5, 2.0, 1.0], [90.5, 93.0, -1.25, 7.0]),
    (*[[]] * 6, [0.5]),
]


def test_imports_text_models_into_model_table(spark, tmp_path):
    (models_dir := tmp_path / "models").mkdir()
    for name in ("p10", "p50"):
        (models_dir / f"eta_{name}.txt").write_text(_TEXT_MODEL)
    with pytest.raises(DoorstepError, match="one usable model per quantile"):
        importing.import_models(spark, str(models_dir), str(tmp_path / "in"))
    (models_dir / "eta_p90.txt").write_text(_TEXT_MODEL)
    importing.import_models(spark, str(models_dir), str(tmp_path / "in"))
    trees_df = read_input(spark, str(tmp_path / "in"), "eta_trees")
    assert trees_df.select("tree_id").distinct().count() == 6
    assert_same_rows(
        trees_df.filter("model_name = 'p50'").drop("tree_id", "model_name"),
        _EXPECTED_TREES,
    )
    assert importing.import_eta_models(spark, str(tmp_path)).count() == 6


def test_invalid_and_unsupported_models_are_quarantined(spark, tmp_path):
    expected_errors = {
        "": "incomplete",
        _TEXT_MODEL.replace("end of trees", "end of tre").replace(
            "dist_m", "x"
        ): "incomplete",
        _TEXT_MODEL.replace("dist_m", "Dist_m").replace(
            "=2 8", "=1 8"
        ): "unknown_feature",
        _TEXT_MODEL.replace("=2 8", "=2 6"): "unsupported",
        _TEXT_MODEL.replace("is_linear=0", "is_linear=1"): "unsupported",
    }
    contents = [_TEXT_MODEL.replace("\n", "\r\n"), *expected_errors]
    rows = [
        {"file_id": k, "model_name": "p50", "content": text}
        for k, text in enumerate(contents)
    ]
    input_dir = write_tables(tmp_path / "in", model_files=rows)
    output_dir = str(tmp_path / "out")
    expected = [
        (0, "p50", tree_no, None, *tree) for tree_no, tree in enumerate(_EXPECTED_TREES)
    ]
    expected += [
        (k, "p50", None, error, *[None] * 7)
        for k, error in enumerate(expected_errors.values(), 1)
    ]
    assert_same_rows(
        importing.import_eta_models(spark, input_dir, output_dir), expected
    )
    store = Store(spark, output_dir)
    assert (
        dict(store.read("quarantine/models").select("content", "fault").collect())
        == expected_errors
    )
    importance_df = compute_gain_importance(
        store.read(importing.IMPORTED_TREES_TABLE).filter("file_id = 0")
    )
    assert importance_df.first().feature == "courier_avg_min"


def test_importing_empty_tables_returns_no_rows(spark, empty_dir):
    assert importing.import_export_files(spark, empty_dir).isEmpty()
    assert importing.import_eta_models(spark, empty_dir).isEmpty()
