"""Validate CSV export lines against the order schema.

Spark's CSV reader is too permissive for an audit: it repairs stray quotes, accepts numbers such as
``1d`` and supports only one null token. Lines are therefore parsed and validated here
independently, so that a malformed line can never be merged with the next.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.skew import join_lookup
from doorstep.sources.schemas import OPTIONAL_FIELDS, ORDER_FIELDS

# Tokens that represent a missing value in exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

REQUIRED_FIELDS = tuple(name for name in ORDER_FIELDS if name not in OPTIONAL_FIELDS)
FAULTS = ("bad_shape", "bad_number", "no_order_id")
OUTCOMES = ("skipped", *FAULTS, "accepted")

# Possessive quantifiers keep very long fields from backtracking or overflowing the stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def _parse_header_names(header_col: str) -> Column:
    """Return the column names in a header line, or an empty array if it is malformed."""
    fields = _split_fields(F.col(header_col))
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"|"\z', "")
    )
    return F.coalesce(unquoted, F.array())


def _layout(names: Column) -> Column:
    indices = F.transform(
        F.lit(list(ORDER_FIELDS)), lambda name: F.array_position(names, name) - 1
    )
    return F.struct(
        F.size(names).alias("width"),
        indices.cast("array<int>").alias("places"),
        (F.size(F.array_except(F.lit(list(REQUIRED_FIELDS)), names)) == 0).alias(
            "is_complete"
        ),
    ).alias("layout")


def parse_header_layout(header_col: str) -> Column:
    """Parse a header into a ``layout`` struct with the field count and each order field's index."""
    return _layout(_parse_header_names(header_col))


def _is_bad_number(name: str, dtype: str) -> str:
    value = f"try_cast({name} AS {dtype})"
    if dtype == "double":
        return f"{name} NOT RLIKE r'{_DECIMAL}' OR abs({value}) = double('Infinity')"
    return f"{name} NOT RLIKE r'{_INTEGER}' OR ({name} IS NOT NULL AND {value} IS NULL)"


def parse_with_layout(lines: DataFrame, outcome_override: Column) -> DataFrame:
    """Parse each ``line`` into string fields using its ``layout`` and add a validation ``outcome``.

    Missing values become null. A non-null ``outcome_override`` replaces the computed outcome.
    """
    null_tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    fields = {
        name: f"get(fields, layout.places[{idx}])"
        for idx, name in enumerate(ORDER_FIELDS)
    }
    parsed = (
        lines.withColumn("fields", _split_fields(F.col("line")))
        .selectExpr(
            *lines.columns,
            "array_size(fields) AS n_fields",
            *(f"{_unquote_sql(field)} AS {name}" for name, field in fields.items()),
        )
        .selectExpr(
            *lines.columns,
            "n_fields",
            *(
                f"if({name} IN ({null_tokens}), NULL, {name}) AS {name}"
                for name in ORDER_FIELDS
            ),
        )
    )
    bad_number_checks = (
        _is_bad_number(name, dtype)
        for name, dtype in ORDER_FIELDS.items()
        if dtype != "string"
    )
    outcome = (
        F.when(
            F.expr("NOT (n_fields <=> layout.width AND layout.is_complete)"),
            "bad_shape",
        )
        .when(F.expr(" OR ".join(bad_number_checks)), "bad_number")
        .when(F.isnull("order_id"), "no_order_id")
        .otherwise("accepted")
    )
    # The explode blocks predicate pushdown. A pushed-down filter would split the line again for
    # every field it references.
    return parsed.withColumn(
        "outcome", F.explode(F.array(F.coalesce(outcome_override, outcome)))
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Add each file's first non-empty line as ``header`` if it contains a known column name."""
    by_file = lines.filter("line != ''").groupBy("file_name")
    headers = by_file.agg(
        F.min_by("line", "seq").alias("header"), F.count("*").alias("key_rows")
    )
    names = F.transform(
        _parse_header_names("header"), lambda name: F.lower(F.trim(name))
    )
    detected_headers = headers.filter(
        F.arrays_overlap(names, F.lit(list(ORDER_FIELDS)))
    )
    return join_lookup(
        lines,
        detected_headers.select("*", parse_header_layout("header")),
        ["file_name"],
        spread_by=["seq"],
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line with :func:`parse_with_layout`, skipping empty lines and headers.

    Fields are mapped by name if :func:`with_headers` found a header, and otherwise by position in
    the order schema. If the header lacks a required column, every data line is ``bad_shape``.
    """
    line, width = F.col("line"), len(ORDER_FIELDS)
    layout = F.expr(
        f"struct({width} width, array{tuple(range(width))} places, true is_complete)"
    )
    is_skipped = (line == "") | line.startswith("order_id,")
    if "header" in lines.columns:
        layout = F.coalesce("layout", layout)
        is_skipped = is_skipped | (line == F.col("header"))
    return parse_with_layout(
        lines.withColumn("layout", layout), F.when(is_skipped, "skipped")
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted lines cast to the order schema."""
    casts = (
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in ORDER_FIELDS.items()
    )
    return validated.filter("outcome = 'accepted'").selectExpr(
        "seq", "file_name", *casts
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the malformed lines, each with its first validation error as ``fault``."""
    return validated.filter(F.col("outcome").isin(*FAULTS)).selectExpr(
        "seq", "file_name", "line", "outcome AS fault"
    )


def count_outcomes_per_file(validated: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by validation outcome."""
    counts = (
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}") for outcome in OUTCOMES
    )
    return validated.groupBy("file_name").agg(F.count("*").alias("n_lines"), *counts)
