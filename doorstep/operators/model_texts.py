"""Parse and validate models saved in LightGBM's text format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.model_inputs import FEATURES
from doorstep.sources.schemas import TABLE_SCHEMAS

TREE_ARRAY_FIELDS = {
    name: dtype
    for name, dtype in TABLE_SCHEMAS["eta_trees"].items()
    if dtype.startswith("array")
}

# Make ^ and $ match per line, with line feed as the only line terminator.
_MULTILINE_FLAGS = "(?md)"
_END_OF_TREES_PATTERN = f"{_MULTILINE_FLAGS}^end of trees$"

# LightGBM decision_type codes: missing values go right, go left, or are treated as zero.
_NULL_RIGHT = 8
_NULL_LEFT = 10
_NULL_AS_ZERO = (0, 2)


def _split_tokens(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _extract_array(text_col: str, key: str, dtype: str = "array<string>") -> Column:
    return _split_tokens(
        F.regexp_extract(text_col, f"{_MULTILINE_FLAGS}^{key}=(.*)", 1)
    ).cast(dtype)


def _rejection_reason() -> Column:
    decision_lines = F.regexp_extract_all(
        "body", F.lit(f"{_MULTILINE_FLAGS}^decision_type=(.*)")
    )
    decision_types = _split_tokens(F.array_join(decision_lines, " ")).try_cast(
        "array<int>"
    )
    unsupported_types = F.array_except(
        decision_types, F.lit([_NULL_RIGHT, _NULL_LEFT, *_NULL_AS_ZERO])
    )
    is_linear = F.col("body").rlike(f"{_MULTILINE_FLAGS}^is_linear=1$")
    return (
        F.when(~F.col("content").rlike(_END_OF_TREES_PATTERN), "incomplete")
        .when(
            F.size(F.array_except("names", F.lit(list(FEATURES)))) > 0,
            "unknown_feature",
        )
        .when(is_linear | (F.size(unsupported_types) > 0), "unsupported")
    )


def parse_models(files: DataFrame) -> DataFrame:
    """Parse model files into one row per tree.

    Rows contain ``file_id``, ``model_name``, ``tree_no``, ``fault`` and :data:`TREE_ARRAY_FIELDS`.
    Feature indices are remapped from the file's order to that of :data:`FEATURES`.

    A file that would be scored incorrectly yields a single row with the rejection reason in
    ``fault``. This applies if it is truncated, references an unknown feature, or uses linear
    leaves, categorical splits or zero-as-missing handling.
    """
    validated = (
        files.withColumn("content", F.replace("content", F.lit("\r\n"), F.lit("\n")))
        .withColumn("body", F.split("content", _END_OF_TREES_PATTERN, 2)[0])
        .withColumn("names", _extract_array("content", "feature_names"))
        .withColumn("fault", _rejection_reason())
    )
    feature_indices = F.transform(
        "names", lambda name: F.array_position(F.lit(list(FEATURES)), name) - 1
    )
    tree_sections = F.filter(
        F.split("body", f"{_MULTILINE_FLAGS}^Tree="), lambda _, index: index > 0
    )
    trees = validated.withColumn("numbers", feature_indices.cast("array<int>")).select(
        "file_id",
        "model_name",
        "fault",
        "numbers",
        F.explode_outer(F.when(F.isnull("fault"), tree_sections)).alias("tree"),
    )

    def is_default_left(decision_type: Column, threshold: Column) -> Column:
        return F.when(decision_type.isin(*_NULL_AS_ZERO), threshold >= 0).otherwise(
            decision_type == _NULL_LEFT
        )

    arrays = {
        name: _extract_array("tree", name, dtype)
        for name, dtype in TREE_ARRAY_FIELDS.items()
    }
    arrays["split_feature"] = F.transform(
        arrays["split_feature"], lambda index: F.col("numbers")[index]
    )
    decision_types = _extract_array("tree", "decision_type", "array<int>")
    arrays["missing_left"] = F.zip_with(
        decision_types, arrays["threshold"], is_default_left
    )
    return trees.select(
        "file_id",
        "model_name",
        F.substring_index("tree", "\n", 1).cast("int").alias("tree_no"),
        "fault",
        *(column.alias(name) for name, column in arrays.items()),
    )


def to_model_table(parsed: DataFrame) -> DataFrame:
    """Return the valid trees in the schema used for scoring, each with its ``file_id``."""
    tree_id = F.xxhash64("file_id", "tree_no").alias("tree_id")
    return parsed.filter("fault IS NULL").select(
        "file_id", tree_id, "model_name", *TREE_ARRAY_FIELDS
    )
