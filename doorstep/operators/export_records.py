"""Parse CSV exports with multiline quoted fields.

A line feed ends a record only after an even number of quotes. That depends on all preceding lines
in the file, so quotes and records are counted with running sums over blocks of lines, and no task
has to process a whole file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators import export_lines
from doorstep.operators.skew import join_lookup, with_running_sums
from doorstep.sources.schemas import ORDER_FIELDS
from doorstep.sources.scratch import materialise

BLOCK_LINES = 10_000


def _with_running_sum(lines: DataFrame, name: str, value: str) -> DataFrame:
    block = F.expr(f"seq div {BLOCK_LINES}")
    return with_running_sums(lines, ["file_name"], block, "seq", {name: F.expr(value)})


def assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into non-empty records with ``file_name``, ``record_no`` and ``line``.

    ``lines`` comes from :mod:`doorstep.sources.text_files`. Record 0 is the header.
    """
    quote_count_sql = """octet_length(line) - octet_length(replace(line, '"'))"""
    flagged = _with_running_sum(
        lines.withColumn("quotes", F.expr(quote_count_sql)), "seen", "quotes"
    ).selectExpr(
        "seq",
        "file_name",
        "(seen - quotes) % 2 = 0 AS starts_record",
        "if(seen % 2 = 0, line, line || line_end) AS text",
    )
    fragments = materialise(flagged.filter("text != ''"))
    return (
        _with_running_sum(fragments, "started", "int(starts_record)")
        .groupBy("file_name", F.expr("started - 1 AS record_no"))
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(seq, text))).text, '') AS line"
            )
        )
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse data records using their file's header and number them across files as ``seq``.

    A rejected record has a ``fault``, and all its order fields are null.
    """
    records = materialise(records)
    files = records.groupBy("file_name").agg(F.max("record_no").alias("key_rows"))
    file_offset = F.sum("key_rows").over(Window.orderBy("file_name")) - F.col(
        "key_rows"
    )
    headers = records.filter("record_no = 0").select(
        "file_name", export_lines.parse_header_layout("line")
    )
    files = files.withColumn("earlier", file_offset).join(headers, "file_name")
    data_records = join_lookup(
        records.filter("record_no > 0"), files, ["file_name"], spread_by=["record_no"]
    )
    validated = export_lines.parse_with_layout(
        data_records, F.when(~F.col("layout.is_complete"), "bad_header")
    )
    return validated.selectExpr(
        "file_name",
        "record_no",
        "earlier + record_no AS seq",
        "nullif(outcome, 'accepted') AS fault",
        *(
            f"if(outcome = 'accepted', try_cast({name} AS {dtype}), NULL) AS {name}"
            for name, dtype in ORDER_FIELDS.items()
        ),
        "line",
    )
