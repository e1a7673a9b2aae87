"""Synthetic test texts, including deliberately malformed ones."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne ru sa te vo pi du ée ña ber ling the on".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Rows = list[tuple[int | None, str | None]]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with enough variety to avoid accidentally repeated sequences."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(random_words(rng, n_words), separators)
    ).strip()


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\v\f\r ",
    "a",
    "  two  spaces   and 1234567 digits ",
    " " * 37 + "x" + " " * 20 + "7",
    "tabs\tand\r\nline ends;\r\n\r\n",
    "<s> <unk> </s> <0x41>",
    "ÉÀß İſ ﬁ e\u0301 no\u00a0break \u2028 \x00 \x85 \ufffd",
    "漢字かな交じり文 🙂👩‍👩‍👧 𝔘",
    "a" * 3_000,
    "again " * 400,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key score spans digest node count key_rows listed figures n_tokens".split()
)


def edge_case_rows(long_words: int = 30_000) -> Rows:
    """Return edge-case, ordinary and very long texts, with null IDs and duplicate IDs and rows."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, 80) for _ in range(8)),
        random_prose(rng, long_words),
    ]
    duplicate_row = (-5, random_prose(rng, 60))
    null_id_rows = [(None, random_prose(rng, 60)), (None, None)]
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (-5, random_prose(rng, 60)),
        *null_id_rows,
    ]


def frame(spark: SparkSession, rows: Rows, columns: str = "doc_id text") -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, with extra columns to test name collisions."""
    schema = pa.schema(zip(columns.split(), [pa.int64(), pa.string()]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (f"'{name}' AS `{name}`" for name in CLASHING_NAMES)
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)
