"""Tests that benchmark contamination is detected at the target recall with no false positives."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import decontamination, jobs
from doorstep.llm.kernels import cgk
from tests.comparing import assert_same_rows
from tests.llm.corpus import edge_case_rows, random_prose

ITEM_COLUMNS = "item_id text"


def _substring_edit_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text``, using full DP."""
    text_bytes = np.frombuffer(text, np.uint8)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for byte in item:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_bytes != byte))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def _normalise(text: str) -> bytes:
    return re.sub(rb"[^0-9a-z\x80-\xff]+", b" ", text.lower().encode())


def _apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for position in sorted(rng.sample(range(len(text)), n_edits), reverse=True):
        replacement, n_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
        text = text[:position] + replacement + text[position + n_deleted :]
    return text


def _collect_matches(df) -> set[tuple]:
    return {(row.doc_id, *match) for row in df.collect() for match in row.matches}


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    item, text = item.encode(), text.encode()
    assert cgk.edit_distance_within(item, text) == _substring_edit_distance(item, text)


def test_meets_target_recall_without_false_positives(frame):
    rng = random.Random(14)
    items = [random_prose(rng, rng.choice([3, 6, 12, 25, 50])) for _ in range(12)]
    rows = []
    for doc_id, item in enumerate(rng.choices(items, k=200)):
        edited = _apply_random_edits(rng, item, rng.randint(0, len(item) * 13 // 100))
        rows.append(
            (
                doc_id,
                f"{random_prose(rng, rng.randrange(20))} {edited} {random_prose(rng, 10)}",
            )
        )
    expected = set()
    for item_id, item in enumerate(_normalise(item).strip() for item in items):
        distances = (
            (doc_id, _substring_edit_distance(item, _normalise(text)))
            for doc_id, text in rows
        )
        expected |= {
            (doc_id, item_id, dist)
            for doc_id, dist in distances
            if dist <= len(item) // 10
        }
    benchmark = frame(list(enumerate(items)), ITEM_COLUMNS)
    actual = _collect_matches(
        decontamination.find_contamination(frame(rows), benchmark)
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 100


def test_scans_fill_key_budget_and_cover_each_item_once(monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_KEYS", 100_000)
    rng = random.Random(23)
    items = [
        (item_id, random_prose(rng, rng.choice([4, 30]))) for item_id in range(500)
    ]
    scans = list(decontamination.plan_scans(items, decontamination.MatchTolerance()))
    assert sorted(
        item_id for scan in scans for ids, _ in scan for item_id in ids
    ) == list(range(500))

    def count_computed_keys(index: cgk.WindowIndex) -> int:
        n_windows = sum(len(item) - index.reach + 1 for item in index.items)
        return n_windows * len(index.walks) * cgk.TABLES_PER_WALK

    *full_sizes, last_size = (
        sum(count_computed_keys(index) for _, index in scan) for scan in scans
    )
    assert (
        full_sizes
        and all(100_000 <= size < 110_000 for size in full_sizes)
        and last_size < 110_000
    )
    assert all(
        len(index.keys) <= count_computed_keys(index)
        for scan in scans
        for _, index in scan
    )


@pytest.mark.parametrize("lowered", [None, "BLOCK_BYTES", "SCAN_KEYS"])
def test_finds_exact_match_at_every_offset(frame, monkeypatch, lowered):
    if lowered:
        monkeypatch.setattr(decontamination, lowered, 60)
    rng = random.Random(15)
    items = [
        "".join(rng.choices("abcdefgh", k=length))
        for length in (12, 22, 23, 46, 47, 300)
    ]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(17)]
    rows = [
        (doc_id, "z" * offset + items[item_id])
        for doc_id, (item_id, offset) in enumerate(cases)
    ]
    result = decontamination.find_contamination(
        frame(rows), frame(list(enumerate(items)), ITEM_COLUMNS)
    )
    assert _collect_matches(result) == {
        (doc_id, item_id, 0) for doc_id, (item_id, _) in enumerate(cases)
    }


def test_handles_edge_case_documents_and_benchmark_items(frame):
    rng = random.Random(16)
    item = random_prose(rng, 20)
    clean = edge_case_rows()
    noisy_item = item.upper().replace(" ", "!!\n")
    leaks = [
        (None, item),
        (-5, noisy_item),
        (-5, noisy_item),
        (99, f"{random_prose(rng, 50_000)} {item}"),
    ]
    benchmark = frame(
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "a")], ITEM_COLUMNS
    )
    docs = frame(clean + leaks)
    result = decontamination.find_contamination(docs, benchmark).drop("matches")
    assert_same_rows(
        result, [(i, False, 0) for i, _ in clean] + [(i, True, 2) for i, _ in leaks]
    )
    assert_same_rows(decontamination.drop_contaminated(docs, benchmark), frame(clean))


def test_verifies_full_length_of_very_long_item(frame):
    item = "".join(random.Random(21).choices("abcdefgh", k=20_000))
    docs = frame([(1, f"{item[:9_000]}x{item[9_000:]}"), (2, item[:15_000])])
    result = decontamination.find_contamination(docs, frame([(7, item)], ITEM_COLUMNS))
    assert _collect_matches(result) == {(1, 7, 1)}


def test_handles_empty_tables(frame):
    rows = [(1, "one text that is long enough")]
    assert decontamination.find_contamination(
        frame([]), frame(rows, ITEM_COLUMNS)
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(frame(rows), frame([], ITEM_COLUMNS)).count()
        == 1
    )


def test_finds_all_exact_matches_in_sample_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs, items = (
        [
            (row[0], _normalise(row.text))
            for row in jobs.read_table(spark, input_dir, table).collect()
        ]
        for table in ("documents", "benchmark")
    )
    exact_matches = {
        (i, j, 0) for i, text in docs for j, item in items if item.strip() in text
    }
    assert exact_matches and exact_matches <= _collect_matches(
        jobs.benchmark_contamination(spark, input_dir)
    )
