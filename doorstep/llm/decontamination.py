"""Detect benchmark contamination in documents, including approximate matches.

Every item-sized window of a document is a potential match. Windows are embedded with CGK random
walks that restart every few bytes: a misaligned walk rarely recovers, and restarting lets
overlapping windows share walks. Repeated bit sampling of the embeddings generates candidates,
which are verified with the exact edit distance.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.errors import DoorstepError
from doorstep.llm.frames import map_texts, filter_by_keys, row_key, sanitise_text
from doorstep.llm.kernels import arrays, cgk
from doorstep.operators.reports import union_all
from doorstep.sources.scratch import materialise

# Block size for fetching items and planning their sampling. May be exceeded by one item.
BLOCK_BYTES = 16 << 20

# Hash keys per corpus scan (about 160 MB per task). May be exceeded by one item's keys.
SCAN_KEYS = 8_000_000

# The (item ids, index) pairs searched in one scan.
Indexes = list[tuple[list[int], cgk.WindowIndex]]

_MATCH = pa.struct([("item_id", pa.int64()), ("edit_distance", pa.int32())])


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching.

    A match may have edits in up to ``edit_percent`` of an item's bytes, after normalising both
    texts. Exact matches are always found. Hash tables are added until ``target_recall`` is reached
    on synthetic copies with the maximum number of edits. Items shorter than ``min_item_bytes`` are
    skipped because they can match by chance.
    """

    edit_percent: int = 10
    target_recall: float = 0.95
    min_item_bytes: int = 12

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50
            and 0 < self.target_recall <= 1 <= self.min_item_bytes
        ):
            raise DoorstepError(f"{self} is out of range.")


def _iter_item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Yield deduplicated items in size-limited blocks. Always yields at least one block."""
    distinct_items = items.select("item_id", sanitise_text().alias("text")).distinct()
    block, block_bytes = [], 0
    for item_id, text in materialise(
        distinct_items.orderBy("item_id", "text")
    ).toLocalIterator():
        if block_bytes >= BLOCK_BYTES:
            yield block
            block, block_bytes = [], 0
        block.append((item_id, text))
        block_bytes += len(text.encode())
    yield block


def _iter_items_with_sampling(
    items: list[tuple[int, str]], tolerance: MatchTolerance
) -> Iterator[tuple[cgk.SamplingPlan, tuple[int, bytes, int]]]:
    """Yield ``(sampling plan, (id, normalised bytes, max edits))`` for each searchable item."""
    normalised = arrays.as_texts(
        *cgk.normalise(pa.array([text for _, text in items], pa.utf8()))
    )
    by_window_size = defaultdict(list)
    for (item_id, _), text in zip(items, normalised.to_pylist()):
        if len(pattern := text.strip(" ").encode()) >= tolerance.min_item_bytes:
            edits = len(pattern) * tolerance.edit_percent // 100
            by_window_size[cgk.choose_window_size(len(pattern))].append(
                (item_id, pattern, edits)
            )
    for window_size, entries in by_window_size.items():
        entries.sort(key=lambda entry: entry[1])
        _, patterns, max_edits = map(list, zip(*entries))
        plan = cgk.SamplingPlan(
            patterns, max_edits, window_size, tolerance.target_recall
        )
        yield from ((plan, entry) for entry in entries)


def plan_scans(
    items: list[tuple[int, str]], tolerance: MatchTolerance
) -> Iterator[Indexes]:
    """Yield the indexes for one or more scans, each filled up to :data:`SCAN_KEYS` keys."""
    scans, key_count = [defaultdict(list)], 0
    for plan, entry in _iter_items_with_sampling(items, tolerance):
        if key_count >= SCAN_KEYS:
            scans.append(defaultdict(list))
            key_count = 0
        scans[-1][plan].append(entry)
        key_count += (len(entry[1]) - plan.reach + 1) * plan.tables
    for scan in scans:
        indexes = []
        for plan, entries in scan.items():
            ids, patterns, max_edits = map(list, zip(*entries))
            indexes.append((ids, cgk.WindowIndex(patterns, max_edits, plan)))
        yield indexes


def _search_indexes(docs: DataFrame, indexes: Indexes) -> DataFrame:
    def kernel(texts: pa.Array) -> list[pa.Array]:
        data, offsets = cgk.normalise(texts)
        best = [{} for _ in range(len(texts))]
        for ids, index in indexes:
            for row, item_idx, distance in index.search(data, offsets):
                best[row][ids[item_idx]] = min(
                    distance, best[row].get(ids[item_idx], distance)
                )
        return [pa.array([list(matches.items()) for matches in best], pa.list_(_MATCH))]

    fields = "matches array<struct<item_id: long, edit_distance: int>>"
    doc_matches = map_texts(docs.select(row_key().alias("key"), "text"), kernel, fields)
    return doc_matches.select("key", F.inline("matches"))


def _find_matches(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``edit_distance`` for each matching row and item."""
    scans = (
        scan
        for block in _iter_item_blocks(items)
        for scan in plan_scans(block, tolerance)
    )
    return union_all(materialise(_search_indexes(docs, indexes)) for indexes in scans)


def find_contamination(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matches`` for each document row.

    ``items`` must have ``item_id`` and ``text`` columns. Matches are sorted by ``item_id`` and
    report the minimum ``edit_distance``, in UTF-8 bytes, between the item and a verified window.
    Case, whitespace and ASCII punctuation are ignored. There are no false positives, and document
    text is never shuffled.

    Null and empty texts on either side never match, and long texts are not truncated. Null ids
    and duplicate documents are preserved, duplicate items count once, and other columns are
    dropped. If ``items`` is empty, no document is flagged.
    """
    matches = (
        _find_matches(docs, items, tolerance)
        .groupBy("key", "item_id")
        .agg(F.min("edit_distance").alias("edit_distance"))
        .groupBy("key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(item_id, edit_distance))) AS matches"
            )
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(matches, "key", "left")
        .selectExpr(
            "key.doc_id",
            "matches IS NOT NULL AS contaminated",
            "size(nvl(matches, array())) AS n_items",
            "nvl(matches, array()) AS matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    return filter_by_keys(
        docs, row_key(), _find_matches(docs, items, tolerance).select("key"), "anti"
    )
