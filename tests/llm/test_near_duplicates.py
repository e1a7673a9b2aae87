"""Tests that near-duplicate groups match an all-pairs comparison, regardless of tiling."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from doorstep.llm import jobs, near_duplicates, statements
from doorstep.llm.kernels import arrays, shingles
from doorstep.llm.near_duplicates import SimilarityConfig
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, random_words, words_of


def _brute_force_near_duplicates(rows, similarity=SimilarityConfig()):
    def build_shingle_set(words):
        starts = range(max(len(words) - similarity.words + 1, 1)) if words else []
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = {doc_id: build_shingle_set(words_of(text)) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                key: low if label == high else label
                for key, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


def _apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(3))
    return words


def _make_adversarial_corpus(seed):
    """Generate edit chains, near misses, truncated copies and texts of only shared passages."""
    rng = random.Random(seed)
    passages = [random_words(rng, rng.randint(5, 40)) for _ in range(5)]
    texts = [random_words(rng, rng.choice([1, 4, 9, 40, 120])) for _ in range(25)]
    texts += [sum(rng.choices(passages, k=rng.randint(1, 4)), []) for _ in range(70)]
    for _ in range(200):
        source = rng.choice(texts)
        texts.append(
            _apply_random_edits(
                rng, source[rng.choice([0, 0, len(source) // 6]) :], rng.randrange(4)
            )
        )
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a B c",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=55)]
)
def test_groups_match_brute_force(frame, similarity):
    rows = _make_adversarial_corpus(similarity.words)
    groups = near_duplicates.find_groups(frame(rows), similarity)
    assert_same_rows(groups, _brute_force_near_duplicates(rows, similarity))


def test_finds_all_matches_across_small_blocks(frame, monkeypatch, as_if_huge):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_200)
    rows = _make_adversarial_corpus(9)
    assert_same_rows(
        near_duplicates.find_groups(frame(rows)), _brute_force_near_duplicates(rows)
    )


def test_large_group_has_bounded_replication_and_tile_size(frame, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 8_000)
    link_tiles = near_duplicates._link_tiles
    tile_sizes = []

    def link_tiles_spy(assignments, *args):
        tile_sizes.extend(
            row["count"] for row in assignments.groupBy("tile").count().collect()
        )
        return link_tiles(assignments, *args)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    rng = random.Random(10)
    original = random_words(rng, 150)
    rows = [
        (doc_id, " ".join(_apply_random_edits(rng, original, 1)))
        for doc_id in range(1_000)
    ]
    groups = near_duplicates.find_groups(frame(rows))
    assert groups.filter("component_id = 0").count() == len(rows)
    assert sum(tile_sizes) <= 3 * len(rows) and max(tile_sizes) <= 60


def test_similarity_threshold_is_inclusive():
    words = random_words(random.Random(11), 104)
    for prefix_length, labels in [(84, [0, 0]), (83, [0, 1])]:
        texts = pa.array([" ".join(words), " ".join(words[:prefix_length])])
        assert shingles.merge_labels(texts, np.arange(2), 5, 80).tolist() == labels


def test_bitmap_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    rng = random.Random(12)
    original = random_words(rng, 300)
    words = arrays.find_words(
        pa.array([" ".join(_apply_random_edits(rng, original, k)) for k in range(30)])
    )
    hashes, offsets = shingles.shingle_sets(words.hashes(), words.offsets, 5)
    sets_with_bitmaps = zip(
        map(set, np.split(hashes, offsets[1:-1])),
        shingles.build_bitmaps(hashes, offsets),
    )
    for (left, left_bitmap), (right, right_bitmap) in combinations(
        sets_with_bitmaps, 2
    ):
        hamming_distance = np.bitwise_count(left_bitmap ^ right_bitmap).sum()
        assert 0.6 * len(left ^ right) <= hamming_distance <= len(left ^ right)


def test_handles_null_ids_duplicate_ids_and_long_texts(frame):
    rng = random.Random(13)
    long = random_prose(rng, 60_000)
    short = random_prose(rng, 30)
    other = random_prose(rng, 30)
    rows = [
        (3, long),
        (2, f"{long} more"),
        (None, short),
        (None, short),
        (7, short),
        (7, short),
    ]
    rows += [
        (8, short),
        (8, short),
        (9, other),
        (9, random_prose(rng, 30)),
        (10, None),
        (11, ""),
    ]
    docs = frame(rows)
    groups = near_duplicates.find_groups(docs)
    expected = [
        (3, 59_996, 2),
        (2, 59_997, 2),
        *[(None, 26, None)] * 2,
        (7, 26, 7),
        (8, 26, 7),
    ]
    assert_same_rows(groups, [*expected, (9, 26, 9), (10, 0, 10), (11, 0, 11)])
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), zip([2, None, None, 7, 9, 10, 11]))


def test_empty_input_returns_no_rows(frame):
    assert near_duplicates.find_groups(frame([])).isEmpty()


def test_sample_documents_match_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    expected = conn.sql(statements.NEAR_DUPLICATE_GROUPS).fetchall()
    assert_same_rows(
        jobs.near_duplicate_groups(spark, str(data_dir / "sf0.01")), expected
    )
