"""Tests that Merkle roots distinguish texts and tree diffs locate edited paragraphs."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doorstep.llm.fingerprints import compare_trees, fingerprint, merkle_tree
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import edge_case_rows, random_words


def _merkle_root(text: str) -> str:
    def digest(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for line in text.split("\n"):
        sections[-1] += (leaf := digest(f"paragraph{line}"))
        if not line or leaf[0] in "01":
            sections.append("")
    return digest(
        "root" + "".join(digest(f"section{leaves}") for leaves in sections if leaves)
    )


@pytest.fixture
def compare(spark):
    """Return a function that diffs pairs of texts using their Merkle trees."""

    def compare_pairs(pairs):
        texts = spark.createDataFrame(pairs, "old string, new string")
        diff = compare_trees(merkle_tree(F.col("old")), merkle_tree(F.col("new")))
        return [row[0] for row in texts.select(diff).collect()]

    return compare_pairs


def test_merkle_roots_match_reference_for_edge_case_rows(frame):
    rows = edge_case_rows()
    trees = fingerprint(frame(rows).withColumn("tree", F.lit("clashes")))
    assert trees.columns == [*frame(rows).columns, "tree"]
    expected = [
        (doc_id, _merkle_root(text or ""), len(text or "") + 1) for doc_id, text in rows
    ]
    assert_same_rows(trees.select("doc_id", "tree.digest", "tree.weight"), expected)
    assert "Python" not in get_physical_plan(trees) and fingerprint(frame([])).isEmpty()


def test_locates_edits_in_very_long_text(compare):
    old = [f"line {index}" for index in range(40_000)]
    new = [*old[:7], "inserted", *old[7:20_000], "replaced", *old[20_001:-1]]
    (diff,) = compare([("\n".join(old), "\n".join(new))])
    assert (diff.removed, diff.added) == ([20_000, 39_999], [7, 20_001])
    assert 0.999 < diff.likeness < 1


def test_similarity_is_one_only_for_equal_texts(compare):
    pairs = [(None, ""), ("a\nb", "a\nb"), ("a\nb", "b\na"), ("a", "a\n"), ("a", "b")]
    assert [diff.likeness for diff in compare(pairs)] == pytest.approx(
        [1, 1, 8 / 9, 4 / 6, 0]
    )


def test_counts_each_occurrence_of_duplicate_paragraphs(compare):
    rng = random.Random(4)
    lines = ["", *random_words(rng, 12)]
    pairs = [
        [rng.choices(lines, k=rng.randint(3, 40)) for _ in range(2)] for _ in range(50)
    ]
    for (old, new), diff in zip(
        pairs, compare([tuple(map("\n".join, pair)) for pair in pairs])
    ):
        assert Counter(old[index] for index in diff.removed) == Counter(old) - Counter(
            new
        )
        assert Counter(new[index] for index in diff.added) == Counter(new) - Counter(
            old
        )
        shared_chars = sum(
            len(line) + 1 for line in (Counter(old) & Counter(new)).elements()
        )
        assert diff.likeness == pytest.approx(
            2 * shared_chars / (len("\n".join(old + new)) + 2)
        )
