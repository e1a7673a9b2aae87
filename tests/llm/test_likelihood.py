"""Tests that lattice scores sum over all segmentations and baseline scores match a reference."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorstep.llm import jobs, likelihood
from doorstep.llm.kernels import lattice
from tests.comparing import assert_same_rows
from tests.llm.corpus import edge_case_rows, random_prose, words_of

BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def _reference_baseline_scores(rows, train_rows):
    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        yield doc_id, len(freqs), sum(map(bool, freqs)), total, score


def _segmentations(word: bytes, piece_ids: dict[bytes, int]) -> list[list[int]]:
    prefixes = [
        word[:end] for end in range(1, len(word) + 1) if word[:end] in piece_ids
    ]
    paths = [
        [piece_ids[p], *rest]
        for p in prefixes
        for rest in _segmentations(word[len(p) :], piece_ids)
    ]
    return paths if word else [[]]


@pytest.mark.parametrize("common_words", [3, likelihood.COMMON_WORDS])
def test_baseline_matches_reference_on_edge_cases(
    frame, vocabulary, monkeypatch, common_words
):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common_words)
    rows = edge_case_rows()
    scores = likelihood.score_texts(
        frame(rows), likelihood.fit_model(frame(rows[::2]), vocabulary)
    )
    assert_same_rows(
        scores.select(*BASELINE_COLUMNS), _reference_baseline_scores(rows, rows[::2])
    )
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_score_sums_over_all_segmentations(frame, vocabulary):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "The  THE",
        "é語🙂 ▁ 12",
        *(random_prose(rng, 9) for _ in range(5)),
    ]
    rows = list(enumerate(texts))
    model = likelihood.fit_model(frame(rows[4:]), vocabulary)
    piece_ids = {
        piece: i for i, piece in enumerate(likelihood.piece_weights(vocabulary)[0])
    }
    paths = cache(lambda word: _segmentations(f" {word}".encode(), piece_ids))

    def score(text, log_probs):
        probs = [
            sum(np.exp(log_probs[path].sum()) for path in paths(w))
            for w in words_of(text)
        ]
        return float(np.log10([*probs, np.exp(log_probs[-1])]).sum())

    distributions = model.log_probs, model.vocabulary_log_probs
    scores = likelihood.score_texts(frame(rows), model).drop(*BASELINE_COLUMNS[1:])
    assert_same_rows(
        scores, [(i, *(score(text, d) for d in distributions)) for i, text in rows]
    )
    assert [np.exp(log_probs).sum() for log_probs in distributions] == pytest.approx(
        [1, 1]
    )


def test_expected_counts_weight_segmentations_by_posterior():
    pieces = [bytes([byte]) for byte in range(256)] + [b" a", b"ab", b"ba", b"aba"]
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    log_probs = np.random.default_rng(0).uniform(-4, -1, len(pieces))
    counts = {"ababa": 3, "b": 1, "aab": 5}
    expected = np.zeros(len(pieces))
    for word, count in counts.items():
        paths = _segmentations(f" {word}".encode(), piece_ids)
        path_probs = np.exp([log_probs[path].sum() for path in paths])
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected, path, count * posterior)
    words = pa.array(list(counts))
    freqs = np.array(list(counts.values()))
    actual = lattice.expected_uses(lattice.PieceTrie(pieces), words, freqs, log_probs)
    assert actual == pytest.approx(expected)


def test_empty_training_set_falls_back_to_vocabulary_score(frame, vocabulary):
    model = likelihood.fit_model(frame([]), vocabulary)
    rows = [(1, "some words")]
    scores = likelihood.score_texts(frame(rows), model)
    assert_same_rows(
        scores.select(*BASELINE_COLUMNS), _reference_baseline_scores(rows, [])
    )
    assert scores.first().score == pytest.approx(scores.first().vocabulary_score)
    assert likelihood.score_texts(frame([]), model).isEmpty()


def test_adaptation_improves_held_out_likelihood(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = jobs.lattice_likelihood(spark, sample_dir)
    assert_same_rows(
        scores.select(*BASELINE_COLUMNS), _reference_baseline_scores(rows, train_rows)
    )
    held_out = scores.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.vocabulary_score for row in held_out
    )
