"""Tests that base PII spans match reference regexes and the classifier adds spans by labeler vote.

All addresses, numbers, names and keys in these tests are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from doorstep.llm import jobs, pii
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import edge_case_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _spans_to_tuples(spans) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in spans]


def _detect_pii_spans(docs):
    return pii.find_spans(docs, pii.fit_classifier(docs))


def test_base_spans_match_reference_regexes(frame):
    rng = random.Random(5)
    parts = "a@b.c x.y+z @ . - + 1 25 256 007 1.2.3.4 4111111111111111 ( ) 🙂 é".split()
    parts += [" ", " ", "\n", "+49 30 1234567", "4111 1111-1111 1111"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(600)]
    rows = [*edge_case_rows(), *enumerate(texts, start=100)]
    actual = _detect_pii_spans(frame(rows)).collect()
    expected = [(doc_id, _reference_spans(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, _spans_to_tuples(row.base_spans)) for row in actual], expected
    )
    assert all(set(row.base_spans) <= set(row.spans) for row in actual)


def test_redact_handles_long_character_runs_and_many_spans(frame):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    docs = frame(list(enumerate(texts)))
    redacted = pii.redact(docs, pii.fit_classifier(docs)).select("doc_id", "text")
    assert_same_rows(redacted, enumerate([*texts[:2], "<EMAIL>", "é <IP> " * 20_000]))


REDACTION_CASES = {
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"': 'token = "<SECRET>"',
    "please call (212) 555-0187 today": "please call <PHONE> today",
    "write to jo [at] example [dot] org": "write to <EMAIL>",
    "SSN: 123-45-6789.": "SSN: <SSN>.",
    "IBAN DE44 5001 0517 5407 3249 31": "IBAN <IBAN>",
    "Dear Jane Smith, at 12 Mill Road": "Dear <NAME>, at <ADDRESS>",
    "4111111111111111 5500005555555559": "<CARD> <CARD>",
    "🙂 +1 10.200.30.400 and +1 110.200.30.40!": "🙂 <PHONE> and <PHONE>!",
}
NON_PII_TEXTS = [
    None,
    "",
    "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432",
    "order 4111111111111112 of 100 200 300 units",
    "Licensed under the Apache License, Version 2.0.",
    "Kalo Mine walked to 999.1.1.1 on 2022-03-14",
]


def test_redacts_pii_without_false_positives(frame):
    docs = frame(list(enumerate([*REDACTION_CASES, *NON_PII_TEXTS])))
    redacted = pii.redact(docs, pii.fit_classifier(docs))
    assert redacted.columns == docs.columns and "Python" not in get_physical_plan(
        redacted
    )
    assert_same_rows(
        redacted.select("doc_id", "text"),
        enumerate([*REDACTION_CASES.values(), *NON_PII_TEXTS]),
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(6)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < reliabilities, true_labels, -true_labels)
    patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert pii.estimate_reliabilities(*patterns) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_outvoted_labeler_is_downweighted(frame):
    docs = frame([(doc_id, "order jo@gmail.com") for doc_id in range(200)])
    reliabilities = pii.fit_classifier(docs).reliabilities
    assert (
        reliabilities["context_counter_cue"] < 0.6
        and reliabilities["regex_check"] > 0.95
    )


def test_empty_input_returns_no_rows(frame):
    assert _detect_pii_spans(frame([])).isEmpty()


def test_report_counts_and_hashes_base_spans(spark, sample_dir):
    def summarize(doc_id, text):
        spans = _reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [span[0] for span in spans].count(kind) for kind in REFERENCE_PATTERNS
        )
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    report = jobs.personal_data(spark, sample_dir).drop("spans")
    assert_same_rows(report, [summarize(**row) for row in rows])
