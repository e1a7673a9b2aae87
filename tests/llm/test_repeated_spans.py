"""Tests that span deduplication removes repeats but keeps first occurrences and all other text."""

import random

import pyarrow as pa
import pytest

from doorstep.llm import jobs
from doorstep.llm.kernels.sentences import Spans, SpanConfig
from doorstep.llm.repeated_spans import remove_repeated_spans
from tests.comparing import assert_same_rows
from tests.llm.corpus import edge_case_rows, random_prose, random_words, words_of


def _remove_repeated_spans_brute_force(documents: list[list[str]], config: SpanConfig):
    seen = set()
    for doc_id, sentences in enumerate(documents):
        removed = set()
        for start in range(len(sentences)):
            for stop in range(start + config.min_sentences, len(sentences) + 1):
                span = tuple(words_of("".join(sentences[start:stop])))
                if len(span) >= config.min_words:
                    removed |= set(range(start, stop)) if span in seen else set()
                    seen.add(span)
                    break
        cleaned = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        yield doc_id, cleaned, len(sentences), len(removed), len(
            "".join(sentences)
        ) - len(cleaned)


@pytest.mark.parametrize(
    ("shape", "huge"), [(SpanConfig(), False), (SpanConfig(3, 1), True)]
)
def test_span_removal_matches_brute_force(request, frame, shape, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(17)
    endings = [". ", "!  ", '?" ', "\n", ".\r\n\n"]
    sentence_pool = [
        " ".join(random_words(rng, rng.randint(1, 14))) + end for end in endings * 2
    ]
    documents = [rng.choices(sentence_pool, k=rng.randrange(15)) for _ in range(150)]
    rows = [(doc_id, "".join(sentences)) for doc_id, sentences in enumerate(documents)]
    expected = list(_remove_repeated_spans_brute_force(documents, shape))
    assert_same_rows(remove_repeated_spans(frame(rows), shape), expected)
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)


@pytest.mark.parametrize("punctuated", [True, False])
def test_detects_fifty_word_duplicates_at_any_offset(frame, punctuated):
    rng = random.Random(18)
    passages = [random_prose(rng, 50) for _ in range(99)]
    if not punctuated:
        passages = [" ".join(random_words(rng, 50)) for _ in range(99)]
    texts = [
        f"{random_prose(rng, 30)} {passage} {random_prose(rng, 30)}"
        for passage in passages * 2
    ]
    cleaned = [
        row.text
        for row in sorted(remove_repeated_spans(frame([*enumerate(texts)])).collect())
    ]
    assert cleaned[:99] == texts[:99]
    assert not any(passage in text for passage, text in zip(passages, cleaned[99:]))
    for before, after in zip(map(words_of, texts), map(words_of, cleaned)):
        assert before[:30] == after[:30] and before[-30:] == after[-30:]


@pytest.mark.parametrize(
    "shape", [SpanConfig(), SpanConfig(2, 5, 3), SpanConfig(3, 1, 2)]
)
@pytest.mark.parametrize(
    "stock", [["a", "b", "c"], ["a", "b.", "c\n"], [*map(str, range(999))]]
)
def test_duplicates_of_guaranteed_detection_length_share_a_span(shape, stock):
    rng = random.Random(22)

    def make_text(count: int) -> str:
        return " ".join(rng.choices(stock, k=count))

    def hash_padded_spans(passages: list[str]) -> set[tuple[int, int]]:
        texts = [
            f"{make_text(rng.randrange(17))} {p} {make_text(rng.randrange(17))}"
            for p in passages
        ]
        spans = Spans(pa.array(texts), shape)
        return set(zip(spans.text.tolist(), spans.high.tolist()))

    passages = [make_text(shape.certain_words) for _ in range(10_000)]
    shared = hash_padded_spans(passages) & hash_padded_spans(passages)
    assert len({passage_index for passage_index, _ in shared}) == len(passages)
    assert shape.certain_words <= 50


def test_edge_case_text_is_preserved_unless_duplicated(frame):
    rows = edge_case_rows()
    passage = " ".join(random_words(random.Random(19), 12)) + ". "
    passage = f" {passage}{passage[::-1].strip('. ')}."
    cleaned = remove_repeated_spans(
        frame([*rows, (500, passage), (None, passage), (501, passage)])
    )
    expected = [
        (i, "again " if text == "again " * 400 else text or "") for i, text in rows
    ]
    expected += [(500, passage), (None, ""), (501, "")]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_spans(frame([])).isEmpty()


def test_duplicate_sample_documents_are_nearly_emptied(spark, sample_dir):
    first_ids, duplicate_ids = {}, []
    for row in sorted(jobs.read_table(spark, sample_dir, "documents").collect()):
        if (
            first_ids.setdefault(row.text, row.doc_id) != row.doc_id
            and len(row.text) > 1_000
        ):
            duplicate_ids.append(row.doc_id)
    cleaned = dict(
        jobs.deduplicated_passages(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert duplicate_ids and all(
        len(words_of(cleaned[doc_id])) < 20 for doc_id in duplicate_ids
    )
