"""Tests that token counts and IDs match SentencePiece and that IDs decode to the original text."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from doorstep.errors import DoorstepError
from doorstep.llm import jobs, piece_encoding, token_counts
from doorstep.llm.kernels import pieces
from doorstep.llm.vocabulary import load_vocabulary
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import edge_case_rows

ROWS = edge_case_rows()
ROWS_WITH_MARKERS = [*ROWS, (100, "▁a literal▁▁ mark▁")]


@pytest.fixture
def amended(vocabulary, tmp_path):
    """Return a function that applies ``mutate`` to a copy of the default model and loads it."""

    def load(mutate):
        model = ModelProto.FromString(vocabulary.model)
        mutate(model)
        (tmp_path / "amended.model").write_bytes(model.SerializeToString())
        return load_vocabulary(str(tmp_path / "amended.model"))

    return load


@pytest.fixture(scope="module")
def kernels(vocabulary):
    """Build the Viterbi encoder and the array of self-encoding pieces once per module."""
    self_encoding = pa.array(
        token_counts.find_self_encoding_pieces(vocabulary), pa.large_string()
    )
    return pieces.Viterbi(vocabulary), self_encoding


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.text("aeinrst T.,;)(01é語🙂\n\r  ") | st.text(), min_size=1, max_size=8)
)
def test_kernels_match_sentencepiece_on_arbitrary_text(
    vocabulary, library, kernels, texts
):
    encoder, self_encoding = kernels
    counts, _ = pieces.count_tokens(vocabulary, self_encoding, pa.array(texts))
    assert counts.tolist() == list(map(len, library.encode(texts)))
    unmarked = [text.replace(pieces.WORD_MARK, " ") for text in texts]
    assert encoder.encode(pa.array(unmarked)).to_pylist() == library.encode(unmarked)


def test_counts_edge_case_tokens_without_shuffle(frame, vocabulary, library):
    counts = token_counts.count_tokens(frame(ROWS_WITH_MARKERS), vocabulary)
    expected = [
        (i, len((t or "").encode()), len(library.encode(t or "")))
        for i, t in ROWS_WITH_MARKERS
    ]
    assert_same_rows(counts.drop("n_whole"), expected)
    assert "hashpartitioning" not in get_physical_plan(counts)


def test_common_words_use_fast_path(frame, vocabulary):
    (row,) = token_counts.count_tokens(
        frame([(1, "the house, onerest")]), vocabulary
    ).collect()
    assert row.n_whole == 3 < row.n_tokens


def test_piece_unreachable_by_bpe_merges_is_not_self_encoding(frame, amended):
    vocabulary = amended(
        lambda model: model.pieces.add(piece="▁zxqvk", score=-40_000.0)
    )
    assert (
        " zxqvk"
        in vocabulary.piece_ids.keys()
        - token_counts.find_self_encoding_pieces(vocabulary)
    )
    assert (
        token_counts.count_tokens(frame([(1, "zxqvk")]), vocabulary).first().n_tokens
        > 1
    )


def test_token_ids_match_sentencepiece_on_edge_cases(frame, vocabulary, library):
    encoded = piece_encoding.encode(frame(ROWS), vocabulary, verify=True)
    expected_ids = [(doc_id, library.encode(text or "")) for doc_id, text in ROWS]
    assert_same_rows(encoded, [(*row, len(row[1]), True) for row in expected_ids])


def test_encode_decode_round_trip(frame, vocabulary):
    encoded = piece_encoding.encode(frame(ROWS_WITH_MARKERS), vocabulary)
    expected = [(doc_id, text or "") for doc_id, text in ROWS_WITH_MARKERS]
    assert_same_rows(piece_encoding.decode(encoded, vocabulary), expected)


def test_viterbi_finds_best_path_for_unigram_model(amended, vocabulary):
    def to_unigram(model):
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id in vocabulary.piece_ids.values():
            model.pieces[piece_id].score = vocabulary.log_probs[piece_id]

    unigram = amended(to_unigram)
    texts = [text for _, text in edge_case_rows(long_words=200) if text]
    expected = sentencepiece.SentencePieceProcessor(model_proto=unigram.model).encode(
        texts
    )
    actual = pieces.Viterbi(unigram).encode(pa.array(texts)).to_pylist()
    assert not unigram.is_bpe
    for ids, expected_ids in zip(actual, expected):
        assert unigram.log_probs[ids].sum() == pytest.approx(
            unigram.log_probs[expected_ids].sum()
        )


def test_common_prefix_is_scored_once(vocabulary):
    encoder = pieces.Viterbi(vocabulary)
    encoder.encode(pa.array(["walking walked walks walking"]))
    cache_info = encoder._read.cache_info()
    assert cache_info.hits + cache_info.misses == len(" walk" + "ed" + "ing" + "s")


def test_edge_case_ids_decode_to_empty_string_or_replacement_character(
    spark, vocabulary
):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 272, None, -4, 10**6, 2]),
        (4, [vocabulary.byte_ids[0xC3]]),
    ]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = [(1, ""), (2, ""), (3, "the"), (4, "\ufffd")]
    assert_same_rows(piece_encoding.decode(encoded, vocabulary), expected)


def test_empty_input_returns_no_rows(frame, vocabulary):
    assert token_counts.count_tokens(frame([]), vocabulary).isEmpty()
    assert piece_encoding.decode(
        piece_encoding.encode(frame([]), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_model_that_normalizes_text(amended):
    with pytest.raises(DoorstepError, match="normalise"):
        amended(
            lambda model: setattr(
                model.normalizer_spec, "remove_extra_whitespaces", True
            )
        )


def test_sample_documents_match_sentencepiece(spark, sample_dir, library):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected_ids = {row["doc_id"]: library.encode(row["text"]) for row in documents}
    encoded = jobs.encoded_documents(spark, sample_dir).filter("round_trip")
    assert dict(encoded.select("doc_id", "token_ids").collect()) == expected_ids
    counts = jobs.document_token_counts(spark, sample_dir).drop("n_bytes", "n_whole")
    assert_same_rows(
        counts, [(key, len(ids), len(ids) > 4096) for key, ids in expected_ids.items()]
    )
