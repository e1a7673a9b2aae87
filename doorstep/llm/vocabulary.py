"""Load a vocabulary from a SentencePiece model file."""

import os
from pathlib import Path

import numpy as np
import sentencepiece

from doorstep.errors import DoorstepError
from doorstep.llm.kernels.pieces import WORD_MARK, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# Log-probability penalty, in nats, for byte fallback tokens relative to the rarest piece.
_FALLBACK_PENALTY = 10.0

# Zipf-Mandelbrot offset, which flattens the distribution over the first few ranks.
_RANK_OFFSET = 10

# Detects normalisation: any model that normalises its input would change this text.
_PROBE_TEXT = " Aﬁ  ｂ\n"


def _log_probs(scores: np.ndarray, are_ranks: bool) -> np.ndarray:
    """Convert BPE merge ranks to log probabilities by Zipf's law; return unigram scores as is."""
    if not are_ranks:
        return scores
    weights = 1.0 / (np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET)
    return np.log(weights / weights.sum())


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a unigram or BPE model, defaulting to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file. The model must be lossless: byte fallback enabled
    and no text normalisation.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise DoorstepError(
            "Name a SentencePiece model, or set TOKENIZER_DIR to its folder."
        )
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    preserves_text = processor.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", WORD_MARK
    )
    if not preserves_text or not all(map(processor.is_byte, byte_ids)):
        raise DoorstepError(
            "The model must fall back to bytes and must not normalise text."
        )

    special_token_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    piece_ids = {
        processor.id_to_piece(token_id).replace(WORD_MARK, " "): token_id
        for token_id in range(len(processor))
        if not any(check(token_id) for check in special_token_checks)
    }
    bytes_by_id = {token_id: piece.encode() for piece, token_id in piece_ids.items()}
    bytes_by_id |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
    token_bytes = [bytes_by_id.get(token_id, b"") for token_id in range(len(processor))]

    scores = np.array(
        [processor.get_score(token_id) for token_id in piece_ids.values()]
    )
    is_bpe = bool(np.all(scores == np.round(scores)))
    piece_log_probs = _log_probs(scores, are_ranks=is_bpe)
    log_probs = np.full(len(processor), piece_log_probs.min() - _FALLBACK_PENALTY)
    log_probs[list(piece_ids.values())] = piece_log_probs
    return Vocabulary(model, token_bytes, piece_ids, byte_ids, log_probs, is_bpe)
