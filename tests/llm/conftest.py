"""Shared fixtures for the corpus tests."""

from functools import partial

import pytest
import sentencepiece

from doorstep.llm.vocabulary import load_vocabulary
from tests.llm import corpus


@pytest.fixture
def frame(spark):
    """Return a factory for DataFrames of IDs and texts, with extra columns to test name collisions."""
    return partial(corpus.frame, spark)


@pytest.fixture(scope="session")
def vocabulary():
    """Load the default SentencePiece vocabulary."""
    return load_vocabulary()


@pytest.fixture(scope="session")
def library(vocabulary):
    """Return the reference SentencePiece encoder for the default vocabulary."""
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
