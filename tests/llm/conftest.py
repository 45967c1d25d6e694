"""Shared vocabulary and sample corpus fixtures."""

import pytest

from dialwright.llm.byte_bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """Load the vocabulary from the default rank file."""
    return Vocabulary.from_ranks()


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Return the sample data directory: 1,000 documents, plus pages, conversations and vectors."""
    return f"{data_root}/sf0.01"
