from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from feedweir.llm.corpus import DEFAULT_TOKENIZER, load_vocabulary
from feedweir.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary with the ``tokenizers`` library, as a reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
