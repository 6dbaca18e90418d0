"""Tokenizer fixtures, loaded from the directory set in TOKENIZER_DIR."""

import pytest

from tallyroad.llm.queries import tokenizer_file
from tallyroad.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
