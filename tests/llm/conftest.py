import os

import pytest
from tokenizers import Tokenizer

from snagmine.llm.bpe import DEFAULT_TOKENIZER, ByteBpe


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")
