import os

import pytest

from instar.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def word_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, BYTE_TOKENIZER)
