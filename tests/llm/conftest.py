from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.llm import corpus
from tests.llm.odd_corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "set TOKENIZER_DIR to the folder of vocabulary files"
    )


@pytest.fixture(scope="session")
def counter(tokenizer_dir):
    return corpus.load_word_tokenizer(tokenizer_dir)


@pytest.fixture(scope="session")
def bpe(tokenizer_dir):
    return corpus.load_byte_tokenizer(tokenizer_dir)


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def corpus_dir(request, tmp_path_factory) -> str:
    if request.param == "odd":
        return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))
    data_root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "set TEST_DATA_DIR to the folder of test tables"
    )
    return str(Path(data_root, request.param))
