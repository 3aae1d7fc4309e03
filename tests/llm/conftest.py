import os
from pathlib import Path

import pytest

from shelfrank.llm.queries import SENTENCEPIECE_MODEL_FILE
from shelfrank.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.load(str(tokenizer_dir / SENTENCEPIECE_MODEL_FILE))
