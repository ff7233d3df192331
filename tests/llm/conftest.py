import os
from pathlib import Path

import pytest
from pyarrow import parquet

from tailrace.llm import blocks


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir: Path) -> dict[int, str]:
    """Return the corpus texts keyed by document ID."""
    table = parquet.read_table(corpus_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the block size so that even a small corpus spans many blocks."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3_000)
