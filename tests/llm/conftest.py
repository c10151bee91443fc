"""Public tokenizer and sample text fixtures shared by the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterfold.llm.byte_bpe import ByteLevelBpe, resolve_tokenizer_path
from meterfold.llm.queries import BYTE_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> ByteLevelBpe:
    return ByteLevelBpe(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def plain_encoding():
    """Return a reference encoder that tokenizes a whole text with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    return lambda text: reference_tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
