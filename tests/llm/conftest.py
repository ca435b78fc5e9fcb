import pytest
import tokenizers
from pyspark.sql.functions import create_map, lit

from rollbook.llm.queries import TOKEN_VOCABULARY
from rollbook.llm.tokenizer import vocabulary_file
from tests.llm.corpus import COLLIDING_COLUMNS


@pytest.fixture
def documents(frame):
    """Build documents from (id, text) or (id, text, source) tuples, with extra columns to expose name collisions."""

    def create_documents(rows):
        docs_df = frame(
            "doc_id long, text string, source string",
            [(*row, "web")[:3] for row in rows],
        )
        return docs_df.select(
            "*",
            *(create_map(lit(1), lit(name)).alias(name) for name in COLLIDING_COLUMNS)
        )

    return create_documents


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return vocabulary_file(TOKEN_VOCABULARY)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def nothing_is_small(monkeypatch, hot_keys_everywhere):
    """Set the broadcast row limit to zero so that small tables use the same shuffles as large ones."""
    monkeypatch.setattr("rollbook.llm.tables.MAX_BROADCAST_ROWS", 0)
