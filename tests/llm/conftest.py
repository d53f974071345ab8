import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return corpora.make_edge_case_documents()


@pytest.fixture(scope="session")
def sample_rows(sample_tables) -> list[tuple]:
    return [
        (row["doc_id"] + 1000, row["text"]) for row in sample_tables.rows("documents")
    ]


@pytest.fixture(scope="session")
def rows(odd_rows, sample_rows) -> list[tuple]:
    """Return the edge-case documents combined with the generated sample documents."""
    return odd_rows + sample_rows
