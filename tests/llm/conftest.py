import pytest

from barwright.session import checkpoint
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    """Return documents with edge-case rows and conflicting column names."""
    return checkpoint(make_edge_case_documents(spark))


@pytest.fixture
def nothing(odd):
    """Return an empty documents DataFrame."""
    return odd.filter("doc_id = -1")
