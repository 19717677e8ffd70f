import pytest


@pytest.fixture(scope="session")
def corpus(data_root):
    """Path to the smallest supplied dataset of documents, pages, conversations and embeddings."""
    return str(data_root / "sf0.001")
