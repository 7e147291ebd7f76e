"""Shared synthetic corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.made_up_corpus import generate_documents, generate_vectors, write_corpus


@pytest.fixture(scope="session")
def corpus():
    """Generate the synthetic documents with their labels."""
    return generate_documents()


@pytest.fixture(scope="session")
def corpus_tables(corpus, tmp_path_factory) -> str:
    """Write the documents, labels and embeddings tables and return their directory."""
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus, generate_vectors())


@pytest.fixture(scope="session")
def empty_corpus_tables(tmp_path_factory) -> str:
    """Write empty corpus tables and return their directory."""
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(scope="session")
def docs(table):
    """Return a factory that builds a DataFrame of texts, with ``doc_id`` starting at 0."""
    return lambda texts: table(
        "doc_id long, text string", list(enumerate(texts))
    ).coalesce(2)
