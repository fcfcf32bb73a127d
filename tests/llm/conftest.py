"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    labels = [(doc_id, 1, 0) for doc_id in (1, 2, 8, 10, 10, 12, -5, None)] + [
        (9, 0, None),
        (4, None, None),
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session", params=["sample", "odd_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(f"{request.param}_dir")
