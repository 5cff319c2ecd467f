"""Corpus fixtures for comparing each query against its reference implementation."""

import pytest

from tests.llm.support import make_edge_case_documents, generate_prose, write_corpus


@pytest.fixture(scope="session", params=["sample", "odd", "blank", "empty"])
def corpus_dir(request, tmp_path_factory) -> str:
    """A corpus of 1,000 sample documents, edge cases, documents with null or empty text, or no documents."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    benchmark_items = [
        (1, None),
        (2, "..."),
        (None, generate_prose("no id", 12)),
        (10, generate_prose("twice", 30)),
        (9, generate_prose("twice", 9)),
    ]
    corpora = {
        "odd": (
            make_edge_case_documents(),
            [*benchmark_items, (9, "ONE!"), (9, "ONE!")],
        ),
        "blank": ([(1, None), (1, None), (None, "")], benchmark_items),
        "empty": ([], []),
    }
    return write_corpus(tmp_path_factory.mktemp(request.param), *corpora[request.param])
