from __future__ import annotations

import pytest

from tests.llm import corpora
from threadmill.llm import steps
from threadmill.llm.pieces import load_codec
from threadmill.session import session_settings


@pytest.fixture(scope="session")
def codec():
    return load_codec()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, small_forum) -> corpora.Corpus:
    """Build a corpus of sample documents with duplicates, shared passages and edge-case rows."""
    return corpora.write_edge_case_corpus(
        tmp_path_factory.mktemp("odd-corpus"), small_forum
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> corpora.Corpus:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Disable broadcast joins so that small test data exercises the joins used for large tables."""
    monkeypatch.setattr(steps, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
