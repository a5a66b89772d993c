"""Test that text queries with a SQL equivalent match their reference SQL."""

import pytest

from tests.comparing import assert_matches_sql
from threadmill.llm import queries, sql

SQL_BY_QUERY = {
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_corpus(spark, small_forum, query):
    assert_matches_sql(query(spark, small_forum), small_forum, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_rows(spark, odd_corpus, query):
    assert_matches_sql(
        query(spark, odd_corpus.folder), odd_corpus.folder, SQL_BY_QUERY[query]
    )
