"""Naive DuckDB SQL reference implementations of the text queries, used to check results in tests."""

import string

_TEXT = "coalesce(text, '')"
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"
_LOWER_TEXT = (
    f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_ORDER_WINDOW = "PARTITION BY doc ORDER BY place"


def _build_word_position_ctes(words_expr: str) -> str:
    """Build the CTEs ``docs``, with a surrogate key since ids may repeat, and ``placed``, with one row per word."""
    return f"""
    split AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {words_expr} AS words FROM documents),
    docs AS (SELECT doc, doc_id, len(words) AS n_words FROM split),
    placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""


BENCHMARK_OVERLAP = f"""
WITH {_build_word_position_ctes(_NORMALIZED_WORDS)},
    items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words FROM benchmark),
    starts AS (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0),
    windows AS (SELECT DISTINCT item, words[place:place + 9] AS passage FROM starts),
    ahead AS (SELECT *, list(word) OVER ({_WORD_ORDER_WINDOW} ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words FROM placed),
    sizes AS (SELECT DISTINCT len(passage) AS size FROM windows),
    stretches AS (SELECT doc, place, size, words[1:size] AS passage FROM ahead JOIN sizes ON size <= len(words)),
    hits AS (SELECT doc, item, unnest(range(place, place + size)) AS hit FROM stretches JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
"""

REPEATED_PASSAGES = f"""
WITH {_build_word_position_ctes(_WORDS)},
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ({_WORD_ORDER_WINDOW} ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
        FROM placed JOIN docs USING (doc)
    ),
    judged AS (
        SELECT doc, place, word, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
        FROM windows
    ),
    covered AS (SELECT *, bool_or(repeats IS TRUE) OVER ({_WORD_ORDER_WINDOW} ROWS 49 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id, n_words
"""
