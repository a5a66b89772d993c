"""DuckDB reference queries for the profiling plans. Tests compare the Spark results against these."""

from __future__ import annotations

from threadmill.ingest.sql import (
    DECIMAL_NUMBER,
    WITH_PARSED_LINES,
    union_all_tables,
    table_query,
)
from threadmill.profiling.audits import FORUM_FOREIGN_KEYS
from threadmill.sources.manifest import FORUM_MANIFEST, FORUM_TABLES

_COLUMNS = [
    (spec.table_name, name, field.dataType.simpleString(), not field.nullable)
    for spec in FORUM_MANIFEST
    for name, field in spec.fields_by_column.items()
]
_INTEGER_TYPES = ("int", "bigint")

ATTRIBUTE_PROFILE = rf"""{WITH_PARSED_LINES},
typed AS (
  SELECT *, CASE WHEN regexp_full_match(value, '{DECIMAL_NUMBER}') THEN value::double END AS number,
    CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN value::hugeint END AS whole
  FROM cells WHERE run_date = '2023-01-19')
SELECT source_name, attribute, count(*) AS count,
  (SELECT count(*) FROM shaped s WHERE is_row AND s.source_name = t.source_name AND run_date = '2023-01-19') - count(*)
    AS null_count,
  avg(number) AS mean, stddev_samp(number) AS stddev,
  if(count(whole) = count(*), first(value ORDER BY whole, value), min(value)) AS min,
  if(count(whole) = count(*), last(value ORDER BY whole, value), max(value)) AS max
FROM typed t GROUP BY 1, 2
"""

FIRST_ROWS = f"""{WITH_PARSED_LINES}
SELECT source_name, row_no, attribute, value
FROM (SELECT line_id, (row_number() OVER (PARTITION BY source_name ORDER BY line_id))::int AS row_no
      FROM shaped WHERE is_row AND run_date = '2023-01-19' QUALIFY row_no <= 2)
JOIN cells USING (line_id)
"""

ROW_COUNTS = union_all_tables(
    lambda spec: f"SELECT '{spec.table_name}' AS table_name, count(*) AS row_count FROM forum_{spec.table_name}"
)

SUMMARY_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(cell) AS count, avg(number) AS mean,
      stddev_samp(number) AS stddev, min(cell)::varchar AS min, max(cell)::varchar AS max
    FROM (SELECT {column} AS cell,
            if(regexp_full_match(cell::varchar, '{DECIMAL_NUMBER}'), cell::double, NULL) AS number
          FROM forum_{table})"""
    for table, column, data_type, _ in _COLUMNS
    if data_type in (*_INTEGER_TYPES, "string")
)

NULL_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_count,
      {required} AS required, {required} AND null_count > 0 AS violated
    FROM forum_{table}"""
    for table, column, _, required in _COLUMNS
)

REPEATED_IDS = union_all_tables(
    lambda spec: f"""SELECT '{spec.table_name}' AS table_name, id::varchar AS id, count(*) AS copies
    FROM forum_{spec.table_name} GROUP BY id HAVING count(*) > 1"""
)

DANGLING_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target,
      count(r.{column}) AS filled_rows,
      count(r.{column}) FILTER (t.id IS NULL) AS dangling_rows,
      count(DISTINCT r.{column}) FILTER (t.id IS NULL) AS dangling_values
    FROM forum_{table} r LEFT JOIN forum_{target} t ON t.id::varchar = r.{column}::varchar"""
    for table, column, target in FORUM_FOREIGN_KEYS
)

STALE_POST_COUNTERS = """
SELECT * FROM (
  SELECT id AS post_id, score,
    (SELECT count(DISTINCT id) FILTER (vote_type_id = 2) - count(DISTINCT id) FILTER (vote_type_id = 3)
     FROM forum_votes v WHERE v.post_id = p.id) AS recounted_score,
    comment_count, (SELECT count(DISTINCT id) FROM forum_comments c WHERE c.post_id = p.id) AS recounted_comments,
    answer_count,
    (SELECT count(*) FROM forum_posts a WHERE a.post_type_id = 2 AND a.parent_id = p.id) AS recounted_answers
  FROM forum_posts p)
WHERE score <> recounted_score OR coalesce(comment_count, 0) <> recounted_comments
  OR coalesce(answer_count, 0) <> recounted_answers
"""


def _typed_summary_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = column if data_type in _INTEGER_TYPES else "NULL::double"
    text_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
        if data_type == "timestamp"
        else "{}::varchar"
    )
    return f"""SELECT '{table}', '{column}', '{data_type}', count({column}), avg({numeric_expr}), stddev_samp({numeric_expr}),
      {text_template.format(f"min({column})")}, {text_template.format(f"max({column})")} FROM {table}"""


_PREVIOUS_SNAPSHOT_CTES = ", ".join(
    f"{name} AS MATERIALIZED ({table_query(name, '2023-01-10')})"
    for name in FORUM_TABLES
)
_TYPED_SUMMARIES = "\nUNION ALL\n".join(
    _typed_summary_sql(table, column, data_type)
    for table, column, data_type, _ in _COLUMNS
)

MATCHING_PROFILES = f"""{WITH_PARSED_LINES}, {_PREVIOUS_SNAPSHOT_CTES},
summaries(table_name, column_name, data_type, filled, mean, stddev, lowest, highest) AS ({_TYPED_SUMMARIES})
SELECT table_name, column_name, data_type, filled AS source_count, filled AS written_count,
  mean AS source_mean, mean AS written_mean, stddev AS source_stddev, stddev AS written_stddev,
  lowest AS source_min, lowest AS written_min, highest AS source_max, highest AS written_max, true AS matches
FROM summaries
"""
