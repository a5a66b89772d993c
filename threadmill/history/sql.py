"""DuckDB reference queries for the history plans. Tests validate the Spark jobs' output against them."""

from __future__ import annotations

from threadmill.ingest.sql import WITH_PARSED_LINES, union_all_tables, valid_rows_query
from threadmill.reports.sql import tag_set
from threadmill.sources.manifest import FORUM_TABLES, TableSpec


def _deduplicate_by_id(spec: TableSpec) -> str:
    return f"""(SELECT * FROM {valid_rows_query(spec)} WHERE id IS NOT NULL
      QUALIFY line_id = max(line_id) OVER (PARTITION BY run_date, id))"""


def _build_diff_query(spec: TableSpec) -> str:
    diff_exprs = ", ".join(
        f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
        for name in spec.column_names
    )
    return f"""
    SELECT '{spec.table_name}' AS table_name, coalesce(o.id, n.id)::varchar AS id,
      CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
      if(o.id = n.id, [entry FOR entry IN [{diff_exprs}] IF entry IS NOT NULL], []) AS changed_columns
    FROM (SELECT * FROM {_deduplicate_by_id(spec)} WHERE run_date = '2023-01-10') o
    FULL JOIN (SELECT * FROM {_deduplicate_by_id(spec)} WHERE run_date = '2023-01-19') n ON n.id = o.id"""


EXPORT_DIFFERENCES = f"""{WITH_PARSED_LINES}
SELECT * FROM ({union_all_tables(_build_diff_query)}) WHERE change <> 'changed' OR len(changed_columns) > 0
"""

MERGED_POSTS = f"""{WITH_PARSED_LINES}
SELECT * EXCLUDE (line_id, run_date), min(run_date) OVER (PARTITION BY id) AS first_seen, run_date AS last_seen,
  run_date < max(run_date) OVER () AS deleted
FROM {_deduplicate_by_id(FORUM_TABLES["posts"])}
QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
"""

USER_PROFILE_VERSIONS = f"""{WITH_PARSED_LINES},
exports AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS export_no,
    lead(run_date) OVER (ORDER BY run_date) AS next_date
  FROM (SELECT DISTINCT run_date FROM dump_lines WHERE source_name = 'Users')),
runs AS (
  SELECT *, export_no - row_number() OVER (PARTITION BY id, display_name, location, reputation ORDER BY run_date) AS run
  FROM {_deduplicate_by_id(FORUM_TABLES["users"])} JOIN exports USING (run_date))
SELECT id AS user_id, min(run_date) AS valid_from, last(next_date ORDER BY run_date) AS valid_to,
  display_name, location, reputation
FROM runs GROUP BY id, display_name, location, reputation, run
"""

POSTS_AS_OF_DATE = """
SELECT post_id,
  last(text ORDER BY creation_date, id) FILTER (post_history_type_id IN (1, 4, 7)) AS title,
  last(text ORDER BY creation_date, id) FILTER (post_history_type_id IN (2, 5, 8)) AS body,
  last(text ORDER BY creation_date, id) FILTER (post_history_type_id IN (3, 6, 9)) AS tags,
  count(DISTINCT revision_guid) AS revisions, max(creation_date) AS last_revised
FROM forum_post_history WHERE post_history_type_id BETWEEN 1 AND 9 AND year(creation_date) < 2022
GROUP BY 1
"""

TAG_EDIT_CHANGES = f"""
WITH versions AS (
  SELECT post_id, {tag_set("text")} AS new_tags,
    lag({tag_set("text")}) OVER (PARTITION BY post_id ORDER BY creation_date, id) AS old_tags
  FROM (SELECT DISTINCT * FROM forum_post_history WHERE post_history_type_id IN (3, 6, 9) AND text IS NOT NULL))
SELECT tag, count(*) FILTER (tag IN new_tags) AS added, count(*) FILTER (tag IN old_tags) AS removed,
  count(DISTINCT post_id) AS posts
FROM (SELECT *, unnest(new_tags || old_tags) AS tag FROM versions WHERE old_tags IS NOT NULL)
WHERE (tag IN new_tags) <> (tag IN old_tags)
GROUP BY 1
"""

POST_SCORE_TIMELINE = """
SELECT *, (sum(up_votes - down_votes) OVER (PARTITION BY post_id ORDER BY vote_date))::bigint AS running_score
FROM (SELECT post_id, creation_date::date AS vote_date, count(DISTINCT id) FILTER (vote_type_id = 2) AS up_votes,
        count(DISTINCT id) FILTER (vote_type_id = 3) AS down_votes
      FROM forum_votes WHERE vote_type_id IN (2, 3) AND creation_date IS NOT NULL GROUP BY 1, 2)
"""

CLOSINGS_BY_REASON = """
SELECT year(creation_date)::int AS closing_year, comment AS reason, count(*) AS closings,
  count(*) FILTER (EXISTS (
    SELECT 1 FROM forum_post_history r
    WHERE r.post_history_type_id = 11 AND r.post_id = c.post_id AND r.creation_date > c.creation_date)) AS reopened
FROM (SELECT DISTINCT * FROM forum_post_history WHERE post_history_type_id = 10) c
GROUP BY 1, 2
"""
