"""DuckDB reference queries for the ingest plans. Tests compare the Spark results against these.

Lines are parsed with regular expressions here, so the two implementations share no XML parser.
"""

from __future__ import annotations

from collections.abc import Callable

from threadmill.reports.sql import TOP_TAG_YEARLY_COUNTS
from threadmill.sources.manifest import FORUM_MANIFEST, FORUM_TABLES, TableSpec


def union_all_tables(build_query: Callable[[TableSpec], str]) -> str:
    """Build a query for each of the eight tables and combine them with UNION ALL."""
    return "\nUNION ALL\n".join(f"({build_query(spec)})" for spec in FORUM_MANIFEST)


_ESCAPE = r"&(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);"
_EXCLUDED_CHARACTERS = r"<&\x00-\x08\x0B\x0C\x0E-\x1F"
_ATTRIBUTE = rf"""\s+([\pL_][\pL\pN_.-]*)\s*=\s*("(?:[^"{_EXCLUDED_CHARACTERS}]|{_ESCAPE})*"|''(?:[^''{_EXCLUDED_CHARACTERS}]|{_ESCAPE})*'')"""
_ROOT_NAME = r"[\pL_][\pL\pN_.-]*"
DECIMAL_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_DECLARED_FIELDS = ", ".join(
    str(
        (
            spec.source_name,
            spec.table_name,
            field.name[1:],
            field.dataType.simpleString(),
            not field.nullable,
        )
    )
    for spec in FORUM_MANIFEST
    for field in spec.raw_schema
)

_TYPE_CHECKS = {
    "int": r"regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS int) IS NOT NULL",
    "bigint": r"regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS bigint) IS NOT NULL",
    "double": f"regexp_full_match(value, '{DECIMAL_NUMBER}')",
    "boolean": "value IN ('True', 'true', 'False', 'false')",
    "timestamp": r"""regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
      AND try_cast(value AS timestamp) IS NOT NULL""",
}
_TYPE_CHECK_CASES = " ".join(
    f"WHEN '{type_name}' THEN {predicate}"
    for type_name, predicate in _TYPE_CHECKS.items()
)

# Defines the CTEs ``declared`` (manifest fields), ``sources``, ``cells`` (one row per attribute of each
# row line) and ``lines`` (every line with its kind).
WITH_PARSED_LINES = rf"""
WITH declared(source_name, table_name, attribute, data_type, required) AS (VALUES {_DECLARED_FIELDS}),
sources AS (SELECT DISTINCT source_name, table_name FROM declared),
shaped AS MATERIALIZED (
  SELECT *, regexp_replace(line, '^\x{{FEFF}}?[ \t\r]*|[ \t\r]*$', '', 'g') AS content,
    regexp_extract_all(content, '{_ATTRIBUTE}', 1) AS names,
    regexp_full_match(content, '<row(?:{_ATTRIBUTE})*\s*/>') AND list_unique(names) = len(names) AS is_row,
    regexp_full_match(content, '</{_ROOT_NAME}\s*>') AND NOT regexp_matches(content, '^</row\s*>') AS closes,
    regexp_full_match(content, '<{_ROOT_NAME}(?:{_ATTRIBUTE})*\s*>')
      AND NOT regexp_matches(content, '^<row[\s>]') AS opens
  FROM dump_lines),
decoded AS (
  SELECT line_id, run_date, source_name, attribute, concat(array_to_string([
    CASE WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::int) WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::int)
      WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>' WHEN piece = '&amp;' THEN '&'
      WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN '''' ELSE regexp_replace(piece, '[\t\r]', ' ', 'g') END
    FOR piece IN regexp_extract_all(quoted[2:-2], '&[^;]+;|[^&]+')], '')) AS value
  FROM (SELECT *, unnest(names) AS attribute, unnest(regexp_extract_all(content, '{_ATTRIBUTE}', 2)) AS quoted
        FROM shaped WHERE is_row)),
cells AS MATERIALIZED (
  SELECT *, CASE data_type {_TYPE_CHECK_CASES} ELSE true END AS fits
  FROM decoded LEFT JOIN declared USING (source_name, attribute)),
lines AS MATERIALIZED (
  SELECT *, CASE WHEN content = '' OR opens OR closes OR regexp_full_match(content, '<\?xml\s[^<>]*\?>') THEN 'frame'
    WHEN NOT is_row THEN 'malformed'
    WHEN line_id IN (SELECT line_id FROM cells WHERE NOT fits) THEN 'misfit' ELSE 'good' END AS kind
  FROM shaped JOIN sources USING (source_name))
"""


def valid_rows_query(spec: TableSpec) -> str:
    """Build a subquery for one source's valid, typed rows, including ``line_id`` and ``run_date``."""
    duckdb_types = {"timestamp": "timestamptz", "string": "varchar"}
    columns = ", ".join(
        f"(max(value) FILTER (attribute = '{field.name[1:]}'))"
        f"::{duckdb_types.get(field.dataType.simpleString(), field.dataType.simpleString())} AS {name}"
        for name, field in spec.fields_by_column.items()
    )
    return f"""(
      SELECT {columns}, line_id, l.run_date FROM lines l LEFT JOIN cells USING (line_id)
      WHERE kind = 'good' AND l.source_name = '{spec.source_name}' GROUP BY line_id, l.run_date)"""


def table_query(table_name: str, run_date: str = "2023-01-19") -> str:
    """Build the query for the table ingested from one export."""
    subquery = valid_rows_query(FORUM_TABLES[table_name])
    return f"SELECT * EXCLUDE (line_id, run_date) FROM {subquery} WHERE run_date = '{run_date}'"


BADGES_TABLE = WITH_PARSED_LINES + table_query("badges")
COMMENTS_TABLE = WITH_PARSED_LINES + table_query("comments")
POST_HISTORY_TABLE = WITH_PARSED_LINES + table_query("post_history")
POST_LINKS_TABLE = WITH_PARSED_LINES + table_query("post_links")
POSTS_TABLE = WITH_PARSED_LINES + table_query("posts")
TAGS_TABLE = WITH_PARSED_LINES + table_query("tags")
USERS_TABLE = WITH_PARSED_LINES + table_query("users")
VOTES_TABLE = WITH_PARSED_LINES + table_query("votes")

_FILE_STATS = """(
  SELECT l.run_date, l.source_name, l.table_name, count(*) AS line_count,
    count(*) FILTER (kind = 'frame') AS frame_lines, count(*) FILTER (kind = 'good') AS good_lines,
    count(*) FILTER (kind IN ('malformed', 'misfit')) AS bad_lines,
    count(*) FILTER (kind = 'good' AND (SELECT count(*) FROM cells c WHERE c.line_id = l.line_id AND c.required)
      < (SELECT count(*) FROM declared d WHERE d.source_name = l.source_name AND d.required)) AS missing_required,
    coalesce(arg_max(closes, l.line_id) FILTER (content <> ''), false) AS complete,
    count(DISTINCT if(data_type = 'string', value, try_cast(value AS bigint)::varchar)) FILTER (kind = 'good') AS ids
  FROM lines l LEFT JOIN cells i ON i.line_id = l.line_id AND i.attribute = 'Id' GROUP BY 1, 2, 3)"""

LINE_COUNTS = (
    f"{WITH_PARSED_LINES} SELECT * EXCLUDE (table_name, ids) FROM {_FILE_STATS}"
)

FILE_COUNTS = f"""{WITH_PARSED_LINES}
SELECT run_date, table_name, good_lines AS row_count, ids AS distinct_ids, bad_lines FROM {_FILE_STATS}
"""

SNAPSHOT_COUNTS = f"""{WITH_PARSED_LINES}
SELECT s.table_name, coalesce(good_lines, 0) AS row_count, coalesce(bad_lines, 0) AS bad_lines
FROM sources s LEFT JOIN {_FILE_STATS} f ON f.table_name = s.table_name AND run_date = '2023-01-19'
"""

RESUMED_SNAPSHOT_COUNTS = f"""{WITH_PARSED_LINES}
SELECT s.table_name, if(s.table_name < 'posts', 1, 2) AS attempt, coalesce(good_lines, 0) AS row_count,
  coalesce(ids, 0) AS distinct_ids
FROM sources s LEFT JOIN {_FILE_STATS} f ON f.table_name = s.table_name AND run_date = '2023-01-19'
"""

BACKFILL_OUTCOMES = f"""{WITH_PARSED_LINES}
SELECT run_date, table_name,
  CASE WHEN table_name = first_broken THEN 'failed'
    WHEN table_name > first_broken THEN 'cancelled' ELSE 'loaded' END AS status,
  CASE WHEN status = 'loaded' THEN good_lines END AS row_count
FROM (SELECT *, min(table_name) FILTER (complete IS NOT TRUE) OVER (PARTITION BY run_date) AS first_broken
      FROM (SELECT table_name, unnest((SELECT list(DISTINCT run_date) FROM dump_lines)) AS run_date FROM sources)
      LEFT JOIN {_FILE_STATS} USING (run_date, table_name))
"""

INVALID_LINES = f"""{WITH_PARSED_LINES}
SELECT line_id, run_date, source_name, kind AS reason, line FROM lines WHERE kind IN ('malformed', 'misfit')
"""

SCHEMA_DRIFT = f"""{WITH_PARSED_LINES},
seen AS (
  SELECT run_date, source_name, attribute, data_type, count(*) AS present, count(*) FILTER (NOT fits) AS misfits
  FROM cells JOIN sources USING (source_name) GROUP BY ALL),
expected AS (
  SELECT run_date, source_name, attribute, required, file_rows, coalesce(present, 0) AS present
  FROM (SELECT run_date, source_name, count(*) AS file_rows FROM lines WHERE is_row GROUP BY ALL)
  JOIN declared USING (source_name) LEFT JOIN seen USING (run_date, source_name, attribute))
SELECT * FROM (
  SELECT run_date, source_name, attribute, 'unknown' AS issue, present AS row_count FROM seen WHERE data_type IS NULL
  UNION ALL SELECT run_date, source_name, attribute, 'misfit', misfits FROM seen
  UNION ALL SELECT run_date, source_name, attribute, 'missing_required', file_rows - present FROM expected
    WHERE required
  UNION ALL SELECT run_date, source_name, attribute, 'never_present', file_rows FROM expected
    WHERE NOT required AND present = 0)
WHERE row_count > 0
"""

INFERRED_FIELDS = rf"""{WITH_PARSED_LINES}
SELECT source_name, '_' || attribute AS field,
  (row_number() OVER (PARTITION BY source_name ORDER BY attribute))::int AS position,
  CASE WHEN bool_and({_TYPE_CHECKS["bigint"]}) FILTER (value <> '') THEN 'bigint'
    WHEN bool_and({_TYPE_CHECKS["double"]}) FILTER (value <> '') THEN 'double'
    WHEN bool_and({_TYPE_CHECKS["boolean"]}) FILTER (value <> '') THEN 'boolean'
    WHEN bool_and({_TYPE_CHECKS["timestamp"]}) FILTER (value <> '') THEN 'timestamp'
    ELSE 'string' END AS data_type,
  count(*) < (SELECT count(*) FROM shaped s WHERE is_row AND s.source_name = c.source_name AND run_date = '2023-01-19')
    AS nullable,
  lower(regexp_replace(attribute, '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name
FROM cells c WHERE run_date = '2023-01-19' GROUP BY source_name, attribute
"""

RETYPED_TAGS = f"""{WITH_PARSED_LINES}
SELECT (max(value) FILTER (attribute = 'Count' AND fits))::int AS _Count,
  max(value) FILTER (attribute = 'ExcerptPostId') AS _ExcerptPostId, max(value) FILTER (attribute = 'Id') AS _Id,
  max(value) FILTER (attribute = 'TagName') AS _TagName, max(value) FILTER (attribute = 'WikiPostId') AS _WikiPostId
FROM lines l LEFT JOIN cells USING (line_id)
WHERE is_row AND l.source_name = 'Tags' AND l.run_date = '2023-01-10' GROUP BY line_id
"""

TOP_TAGS_OF_EXPORT = f"""{WITH_PARSED_LINES},
forum_posts AS ({table_query("posts")}), forum_tags AS ({table_query("tags")})
{TOP_TAG_YEARLY_COUNTS}
"""
