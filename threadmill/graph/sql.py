"""DuckDB reference queries for the graph plans. Tests compare the Spark results against these."""

from threadmill.reports.sql import MOST_VIEWED_QUESTIONS

_EDGES_CTE = """steps AS MATERIALIZED (
  SELECT post_id AS here, related_post_id AS there FROM forum_post_links
  UNION SELECT related_post_id, post_id FROM forum_post_links)"""

LINKED_POST_GROUPS = f"""
WITH RECURSIVE {_EDGES_CTE},
reached(post_id, origin) AS (
  SELECT here, here FROM steps GROUP BY here HAVING here <= min(there)
  UNION SELECT there, origin FROM reached JOIN steps ON here = post_id WHERE there > origin)
SELECT post_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY 1
"""

DUPLICATE_ROOTS = """
WITH RECURSIVE marks AS MATERIALIZED (
  SELECT post_id, last(related_post_id ORDER BY creation_date, id) AS target
  FROM forum_post_links WHERE link_type_id = 3 AND post_id <> related_post_id GROUP BY 1),
rooted(post_id, root_id, hops) AS (
  SELECT post_id, target, 1 FROM marks WHERE target NOT IN (SELECT post_id FROM marks)
  UNION ALL SELECT m.post_id, root_id, hops + 1 FROM marks m JOIN rooted r ON r.post_id = m.target)
SELECT post_id, root_id, hops, root_id IS NULL AS cyclic FROM marks LEFT JOIN rooted USING (post_id)
"""

HOPS_TO_TOP_QUESTIONS = f"""
WITH RECURSIVE {_EDGES_CTE},
reached(post_id, hops, nearest_question_id) USING KEY (post_id) AS (
  SELECT id, 0, id FROM ({MOST_VIEWED_QUESTIONS})
  UNION ALL
  SELECT there, min(hops) + 1, min(nearest_question_id) FROM reached JOIN steps ON here = post_id
  WHERE there NOT IN (SELECT post_id FROM recurring.reached) GROUP BY there)
SELECT * FROM reached
"""
