"""Batch equivalents of the streaming jobs in DuckDB SQL. Tests compare the streaming results against these."""

from threadmill.reports.sql import tag_list

DAILY_POST_COUNTS = """
SELECT creation_date::date AS creation_date, count(*) AS count, count(*) FILTER (post_type_id = 1) AS questions,
  count(*) FILTER (post_type_id = 2) AS answers
FROM forum_posts GROUP BY 1
"""

MONTHLY_TOP_TAGS = f"""
SELECT creation_date_month,
  (row_number() OVER (PARTITION BY creation_date_month ORDER BY count(*) DESC, tag))::int AS position,
  tag, count(*) AS count
FROM (SELECT date_trunc('month', creation_date)::date AS creation_date_month, unnest({tag_list("tags")}) AS tag
      FROM forum_posts)
WHERE tag IN (SELECT tag_name FROM forum_tags)
GROUP BY creation_date_month, tag QUALIFY position <= 15
"""

VOTE_TALLIES = """
SELECT post_id, count(*) FILTER (vote_type_id = 2) AS up_votes, count(*) FILTER (vote_type_id = 3) AS down_votes,
  count(*) FILTER (vote_type_id = 5) AS favorites, up_votes - down_votes AS score, max(creation_date) AS last_vote_date
FROM (SELECT DISTINCT * FROM forum_votes) GROUP BY 1
"""

ANSWERS_WITHIN_DAY = """
SELECT a.id AS answer_id, q.id AS question_id, q.creation_date AS asked_at, a.creation_date AS answered_at
FROM forum_posts a JOIN forum_posts q ON q.id = a.parent_id
WHERE a.post_type_id = 2 AND q.post_type_id = 1
  AND a.creation_date BETWEEN q.creation_date AND q.creation_date + INTERVAL 24 HOUR
"""

CURRENT_REVISIONS = """
SELECT post_id, ['title', 'body', 'tags'][(post_history_type_id - 1) % 3 + 1] AS field, id AS history_id,
  creation_date AS revised_at, text
FROM forum_post_history WHERE post_history_type_id BETWEEN 1 AND 9
QUALIFY row_number() OVER (PARTITION BY post_id, field ORDER BY creation_date DESC, id DESC) = 1
"""

COMMENT_SESSIONS = """
WITH pauses AS (
  SELECT *, creation_date > lag(creation_date) OVER (PARTITION BY user_id ORDER BY creation_date) + INTERVAL 30 MINUTE
    AS after_pause
  FROM (SELECT DISTINCT id, user_id, creation_date FROM forum_comments WHERE user_id IS NOT NULL))
SELECT user_id, min(creation_date) AS session_start, max(creation_date) AS session_end, count(*) AS comments
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY creation_date) AS session_no
      FROM pauses)
GROUP BY user_id, session_no
"""
