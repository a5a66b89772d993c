"""DuckDB reference queries for the reports. Tests validate the Spark output against their results."""


def tag_list(tags_expr: str) -> str:
    """Return a SQL expression that splits a tag string into a list of tags."""
    return f"string_split(regexp_replace(regexp_replace({tags_expr}, '^<', ''), '>$', ''), '><')"


def tag_set(tags_expr: str) -> str:
    """Return a SQL expression for the distinct, non-empty tags in a tag string."""
    return f"list_distinct([piece FOR piece IN {tag_list(tags_expr)} IF piece <> ''])"


_MONTH = "date_trunc('month', creation_date)::date"
_TENURE_SECONDS = (
    "(floor(epoch(last_access_date)) - floor(epoch(creation_date)))::bigint"
)
_POST_TAGS = (
    f"(SELECT creation_date, unnest({tag_list('tags')}) AS tag FROM forum_posts)"
)
_QUESTIONS = "(SELECT * FROM forum_posts WHERE post_type_id = 1)"
_ANSWERS = "(SELECT * FROM forum_posts WHERE post_type_id = 2)"
_QUESTION_TAGS = f"(SELECT *, unnest({tag_set('tags')}) AS tag FROM {_QUESTIONS})"
_TOP_TAG_NAMES = """(
  SELECT DISTINCT tag_name AS tag
  FROM (SELECT tag_name FROM forum_tags ORDER BY count DESC NULLS LAST, tag_name NULLS LAST LIMIT 5)
  WHERE tag_name IS NOT NULL)"""
_TOP_POST_TAGS = f"(SELECT * FROM {_POST_TAGS} WHERE tag IN {_TOP_TAG_NAMES})"

POSTS_PER_DAY = "SELECT creation_date::date AS creation_date, count(*) AS count FROM forum_posts GROUP BY 1"

POSTS_PER_MONTH = f"SELECT {_MONTH} AS creation_date_month, count(*) AS count FROM forum_posts GROUP BY 1"

NEW_USERS_PER_MONTH = f"SELECT {_MONTH} AS creation_date_month, count(*) AS count FROM forum_users GROUP BY 1"

POSTS_VS_NEW_USERS = f"""
SELECT creation_date_month, coalesce(p.count, 0) AS posts, coalesce(u.count, 0) AS new_users
FROM ({POSTS_PER_MONTH}) p FULL JOIN ({NEW_USERS_PER_MONTH}) u USING (creation_date_month)
"""

DAILY_ACTIVITY_TREND = """
WITH created AS (
  SELECT 'post' AS kind, id, creation_date::date AS day FROM forum_posts
  UNION SELECT 'comment', id, creation_date::date FROM forum_comments
  UNION SELECT 'vote', id, creation_date::date FROM forum_votes
  UNION SELECT 'user', id, creation_date::date FROM forum_users),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day FROM created),
daily AS (
  SELECT day AS activity_date,
    count(*) FILTER (kind = 'post') AS posts, count(*) FILTER (kind = 'comment') AS comments,
    count(*) FILTER (kind = 'vote') AS votes, count(*) FILTER (kind = 'user') AS new_users
  FROM calendar LEFT JOIN created USING (day) GROUP BY 1)
SELECT *, avg(posts) OVER (ORDER BY activity_date ROWS 27 PRECEDING) AS posts_avg_28d,
  (sum(posts) OVER (ORDER BY activity_date))::bigint AS posts_to_date
FROM daily
"""

WEEKLY_RHYTHM = """
SELECT isodow(creation_date)::int AS weekday, hour(creation_date)::int AS hour,
  count(*) FILTER (kind = 1) AS questions, count(*) FILTER (kind = 2) AS answers, count(*) FILTER (kind = 0) AS comments
FROM (SELECT post_type_id AS kind, id, creation_date FROM forum_posts WHERE post_type_id IN (1, 2)
      UNION SELECT 0, id, creation_date FROM forum_comments)
GROUP BY 1, 2
"""

TOP_TAGS = "SELECT tag_name, count FROM forum_tags ORDER BY count DESC, tag_name NULLS LAST LIMIT 15"

SPLIT_TAGS = f"SELECT id, tags, {tag_list('tags')} AS tags_split FROM forum_posts"

TAG_DAILY_COUNTS = f"SELECT creation_date::date AS creation_date, tag, count(*) AS count FROM {_POST_TAGS} GROUP BY 1, 2"

TOP_TAG_DAILY_COUNTS = (
    f"SELECT * FROM ({TAG_DAILY_COUNTS}) WHERE tag IN {_TOP_TAG_NAMES}"
)

TOP_TAG_TOTALS = f"SELECT tag, count(*) AS total FROM {_TOP_POST_TAGS} GROUP BY 1"

TOP_TAG_YEARLY_COUNTS = f"""
SELECT year(creation_date)::int AS creation_year, tag, count(*) AS count FROM {_TOP_POST_TAGS} GROUP BY 1, 2
"""

_NUMBERED_COLUMNS = ", ".join(
    f"names[{position}] AS tag_{position}, max(count) FILTER (tag = names[{position}]) AS count_{position}"
    for position in range(1, 6)
)

TOP_TAGS_BY_YEAR = f"""
SELECT creation_year, {_NUMBERED_COLUMNS}
FROM (SELECT *, (SELECT list(tag ORDER BY tag) FROM {_TOP_TAG_NAMES}) AS names FROM ({TOP_TAG_YEARLY_COUNTS}))
GROUP BY creation_year, names
"""

TAG_COUNT_RECONCILIATION = f"""
SELECT id AS tag_id, tag_name AS tag, count AS stored_count, count(u.tag) AS post_count,
  count = count(u.tag) AS matches
FROM forum_tags LEFT JOIN {_POST_TAGS} u ON u.tag = tag_name
GROUP BY 1, 2, 3
"""

UNLISTED_TAGS = f"""
SELECT tag, count(*) AS uses,
  (SELECT first(tag_name ORDER BY count DESC, tag_name) FROM forum_tags
   WHERE lower(trim(tag_name, ' ')) = lower(trim(tag, ' '))) AS likely_tag
FROM {_POST_TAGS} ANTI JOIN forum_tags ON tag_name = tag GROUP BY tag
"""

TAG_TOTALS_IN_PERIOD = f"SELECT tag, count(*) AS sum FROM {_POST_TAGS} WHERE year(creation_date) = 2022 GROUP BY 1"

TOP_TAGS_IN_PERIOD = f"{TAG_TOTALS_IN_PERIOD} ORDER BY sum DESC, tag LIMIT 15"

TAG_YEAR_TRENDS = f"""
WITH counts AS (
  SELECT year(creation_date)::int AS creation_year, tag, count(*) AS questions FROM {_QUESTION_TAGS} GROUP BY 1, 2)
SELECT c.*,
  c.questions / (SELECT count(*) FROM {_QUESTIONS} WHERE year(creation_date) = c.creation_year) AS share,
  (rank() OVER (PARTITION BY c.creation_year ORDER BY c.questions DESC))::int AS year_rank,
  c.questions - coalesce(b.questions, 0) AS change
FROM counts c LEFT JOIN counts b ON b.tag = c.tag AND b.creation_year = c.creation_year - 1
"""

TAG_COOCCURRENCE = f"""
WITH uses AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS with_tag FROM {_QUESTION_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions,
  count(*) * (SELECT count(DISTINCT id) FROM uses) / max(a.with_tag * b.with_tag) AS lift
FROM uses a JOIN uses b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2
"""

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE uses AS (SELECT id, tag FROM {_QUESTION_TAGS}),
subsets AS (
  SELECT id, [tag] AS members FROM uses
  UNION ALL
  SELECT s.id, list_append(members, tag) FROM subsets s JOIN uses u ON u.id = s.id AND u.tag > members[-1])
SELECT '<' || array_to_string(members, '><') || '>' AS tag_set, len(members)::int AS set_size,
  count(*) AS questions, count(*) / (SELECT count(DISTINCT id) FROM uses) AS support
FROM subsets WHERE len(members) >= 2
GROUP BY members
HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT count(DISTINCT id) FROM uses)
"""

TAG_ANSWER_HEALTH = f"""
WITH waits AS (
  SELECT q.*, (SELECT floor(epoch(min(a.creation_date))) FROM {_ANSWERS} a WHERE a.parent_id = q.id)
    - floor(epoch(q.creation_date)) AS wait
  FROM {_QUESTION_TAGS} q)
SELECT tag, count(*) AS questions, count(wait) AS answered, count(accepted_answer_id) AS accepted,
  count(closed_date) AS closed, median(CASE WHEN wait < 0 THEN 0 ELSE wait END) AS median_wait_seconds
FROM waits GROUP BY 1
"""

TOP_QUESTIONS_PER_TAG = f"""
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY score DESC, id))::int AS position,
  id AS question_id, title, score
FROM {_QUESTION_TAGS} QUALIFY position <= 10
"""

TOP_ANSWERERS_PER_TAG = f"""
WITH totals AS (
  SELECT tag, a.owner_user_id AS user_id, count(*) AS answers, sum(a.score)::bigint AS total_score,
    count(*) FILTER (a.id = q.accepted_answer_id) AS accepted
  FROM {_ANSWERS} a JOIN {_QUESTION_TAGS} q ON q.id = a.parent_id
  WHERE a.owner_user_id IS NOT NULL GROUP BY 1, 2)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, user_id))::int AS position,
  user_id, display_name, answers, total_score, accepted
FROM totals LEFT JOIN forum_users ON id = user_id QUALIFY position <= 5
"""

TOP_SCORED_QUESTIONS = (
    f"SELECT id, title, score, tags FROM {_QUESTIONS} ORDER BY score DESC, id LIMIT 10"
)

LOWEST_SCORED_QUESTIONS = (
    f"SELECT id, title, score FROM {_QUESTIONS} ORDER BY score, id LIMIT 5"
)

MOST_VIEWED_QUESTIONS = f"""
SELECT id, title, view_count, tags FROM {_QUESTIONS} ORDER BY view_count DESC NULLS LAST, id LIMIT 10
"""

MOST_COMMENTED_QUESTIONS = f"""
SELECT id, title, comment_count, tags FROM {_QUESTIONS} ORDER BY comment_count DESC NULLS LAST, id LIMIT 10
"""

QUESTION_ACCEPTANCE = f"""
SELECT count(*) FILTER (accepted_answer_id IS NULL) AS without_accepted,
  count(accepted_answer_id) AS with_accepted, count(*) AS questions
FROM {_QUESTIONS}
"""

_ANSWERED_AT = (
    f"(SELECT min(a.creation_date) FROM {_ANSWERS} a WHERE a.parent_id = q.id)"
)

UNANSWERED_BACKLOG = f"""
WITH lives AS (
  SELECT {_MONTH} AS opened,
    CASE WHEN answered_at <= coalesce(closed_date, answered_at) THEN 'answered'
      WHEN closed_date IS NOT NULL THEN 'closed' END AS fate,
    if(fate IS NULL, NULL, greatest(opened, date_trunc('month', if(fate = 'closed', closed_date, answered_at))::date))
      AS settled
  FROM (SELECT *, {_ANSWERED_AT} AS answered_at FROM {_QUESTIONS} q)),
months AS (SELECT opened AS month FROM lives UNION SELECT settled FROM lives WHERE settled IS NOT NULL)
SELECT month, count(*) FILTER (opened = month) AS asked,
  count(*) FILTER (settled = month AND fate = 'answered') AS answered,
  count(*) FILTER (settled = month AND fate = 'closed') AS closed,
  count(*) FILTER (settled IS NULL OR settled > month) AS backlog
FROM months JOIN lives ON opened <= month GROUP BY 1
"""

QUESTION_THREADS = f"""
WITH members AS (
  SELECT id AS thread, * FROM {_QUESTIONS} UNION ALL SELECT parent_id, * FROM {_ANSWERS}),
entries AS (
  SELECT thread, NULL AS comment_id, owner_user_id AS user_id, creation_date FROM members
  UNION ALL
  SELECT thread, c.id, c.user_id, c.creation_date FROM forum_comments c JOIN members m ON m.id = c.post_id),
activity AS (
  SELECT thread, count(DISTINCT comment_id) AS comments, count(DISTINCT user_id) AS participants,
    max(creation_date) AS last_activity
  FROM entries GROUP BY 1),
answers AS (SELECT parent_id AS thread, list(id ORDER BY score DESC, id) AS ids FROM {_ANSWERS} GROUP BY 1)
SELECT id AS question_id, title, year(creation_date)::int AS creation_year, coalesce(ids, []) AS answer_ids,
  coalesce(list_contains(ids, accepted_answer_id), false) AS has_accepted, comments, participants, last_activity
FROM {_QUESTIONS} JOIN activity ON thread = id LEFT JOIN answers USING (thread)
"""

BOUNTY_OUTCOMES = f"""
WITH offers AS (
  SELECT DISTINCT id AS vote_id, post_id, creation_date::date AS offered_on, bounty_amount
  FROM forum_votes WHERE vote_type_id = 8 AND creation_date IS NOT NULL)
SELECT o.*, count(*) FILTER (a.creation_date::date < offered_on) AS answers_before,
  count(*) FILTER (a.creation_date::date BETWEEN offered_on AND offered_on + 6) AS new_answers
FROM offers o LEFT JOIN {_ANSWERS} a ON a.parent_id = o.post_id
GROUP BY 1, 2, 3, 4
"""

LONGEST_TENURE_USERS = f"""
SELECT *, {_TENURE_SECONDS} AS time_on_forum_in_seconds FROM forum_users ORDER BY time_on_forum_in_seconds DESC, id LIMIT 5
"""

TENURE_BY_SIGNUP_YEAR = f"""
SELECT signup_year, count(*) AS users, count(*) FILTER (seconds < 86400) AS left_within_day,
  avg(seconds) AS mean_seconds,
  list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
  list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM (SELECT year(creation_date)::int AS signup_year, {_TENURE_SECONDS} AS seconds FROM forum_users)
GROUP BY 1
"""

USER_ACTIVITY_SUMMARY = """
WITH actions AS (
  SELECT owner_user_id AS user_id, 'post ' || post_type_id AS kind, id::varchar AS item, score, creation_date AS done
  FROM forum_posts WHERE post_type_id IN (1, 2)
  UNION SELECT user_id, 'comment', id::varchar, 0, creation_date FROM forum_comments
  UNION SELECT user_id, 'edit', revision_guid, 0, creation_date FROM forum_post_history
    WHERE post_history_type_id BETWEEN 4 AND 9
  UNION SELECT user_id, 'badge ' || class, id::varchar, 0, NULL FROM forum_badges)
SELECT id AS user_id, count(*) FILTER (kind = 'post 1') AS questions, count(*) FILTER (kind = 'post 2') AS answers,
  coalesce(sum(score), 0)::bigint AS post_score, count(*) FILTER (kind = 'comment') AS comments,
  count(DISTINCT item) FILTER (kind = 'edit') AS edits, count(*) FILTER (kind = 'badge 1') AS gold,
  count(*) FILTER (kind = 'badge 2') AS silver, count(*) FILTER (kind = 'badge 3') AS bronze,
  min(done) AS first_activity, max(done) AS last_activity
FROM forum_users LEFT JOIN actions ON user_id = id
GROUP BY 1
"""

SIGNUP_COHORT_RETENTION = f"""
WITH cohorts AS (
  SELECT id, {_MONTH} AS cohort_month, count(*) OVER (PARTITION BY {_MONTH}) AS cohort_size FROM forum_users),
actions AS (
  SELECT owner_user_id AS id, {_MONTH} AS active_month FROM forum_posts
  UNION SELECT user_id, {_MONTH} FROM forum_comments)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::int AS months_since, cohort_size,
  count(*) AS active_users, count(*) / cohort_size AS retention
FROM cohorts JOIN actions USING (id) WHERE active_month >= cohort_month
GROUP BY 1, 2, 3
"""

NEWCOMER_RETURNS = f"""
WITH debuts AS (
  SELECT *, max(creation_date) OVER (PARTITION BY owner_user_id) AS last_posted
  FROM forum_posts WHERE owner_user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY owner_user_id ORDER BY creation_date, id) = 1 AND post_type_id = 1)
SELECT year(creation_date)::int AS first_year,
  CASE WHEN wait <= 86400 THEN 'prompt' WHEN wait > 86400 THEN 'late' ELSE 'unanswered' END AS reception,
  count(*) AS newcomers, count(*) FILTER (floor(epoch(last_posted)) - floor(epoch(creation_date)) > 86400) AS returned,
  returned / newcomers AS return_rate
FROM (SELECT *, floor(epoch({_ANSWERED_AT})) - floor(epoch(creation_date)) AS wait FROM debuts q)
GROUP BY 1, 2
"""

BADGE_SUMMARY = """
SELECT name, class, tag_based, count(DISTINCT id) AS awards, count(DISTINCT user_id) AS holders,
  min(date) AS first_awarded, max(date) AS last_awarded, first(user_id ORDER BY date, id) AS first_user_id
FROM forum_badges GROUP BY 1, 2, 3
"""

CHART_POINTS = f"""
SELECT 'activity' AS chart, 'posts' AS series, strftime(creation_date_month, '%Y-%m') AS label, count AS value
FROM ({POSTS_PER_MONTH})
UNION ALL SELECT 'activity', 'new_users', strftime(creation_date_month, '%Y-%m'), count FROM ({NEW_USERS_PER_MONTH})
UNION ALL SELECT 'top_tags', 'stored', tag_name, count FROM ({TOP_TAGS})
UNION ALL SELECT 'top_tags_by_year', tag, creation_year::varchar, count FROM ({TOP_TAG_YEARLY_COUNTS})
UNION ALL SELECT 'top_tags_in_period', '2022', tag, sum FROM ({TOP_TAGS_IN_PERIOD})
"""
