"""Tests that every plan with an exact result matches its reference SQL on real, edge-case and empty tables."""

import pytest

from tests import samples
from tests.comparing import assert_matches_sql
from threadmill.graph import sql as graph_sql
from threadmill.history import sql as history_sql
from threadmill.ingest import sql as ingest_sql
from threadmill.plans import graph, history, ingest, profiling, reports, streaming
from threadmill.profiling import sql as profiling_sql
from threadmill.reports import sql as reports_sql
from threadmill.streaming import sql as streaming_sql

SQL_BY_PLAN = {
    ingest.ingest_badges: ingest_sql.BADGES_TABLE,
    ingest.ingest_comments: ingest_sql.COMMENTS_TABLE,
    ingest.ingest_post_history: ingest_sql.POST_HISTORY_TABLE,
    ingest.ingest_post_links: ingest_sql.POST_LINKS_TABLE,
    ingest.ingest_posts: ingest_sql.POSTS_TABLE,
    ingest.ingest_tags: ingest_sql.TAGS_TABLE,
    ingest.ingest_users: ingest_sql.USERS_TABLE,
    ingest.ingest_votes: ingest_sql.VOTES_TABLE,
    ingest.ingest_snapshot: ingest_sql.SNAPSHOT_COUNTS,
    ingest.restart_snapshot_ingest: ingest_sql.RESUMED_SNAPSHOT_COUNTS,
    ingest.backfill_snapshots: ingest_sql.BACKFILL_OUTCOMES,
    ingest.validate_dump_files: ingest_sql.LINE_COUNTS,
    ingest.quarantine_bad_lines: ingest_sql.INVALID_LINES,
    ingest.schema_drift: ingest_sql.SCHEMA_DRIFT,
    ingest.infer_schema: ingest_sql.INFERRED_FIELDS,
    ingest.retype_inferred_tags: ingest_sql.RETYPED_TAGS,
    ingest.dump_to_top_tags_by_year: ingest_sql.TOP_TAGS_OF_EXPORT,
    profiling.raw_dump_profile: profiling_sql.ATTRIBUTE_PROFILE,
    profiling.preview_dump_rows: profiling_sql.FIRST_ROWS,
    profiling.row_counts: profiling_sql.ROW_COUNTS,
    profiling.summary_profile: profiling_sql.SUMMARY_PROFILE,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.repeated_id_audit: profiling_sql.REPEATED_IDS,
    profiling.reference_audit: profiling_sql.DANGLING_REFERENCES,
    profiling.post_counter_reconciliation: profiling_sql.STALE_POST_COUNTERS,
    profiling.roundtrip_audit: profiling_sql.MATCHING_PROFILES,
    reports.posts_per_day: reports_sql.POSTS_PER_DAY,
    reports.posts_per_month: reports_sql.POSTS_PER_MONTH,
    reports.new_users_per_month: reports_sql.NEW_USERS_PER_MONTH,
    reports.posts_vs_new_users: reports_sql.POSTS_VS_NEW_USERS,
    reports.daily_activity_trend: reports_sql.DAILY_ACTIVITY_TREND,
    reports.weekly_rhythm: reports_sql.WEEKLY_RHYTHM,
    reports.top_tags: reports_sql.TOP_TAGS,
    reports.split_tags: reports_sql.SPLIT_TAGS,
    reports.tag_daily_counts: reports_sql.TAG_DAILY_COUNTS,
    reports.top_tag_daily_counts: reports_sql.TOP_TAG_DAILY_COUNTS,
    reports.top_tag_totals: reports_sql.TOP_TAG_TOTALS,
    reports.tag_count_reconciliation: reports_sql.TAG_COUNT_RECONCILIATION,
    reports.unlisted_tags: reports_sql.UNLISTED_TAGS,
    reports.top_tags_by_year: reports_sql.TOP_TAGS_BY_YEAR,
    reports.tag_totals_in_period: reports_sql.TAG_TOTALS_IN_PERIOD,
    reports.top_tags_in_period: reports_sql.TOP_TAGS_IN_PERIOD,
    reports.tag_year_trends: reports_sql.TAG_YEAR_TRENDS,
    reports.tag_cooccurrence: reports_sql.TAG_COOCCURRENCE,
    reports.frequent_tag_sets: reports_sql.FREQUENT_TAG_SETS,
    reports.tag_answer_health: reports_sql.TAG_ANSWER_HEALTH,
    reports.top_questions_per_tag: reports_sql.TOP_QUESTIONS_PER_TAG,
    reports.top_answerers_per_tag: reports_sql.TOP_ANSWERERS_PER_TAG,
    reports.top_scored_questions: reports_sql.TOP_SCORED_QUESTIONS,
    reports.lowest_scored_questions: reports_sql.LOWEST_SCORED_QUESTIONS,
    reports.most_viewed_questions: reports_sql.MOST_VIEWED_QUESTIONS,
    reports.most_commented_questions: reports_sql.MOST_COMMENTED_QUESTIONS,
    reports.question_acceptance: reports_sql.QUESTION_ACCEPTANCE,
    reports.unanswered_backlog: reports_sql.UNANSWERED_BACKLOG,
    reports.question_threads: reports_sql.QUESTION_THREADS,
    reports.bounty_outcomes: reports_sql.BOUNTY_OUTCOMES,
    reports.longest_tenure_users: reports_sql.LONGEST_TENURE_USERS,
    reports.tenure_by_signup_year: reports_sql.TENURE_BY_SIGNUP_YEAR,
    reports.user_activity_summary: reports_sql.USER_ACTIVITY_SUMMARY,
    reports.signup_cohort_retention: reports_sql.SIGNUP_COHORT_RETENTION,
    reports.newcomer_returns: reports_sql.NEWCOMER_RETURNS,
    reports.badge_summary: reports_sql.BADGE_SUMMARY,
    reports.publish_reports: reports_sql.CHART_POINTS,
    history.snapshot_diff: history_sql.EXPORT_DIFFERENCES,
    history.merge_post_snapshots: history_sql.MERGED_POSTS,
    history.user_profile_versions: history_sql.USER_PROFILE_VERSIONS,
    history.posts_as_of_date: history_sql.POSTS_AS_OF_DATE,
    history.tag_edit_changes: history_sql.TAG_EDIT_CHANGES,
    history.post_score_timeline: history_sql.POST_SCORE_TIMELINE,
    history.closings_by_reason: history_sql.CLOSINGS_BY_REASON,
    streaming.stream_ingest_dump: ingest_sql.FILE_COUNTS,
    streaming.stream_posts_per_day: streaming_sql.DAILY_POST_COUNTS,
    streaming.stream_top_tags_per_month: streaming_sql.MONTHLY_TOP_TAGS,
    streaming.stream_vote_tallies: streaming_sql.VOTE_TALLIES,
    streaming.stream_answers_within_day: streaming_sql.ANSWERS_WITHIN_DAY,
    streaming.stream_current_revisions: streaming_sql.CURRENT_REVISIONS,
    streaming.stream_comment_sessions: streaming_sql.COMMENT_SESSIONS,
    graph.linked_post_groups: graph_sql.LINKED_POST_GROUPS,
    graph.duplicate_roots: graph_sql.DUPLICATE_ROOTS,
    graph.hops_to_top_questions: graph_sql.HOPS_TO_TOP_QUESTIONS,
}

parametrize_plans = pytest.mark.parametrize(
    "plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__
)


@parametrize_plans
def test_matches_sql_on_real_data(spark, small_forum, plan):
    assert_matches_sql(plan(spark, small_forum), small_forum, SQL_BY_PLAN[plan])


@parametrize_plans
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, odd_forum, small_keys_are_hot, plan
):
    assert_matches_sql(plan(spark, odd_forum), odd_forum, SQL_BY_PLAN[plan])


@parametrize_plans
def test_matches_sql_on_empty_tables(spark, empty_forum, plan):
    assert_matches_sql(plan(spark, empty_forum), empty_forum, SQL_BY_PLAN[plan])


@pytest.mark.parametrize(
    "plan",
    [
        ingest.schema_drift,
        ingest.infer_schema,
        profiling.preview_dump_rows,
        history.snapshot_diff,
        history.merge_post_snapshots,
        history.user_profile_versions,
    ],
)
def test_matches_sql_on_raw_files_instead_of_line_archive(
    spark, odd_forum, tmp_path, plan
):
    for (run_date, source_name), lines in samples.make_edge_case_tables()[
        "files"
    ].items():
        samples.write_raw(tmp_path, run_date, source_name, lines)
    assert_matches_sql(plan(spark, str(tmp_path)), odd_forum, SQL_BY_PLAN[plan])
