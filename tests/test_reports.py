"""Tests for report behaviour the SQL comparison does not cover: row order, saved output, parameters and estimates."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from tests import samples
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import make_answer, make_question
from threadmill.plans import reports as plans
from threadmill.reports import publishing, questions, subjects, tags, users
from threadmill.sources import layout
from threadmill.sources.tables import write_snapshot, write_table


@pytest.mark.parametrize(
    ("plan", "column", "descending"),
    [
        (plans.posts_per_day, "creation_date", True),
        (plans.posts_per_month, "creation_date_month", True),
        (plans.new_users_per_month, "creation_date_month", True),
        (plans.top_tag_daily_counts, "creation_date", True),
        (plans.top_tags, "count", False),
        (plans.top_tags_by_year, "creation_year", False),
        (plans.top_tags_in_period, "sum", False),
        (plans.longest_tenure_users, "time_on_forum_in_seconds", True),
        (plans.top_scored_questions, "score", True),
        (plans.lowest_scored_questions, "score", False),
        (plans.most_viewed_questions, "view_count", True),
        (plans.most_commented_questions, "comment_count", True),
    ],
)
def test_report_rows_are_sorted_in_display_order(
    spark, small_forum, plan, column, descending
):
    values = [row[column] for row in plan(spark, small_forum).collect()]
    assert len(values) > 1
    assert values == sorted(values, reverse=descending)


def test_tag_strings_are_split_without_cleaning(spark):
    expected = {
        "<a><b>": ["a", "b"],
        None: None,
        "": [""],
        "<>": [""],
        "<a><a>": ["a", "a"],
        "a": ["a"],
    }
    expected |= {"<<a>>": ["<a>"], "< A><>": [" A", ""], "<a>\n": ["a>\n"]}
    posts = samples.table(spark, "posts", [make_question(1, text) for text in expected])
    assert (
        dict(tags.with_tag_lists(posts).select("tags", "tags_split").collect())
        == expected
    )


def test_period_includes_full_start_and_end_dates(spark):
    timestamps = {
        "<before>": datetime(2019, 2, 28, 23, 59, 59, 999_999),
        "<first>": datetime(2019, 3, 1),
        "<last>": datetime(2019, 3, 31, 23, 59, 59, 999_999),
        "<after>": datetime(2019, 4, 1),
    }
    posts = samples.table(
        spark,
        "posts",
        [make_question(1, text, created) for text, created in timestamps.items()],
    )
    assert_same_rows(
        tags.tag_totals_in_period(posts, date(2019, 3, 1), date(2019, 3, 31)),
        [("first", 1), ("last", 1)],
    )


def test_saved_pivot_handles_special_characters_and_case_collisions_in_tags(
    spark, tmp_path
):
    posts = [
        make_question(1, "<.net><c#><c#>", datetime(2020, 1, 1)),
        make_question(2, "<C#><c++>", datetime(2021, 1, 1)),
    ]
    pivot_df = tags.pivot_tags_by_year(
        samples.table(spark, "posts", posts), [".net", "C#", "c#", "c++", "unused"]
    )
    write_table(pivot_df, f"{tmp_path}/crosstab")
    stored_df = spark.read.parquet(f"{tmp_path}/crosstab")
    assert stored_df.columns == ["creation_year", ".net", "C#", "c#_", "c++", "unused"]
    assert_same_rows(
        stored_df, [(2020, 1, None, 2, None, None), (2021, None, 1, None, 1, None)]
    )


def test_tenure_truncates_both_timestamps_to_seconds(spark):
    created = datetime(2020, 1, 1, 0, 0, 0, 900_000)
    last_seen = datetime(2020, 1, 1, 0, 0, 1, 100_000)
    users_df = samples.table(
        spark,
        "users",
        [{"id": 1, "creation_date": created, "last_access_date": last_seen}],
    )
    assert (
        users.get_longest_tenure_users(users_df).first().time_on_forum_in_seconds == 1
    )


def test_large_thread_answers_stay_ordered_across_sorted_runs(spark, monkeypatch):
    monkeypatch.setattr(questions, "_RUN_BITS", 3)
    answers = [
        make_answer(post_id, 1000, score=post_id % 3) for post_id in range(-100, 200)
    ]
    posts = samples.table(spark, "posts", [make_question(1000), *answers])
    (thread,) = questions.summarize_threads(
        posts, samples.table(spark, "comments", [])
    ).collect()
    assert thread.answer_ids == sorted(
        range(-100, 200), key=lambda post_id: (-(post_id % 3), post_id)
    )


def test_question_is_removed_from_backlog_only_once(spark):
    january, february, april = (datetime(2020, month, 1) for month in (1, 2, 4))
    posts = [
        make_question(1, created=january),
        make_question(2, created=january, closed_date=february),
        make_answer(3, 2, april),
        make_question(4, created=april),
        make_answer(5, 4, january),
    ]
    assert_same_rows(
        questions.compute_unanswered_backlog(samples.table(spark, "posts", posts)),
        [
            (january.date(), 2, 0, 0, 2),
            (february.date(), 0, 0, 1, 1),
            (april.date(), 1, 1, 0, 1),
        ],
    )


def test_republishing_overwrites_reports_for_run_date(spark, tmp_path):
    root, run_date = str(tmp_path), date(2021, 1, 5)
    for post_ids in ([1, 2, 3], [1]):
        rows = {
            "posts": [make_question(post_id, "<a>") for post_id in post_ids],
            "users": [],
            "tags": [],
        }
        write_snapshot(
            spark,
            {name: samples.table(spark, name, rows[name]) for name in rows},
            root,
            run_date,
        )
        chart_points = publishing.publish_reports(spark, root, run_date)
    assert_same_rows(
        chart_points,
        [("activity", "posts", "2020-02", 1), ("top_tags_in_period", "2020", "a", 1)],
    )
    assert to_sorted_rows(
        spark.read.parquet(layout.report_table(root, run_date, "question_acceptance"))
    ) == [(1, 0, 1)]


def test_active_user_estimates_are_close_to_exact_counts(spark, any_forum):
    users_by_period = defaultdict(set)
    for table_name, column in [
        ("posts", "owner_user_id"),
        ("comments", "user_id"),
        ("post_history", "user_id"),
    ]:
        for row in samples.read_table_rows(any_forum, table_name):
            if row[column] is not None:
                for period_format in ("%Y-%m", "%Y", "all"):
                    users_by_period[row["creation_date"].strftime(period_format)].add(
                        row[column]
                    )
    expected = {
        period: pytest.approx(len(user_ids), rel=0.03)
        for period, user_ids in users_by_period.items()
    }
    assert dict(plans.approx_active_users(spark, any_forum).collect()) == expected


def test_view_quantiles_are_within_rank_error_bound(spark, any_forum):
    views_by_tag = defaultdict(list)
    for post in samples.read_table_rows(any_forum, "posts"):
        if post["post_type_id"] == 1 and post["view_count"] is not None:
            for tag in samples.parse_post_tags(post):
                views_by_tag[tag].append(post["view_count"])
    actual = {
        row.tag: row
        for row in plans.approx_view_quantiles_per_tag(spark, any_forum).collect()
    }
    assert actual.keys() == views_by_tag.keys()
    for tag, values in views_by_tag.items():
        n = len(values)
        assert actual[tag].questions == n
        for name, quantile in subjects.VIEW_QUANTILES.items():
            allowed = {
                value
                for rank, value in enumerate(sorted(values), 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            }
            assert actual[tag][name] in allowed
