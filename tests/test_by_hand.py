"""Test each plan against hand-computed results on a tiny forum dataset."""

from datetime import date, datetime

import pytest

from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_answer, make_question
from threadmill.plans import (
    PREVIOUS_RUN_DATE,
    RUN_DATE,
    history,
    ingest,
    profiling,
    reports,
)
from threadmill.reports.combinations import compute_tag_cooccurrence

# Four days spanning a year boundary. Sunday is skipped to leave a day with no activity.
THURSDAY = datetime(2021, 12, 30, 9)
FRIDAY = datetime(2021, 12, 31, 9)
SATURDAY = datetime(2022, 1, 1, 9)
MONDAY = datetime(2022, 1, 3, 9)
ANN, BOB, GONE = 1, 2, 404


def make_history_event(row_id, history_type_id, created, **columns) -> dict:
    return {
        "id": row_id,
        "post_id": 1,
        "post_history_type_id": history_type_id,
        "creation_date": created,
    } | columns


def make_badge(row_id, user_id, awarded, badge_class=3) -> dict:
    return {
        "id": row_id,
        "user_id": user_id,
        "name": "Nice",
        "date": awarded,
        "class": badge_class,
        "tag_based": False,
    }


TABLES = {
    "users": [
        {"id": ANN, "display_name": "Ann", "creation_date": THURSDAY},
        {"id": BOB, "display_name": "Bob", "creation_date": FRIDAY},
        {"id": 3, "creation_date": FRIDAY},
    ],
    "posts": [
        make_question(
            1,
            "<a><b><a>",
            THURSDAY,
            title="one",
            owner_user_id=ANN,
            accepted_answer_id=11,
            score=2,
        ),
        make_question(
            2,
            "<a><b><c>",
            SATURDAY,
            title="two",
            owner_user_id=ANN,
            accepted_answer_id=11,
        ),
        make_question(3, "<c>", SATURDAY),
        make_question(4, None, SATURDAY),
        make_answer(11, 1, FRIDAY, owner_user_id=BOB, score=1),
        make_answer(12, 1, MONDAY, owner_user_id=GONE, score=5),
        make_answer(10, 1, MONDAY, owner_user_id=BOB, score=1),
    ],
    "comments": [{"id": 1, "post_id": 11, "user_id": ANN, "creation_date": SATURDAY}]
    * 2,
    "votes": [
        {
            "id": 1,
            "post_id": 1,
            "vote_type_id": 8,
            "creation_date": SATURDAY,
            "bounty_amount": 50,
        }
    ]
    * 2
    + [{"id": 2, "post_id": 99, "vote_type_id": 8}],
    "post_history": [
        make_history_event(
            1, 1, THURSDAY, text="first", revision_guid="g1", user_id=ANN
        ),
        make_history_event(
            2, 2, THURSDAY, text="body", revision_guid="g1", user_id=ANN
        ),
        make_history_event(4, 4, FRIDAY, text="wins", revision_guid="g2", user_id=BOB),
        make_history_event(3, 4, FRIDAY, text="loses", revision_guid="g2", user_id=BOB),
        make_history_event(5, 5, SATURDAY, text="too late", revision_guid="g3"),
        make_history_event(6, 10, FRIDAY, comment="101"),
        make_history_event(7, 11, SATURDAY),
        make_history_event(8, 10, MONDAY, comment="101"),
    ],
    "badges": [
        make_badge(2, ANN, FRIDAY),
        make_badge(1, BOB, FRIDAY),
        make_badge(1, BOB, FRIDAY),
        make_badge(3, BOB, MONDAY),
    ],
    "tags": [
        {"id": "1", "tag_name": "a", "count": 2},
        {"id": "2", "tag_name": " B", "count": 1},
    ],
    "files": {
        (PREVIOUS_RUN_DATE, "Tags"): [
            '<row Id="1" Count="1" TagName="a"/>',
            '<row Id="2" Count="1" WikiPostId="5"/>',
        ],
        (RUN_DATE, "Tags"): [
            '<row Id="1" Count="2" TagName=""/>',
            '<row Id="3" New="x"/>',
            '<row Id="4" Count="x"/>',
        ],
    },
}

EXPECTED = {
    reports.question_threads: [
        (1, "one", 2021, [12, 10, 11], True, 1, 3, MONDAY),
        (2, "two", 2022, [], False, 0, 1, SATURDAY),
        (3, None, 2022, [], False, 0, 0, SATURDAY),
        (4, None, 2022, [], False, 0, 0, SATURDAY),
    ],
    reports.bounty_outcomes: [(1, 1, SATURDAY.date(), 50, 1, 2)],
    reports.tag_year_trends: [
        (2021, "a", 1, 1.0, 1, 1),
        (2021, "b", 1, 1.0, 1, 1),
        (2022, "a", 1, 1 / 3, 2, 0),
        (2022, "b", 1, 1 / 3, 2, 0),
        (2022, "c", 2, 2 / 3, 1, 2),
    ],
    reports.tag_cooccurrence: [
        ("a", "b", 2, 1.5),
        ("a", "c", 1, 0.75),
        ("b", "c", 1, 0.75),
    ],
    reports.frequent_tag_sets: [("<a><b>", 2, 2, 2 / 3)],
    reports.top_answerers_per_tag: [
        *((tag, 1, GONE, None, 1, 5, 0) for tag in "ab"),
        *((tag, 2, BOB, "Bob", 2, 2, 1) for tag in "ab"),
    ],
    reports.user_activity_summary: [
        (ANN, 2, 0, 2, 1, 0, 0, 0, 1, THURSDAY, SATURDAY),
        (BOB, 0, 2, 2, 0, 1, 0, 0, 2, FRIDAY, MONDAY),
        (3, 0, 0, 0, 0, 0, 0, 0, 0, None, None),
    ],
    reports.signup_cohort_retention: [
        (date(2021, 12, 1), 0, 3, 2, 2 / 3),
        (date(2021, 12, 1), 1, 3, 2, 2 / 3),
    ],
    reports.badge_summary: [("Nice", 3, False, 3, 2, FRIDAY, MONDAY, BOB)],
    reports.daily_activity_trend: [
        (THURSDAY.date(), 1, 0, 0, 1, 1.0, 1),
        (FRIDAY.date(), 1, 0, 0, 2, 1.0, 2),
        (SATURDAY.date(), 3, 1, 1, 0, 5 / 3, 5),
        (date(2022, 1, 2), 0, 0, 0, 0, 5 / 4, 5),
        (MONDAY.date(), 2, 0, 0, 0, 7 / 5, 7),
    ],
    reports.weekly_rhythm: [
        (4, 9, 1, 0, 0),
        (5, 9, 0, 1, 0),
        (6, 9, 3, 0, 1),
        (1, 9, 0, 2, 0),
    ],
    reports.unlisted_tags: [("b", 2, " B"), ("c", 2, None)],
    reports.newcomer_returns: [(2021, "prompt", 1, 1, 1.0)],
    history.closings_by_reason: [(2021, "101", 1, 1), (2022, "101", 1, 0)],
    history.posts_as_of_date: [(1, "wins", "body", None, 2, FRIDAY)],
    history.snapshot_diff: [
        ("tags", "1", "changed", ["tag_name", "count"]),
        ("tags", "2", "removed", []),
        ("tags", "3", "added", []),
    ],
    ingest.schema_drift: [
        (PREVIOUS_RUN_DATE, "Tags", "ExcerptPostId", "never_present", 2),
        (RUN_DATE, "Tags", "ExcerptPostId", "never_present", 3),
        (RUN_DATE, "Tags", "WikiPostId", "never_present", 3),
        (RUN_DATE, "Tags", "New", "unknown", 1),
        (RUN_DATE, "Tags", "Count", "missing_required", 1),
        (RUN_DATE, "Tags", "Count", "misfit", 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_forum(tmp_path_factory) -> str:
    return samples.write_forum(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_plan_returns_expected_rows(spark, tiny_forum, plan):
    assert_same_rows(plan(spark, tiny_forum), EXPECTED[plan])


def test_reference_audit_counts_dangling_references(spark, tiny_forum):
    assert_same_rows(
        profiling.reference_audit(spark, tiny_forum).filter("filled_rows > 0"),
        [
            ("posts", "parent_id", "posts", 3, 0, 0),
            ("posts", "accepted_answer_id", "posts", 2, 0, 0),
            ("posts", "owner_user_id", "users", 5, 1, 1),
            ("comments", "post_id", "posts", 2, 0, 0),
            ("comments", "user_id", "users", 2, 0, 0),
            ("votes", "post_id", "posts", 3, 1, 1),
            ("post_history", "post_id", "posts", 8, 0, 0),
            ("post_history", "user_id", "users", 4, 0, 0),
            ("badges", "user_id", "users", 4, 0, 0),
        ],
    )


def test_cooccurrence_emits_each_pair_once_for_thousands_of_tags(spark):
    posts = samples.table(
        spark,
        "posts",
        [make_question(1, "".join(f"<{number}>" for number in range(2000)))],
    )
    pairs = compute_tag_cooccurrence(posts).filter(
        "tag_a < tag_b and questions = 1 and lift = 1"
    )
    assert pairs.count() == 2000 * 1999 // 2
