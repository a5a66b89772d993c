"""Tests for late data, duplicates, restarts and failures. The SQL comparison covers final results on full tables."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import make_answer, make_question
from threadmill.ingest.sql import FILE_COUNTS
from threadmill.session import session_settings
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.tables import create_small_dataframe
from threadmill.streaming import sql
from threadmill.streaming.answers import PromptAnswers
from threadmill.streaming.counts import DailyPostCounts, MonthlyTopTags, VoteTallies
from threadmill.streaming.ingest import StreamingIngest
from threadmill.streaming.periods import build_time_range_filter
from threadmill.streaming.revisions import CurrentRevisions
from threadmill.streaming.sessions import CommentSessions

NOON = datetime(2022, 3, 1, 12)


def append_and_process(live_table, rows: pa.Table) -> StreamingQuery:
    """Add a file to the source directory and run the query until all available data is processed."""
    source_dir = Path(live_table.folder, "feed")
    source_dir.mkdir(exist_ok=True)
    pq.write_table(rows, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")
    return live_table.catch_up(live_table.file_feed(str(source_dir)))


def remove_checkpoint_commit(live_table, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a failure after its output was written."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(live_table.folder, "checkpoint/commits", name).unlink()


@pytest.mark.parametrize(
    ("live_table", "source", "statement"),
    [
        (DailyPostCounts, "forum_posts", sql.DAILY_POST_COUNTS),
        (PromptAnswers, "forum_posts", sql.ANSWERS_WITHIN_DAY),
        (VoteTallies, "forum_votes", sql.VOTE_TALLIES),
        (CurrentRevisions, "forum_post_history", sql.CURRENT_REVISIONS),
        (CommentSessions, "forum_comments", sql.COMMENT_SESSIONS),
        (StreamingIngest, "dump_lines", FILE_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_after_failure_is_idempotent(
    spark, odd_forum, tmp_path, live_table, source, statement
):
    reversed_rows = pq.read_table(f"{odd_forum}/{source}.parquet")[::-1]
    table = live_table(spark, str(tmp_path))
    append_and_process(table, reversed_rows[0::3])
    append_and_process(table, reversed_rows[:0])
    append_and_process(table, reversed_rows[1::3])
    remove_checkpoint_commit(table, 2)
    restarted_table = live_table(spark, str(tmp_path))
    append_and_process(restarted_table, reversed_rows[2::3])
    assert_matches_sql(restarted_table.read(), odd_forum, statement)


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    vote = {"id": 1, "post_id": 1, "vote_type_id": 2}
    tallies = VoteTallies(spark, str(tmp_path))
    query = append_and_process(
        tallies,
        samples.to_arrow(
            "votes", [vote] * 50_000 + [vote | {"id": 2, "vote_type_id": 3}]
        ),
    )
    assert_same_rows(tallies.read(), [(1, 1, 1, 0, 0, None)])
    (dedupe_operator,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 50


def test_streamed_lines_become_typed_rows_or_are_quarantined(spark, tmp_path):
    # The last two lines are synthetic invalid input.
    lines = samples.make_export_lines(
        '<row Id="7" TagName="a" Count="2" />', '<row Count="many" />', '<row Id="8'
    )
    ingest = StreamingIngest(spark, str(tmp_path))
    append_and_process(
        ingest, samples.make_line_archive({(NOON.date(), "Tags"): lines})
    )
    assert_same_rows(
        ingest.table(FORUM_TABLES["tags"]), [("7", "a", 2, None, None, NOON.date())]
    )
    assert_same_rows(
        ingest.quarantine().select("reason", "line"),
        [("misfit", lines[3]), ("malformed", lines[4])],
    )
    remove_checkpoint_commit(ingest, 0)
    assert ingest.read().isEmpty()


def test_batch_is_parsed_once_and_triggers_only_write_jobs(spark, tmp_path):
    files = {
        (NOON.date(), name): samples.make_export_lines('<row Id="1" />')
        for name in ("Tags", "Votes")
    }
    query = append_and_process(
        StreamingIngest(spark, str(tmp_path)), samples.make_line_archive(files)
    )
    # One job for the quarantined lines, and one for each table.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 3


def test_no_data_loss_for_batches_with_nulls_duplicates_or_no_valid_lines(
    spark, tmp_path
):
    day, row = NOON.date(), '<row Id="1" />'
    # The truncated row is synthetic invalid input.
    batches = [
        [],
        [(1, day, "Polls", row), (2, day, None, row)],
        [
            (3, day, "Tags", "<tags>"),
            (4, day, "Users", '<row Id="'),
            (5, day, "Users", None),
        ],
        [
            (6, day, "Votes", row),
            (6, day, "Votes", row),
            (None, day, "Votes", "<row />"),
            (7, None, "Badges", row),
        ],
    ]
    ingest = StreamingIngest(spark, str(tmp_path))
    for lines in batches:
        append_and_process(
            ingest,
            create_small_dataframe(spark, lines, ingest.feed_schema.toDDL()).toArrow(),
        )
    assert_same_rows(
        ingest.read(),
        [
            (day, "tags", 0, 0, 0),
            (day, "users", 0, 0, 2),
            (day, "votes", 3, 1, 0),
            (None, "badges", 1, 1, 0),
        ],
    )


def test_late_comment_merges_two_sessions(spark, tmp_path):
    def at_minute(minutes: float) -> datetime:
        return NOON + timedelta(minutes=minutes)

    def make_comments(*minutes: float) -> pa.Table:
        rows = [
            {
                "id": round(minute * 100),
                "user_id": 7,
                "creation_date": at_minute(minute),
            }
            for minute in minutes
        ]
        return samples.to_arrow("comments", rows)

    sessions = CommentSessions(spark, str(tmp_path))
    append_and_process(sessions, make_comments(0, 60, 90.01))
    assert sessions.read().count() == 3
    append_and_process(sessions, make_comments(30, 60, -5))
    assert_same_rows(
        sessions.read(),
        [
            (7, at_minute(-5), at_minute(60), 4),
            (7, at_minute(90.01), at_minute(90.01), 1),
        ],
    )
    append_and_process(sessions, make_comments(0))
    append_and_process(sessions, make_comments(120.01))
    assert_same_rows(
        sessions.read(),
        [
            (7, at_minute(-5), at_minute(60), 4),
            (7, at_minute(90.01), at_minute(120.01), 2),
        ],
    )
    append_and_process(sessions, make_comments(500_000, 75))
    assert_same_rows(
        sessions.read(),
        [
            (7, at_minute(-5), at_minute(120.01), 7),
            (7, at_minute(500_000), at_minute(500_000), 1),
        ],
    )


def test_answers_join_late_arriving_question(spark, tmp_path):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    delays = {2: -microsecond, 3: timedelta(0), 4: day, 5: day + microsecond}
    early_answers = [
        make_answer(post_id, 1, NOON + delay) for post_id, delay in delays.items()
    ]
    pairs = PromptAnswers(spark, str(tmp_path))
    append_and_process(
        pairs,
        samples.to_arrow(
            "posts",
            [
                *early_answers,
                make_answer(6, None),
                make_question(9, created=NOON + 900 * day),
            ],
        ),
    )
    assert pairs.read().isEmpty()
    append_and_process(
        pairs, samples.to_arrow("posts", [make_question(1, created=NOON)])
    )
    assert_same_rows(pairs.read(), [(3, 1, NOON, NOON), (4, 1, NOON, NOON + day)])


def test_answers_with_skewed_join_key_are_distributed_across_partitions(
    spark, tmp_path, small_keys_are_hot
):
    posts = samples.table(
        spark,
        "posts",
        [
            make_question(0, created=NOON),
            *(make_answer(i, 0, NOON) for i in range(1, 3001)),
        ],
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "16"}
    ):
        pairs = PromptAnswers(spark, str(tmp_path))._new_pairs(
            posts.withColumn("is_new", lit(True))
        )
        partition_sizes = [
            row["count"]
            for row in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600


def test_late_row_adds_only_its_own_day_to_time_range_filter(spark):
    def make_comments(*days_ago):
        rows = [
            {"id": days, "creation_date": NOON - timedelta(days=days)}
            for days in days_ago
        ]
        return samples.table(spark, "comments", rows)

    def get_matching_days(*days_ago):
        range_filter = build_time_range_filter(
            make_comments(*days_ago),
            "creation_date",
            "creation_date",
            timedelta(minutes=30),
        )
        return {
            row.id for row in make_comments(*range(1000)).filter(range_filter).collect()
        }

    assert get_matching_days(0, 1, 900) == {0, 1, 900}
    assert get_matching_days(*range(0, 1000, 7)) >= set(range(0, 1000, 7))


def test_out_of_order_edit_does_not_overwrite_latest_revision(spark, tmp_path):
    edit = {
        "post_id": 1,
        "post_history_type_id": 4,
        "creation_date": NOON,
        "text": "stale",
    }
    revisions = CurrentRevisions(spark, str(tmp_path))
    append_and_process(
        revisions, samples.to_arrow("post_history", [edit | {"id": 5, "text": None}])
    )
    older_edits = [
        edit | {"id": 4},
        edit | {"id": 6, "creation_date": NOON - timedelta(seconds=1)},
    ]
    append_and_process(revisions, samples.to_arrow("post_history", older_edits))
    assert_same_rows(revisions.read(), [(1, "title", 5, NOON, None)])


def test_late_posts_update_top_tag_ranking(spark, tmp_path):
    tag_lookup = samples.table(spark, "tags", [{"tag_name": name} for name in "abb"])
    ranking = MonthlyTopTags(spark, str(tmp_path), tag_lookup, k=1)
    append_and_process(
        ranking, samples.to_arrow("posts", [make_question(1, "<a><b><x><x>", NOON)])
    )
    assert_same_rows(ranking.read(), [(NOON.date(), 1, "a", 1)])
    append_and_process(
        ranking, samples.to_arrow("posts", [make_question(2, "<b>", NOON)])
    )
    assert_same_rows(ranking.read(), [(NOON.date(), 1, "b", 2)])


@pytest.mark.parametrize("files", [1, 7])
def test_replay_uses_multiple_batches_and_includes_old_files(spark, tmp_path, files):
    (tmp_path / "posts").mkdir()
    posts = samples.to_arrow(
        "posts", [make_question(post_id, created=NOON) for post_id in range(70)]
    )
    for file_index in range(files):
        path = tmp_path / f"posts/{file_index}.parquet"
        pq.write_table(posts[file_index::files], path)
        mtime = datetime(2020 - file_index, 1, 1).timestamp()
        os.utime(path, (mtime, mtime))
    counts = DailyPostCounts(spark, f"{tmp_path}/live").replay(f"{tmp_path}/posts")
    assert_same_rows(counts, [(NOON.date(), 70, 70, 0)])
    assert len(list(tmp_path.glob("live/checkpoint/commits/[0-9]*"))) == 3
    with pytest.raises(FileExistsError, match="twice"):
        DailyPostCounts(spark, f"{tmp_path}/live").replay(f"{tmp_path}/posts")
