"""Tests for snapshot curation, covering hand-computed results and invariants."""

from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_answer, make_question
from threadmill.plans import RUN_DATE, ingest, profiling
from threadmill.sources import layout
from threadmill.sources.tables import read_table


def test_curation_accounts_for_every_input_row(spark, tmp_path):
    forum_dir = samples.write_forum(
        tmp_path,
        users=[{"id": 7}],
        posts=[
            make_question(
                1, accepted_answer_id=3, owner_user_id=7, last_editor_user_id=404
            ),
            make_answer(2, 1),
            make_answer(3, 2),
            make_answer(4, None),
            make_question(5, parent_id=404),
        ],
        comments=[{"id": 1, "post_id": 2, "user_id": 404}] * 3
        + [{"id": 2, "post_id": 3, "user_id": 404}] * 2,
        post_links=[
            {"id": 1, "post_id": 1, "related_post_id": 5},
            {"id": 2, "post_id": 1, "related_post_id": 4},
        ],
        badges=[{"id": 1, "user_id": 7}, {"id": 2, "user_id": 404}],
        tags=[
            {"id": "1", "excerpt_post_id": 4, "wiki_post_id": "1"},
            {"id": "2", "wiki_post_id": "01"},
        ],
    )
    store = f"{tmp_path}/lake"
    assert_same_rows(
        ingest.curate_snapshot(spark, forum_dir, store=store),
        [
            ("badges", 2, 0, 1, 1, 0),
            ("comments", 5, 3, 1, 1, 1),
            ("post_history", 0, 0, 0, 0, 0),
            ("post_links", 2, 0, 1, 1, 0),
            ("posts", 5, 0, 2, 3, 3),
            ("tags", 2, 0, 0, 2, 2),
            ("users", 1, 0, 0, 1, 0),
            ("votes", 0, 0, 0, 0, 0),
        ],
    )
    posts = read_table(spark, layout.snapshot_folder(store, RUN_DATE), "posts")
    assert posts.dtypes == read_table(spark, forum_dir, "posts").dtypes
    references = posts.select(
        "id", "parent_id", "accepted_answer_id", "owner_user_id", "last_editor_user_id"
    )
    assert_same_rows(
        references,
        [
            (1, None, None, 7, None),
            (2, 1, None, None, None),
            (5, None, None, None, None),
        ],
    )
    removed = spark.read.parquet(
        layout.removed_rows_table(store, RUN_DATE, "comments")
    ).select("id", "user_id", "reason")
    assert_same_rows(
        removed,
        [
            (1, 404, "repeated"),
            (1, 404, "repeated"),
            (2, 404, "repeated"),
            (2, 404, "orphaned"),
        ],
    )


def test_curation_is_idempotent(spark, odd_forum, small_keys_are_hot, tmp_path):
    table_counts = ingest.curate_snapshot(
        spark, odd_forum, store=str(tmp_path)
    ).collect()
    assert all(
        row.repeated + row.orphaned + row.kept == row.input_rows for row in table_counts
    )
    curated_dir = layout.snapshot_folder(str(tmp_path), RUN_DATE)
    assert not any(
        row.dangling_rows
        for row in profiling.reference_audit(spark, curated_dir).collect()
    )
    expected = [(row.table_name, row.kept, 0, 0, row.kept, 0) for row in table_counts]
    assert_same_rows(ingest.curate_snapshot(spark, curated_dir), expected)
