"""Tests for the shared working directory, stored tables, and jobs that maintain a table across exports."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, raise_error

from tests import samples
from tests.comparing import assert_loads_without_package, assert_same_rows
from threadmill.history import exports
from threadmill.models import kmeans
from threadmill.session import session_settings
from threadmill.sources import documents, workspace
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.stored_tables import UpsertTable
from threadmill.sources.tables import read_table, create_small_dataframe

FIRST, SECOND, THIRD, FOURTH = (date(2024, month, 1) for month in range(1, 5))
POSTS = FORUM_TABLES["posts"]
USERS = FORUM_TABLES["users"]


def stub_session(master: str, settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_temp_path_uses_configured_checkpoint_directory():
    session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert workspace.generate_temp_path(session, "step").startswith(
        "hdfs://shared/work/step-"
    )


def test_temp_directory_fallback_requires_local_mode():
    assert Path(workspace.get_shared_folder(stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        workspace.get_shared_folder(stub_session("yarn", {}))


def test_materialized_rows_are_read_from_shared_directory(spark):
    materialized_df, metrics = workspace.materialize_and_measure(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert materialized_df.count() == 5
    assert all(
        workspace.get_shared_folder(spark) in file
        for file in materialized_df.inputFiles()
    )


def test_executor_code_deserializes_without_package_installed():
    assert_loads_without_package(
        documents._scan_block, documents._resolve_block_states, kmeans._SparsePoints
    )


def test_session_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "1", "made.up": "x"}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "leftovers", [[], ["_temporary"], ["_temporary", "part-0.parquet"]]
)
def test_read_table_rejects_partially_written_table(spark, tmp_path, leftovers):
    (tmp_path / "posts.parquet").mkdir()
    for name in leftovers:
        (tmp_path / "posts.parquet" / name).touch()
    with pytest.raises(FileNotFoundError, match="no finished table posts"):
        read_table(spark, str(tmp_path), "posts")


def test_upsert_is_idempotent_across_replays_and_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], fan_in=2
    )
    batches = [
        {"a": 1, "b": 1},
        {"a": 2},
        {"b": None, "c": 3},
        {},
        {"b": 5},
        {"a": None},
        {"d": 7},
    ]
    expected_state = {}
    for batch_id, batch in enumerate(batches):
        changes = create_small_dataframe(spark, batch.items(), table.schema).withColumn(
            "deleted", isnull("value")
        )
        for _ in range(2):
            table.upsert(changes, batch_id)
        assert dict(table.read(before_batch=batch_id).collect()) == expected_state
        expected_state = {
            key: value
            for key, value in (expected_state | batch).items()
            if value is not None
        }
        assert dict(table.read().collect()) == expected_state
    assert [Path(folder).name for folder in table.current_folders()] == [
        "batches-0-3",
        "batches-4-5",
        "batches-6-6",
    ]


@pytest.mark.parametrize("folder", ["batches-1-1", "batches-0-15"])
def test_read_ignores_uncommitted_batch_directory(spark, tmp_path, folder):
    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    spark.range(9).selectExpr("*", "false deleted", "1L batch_id").write.parquet(
        f"{tmp_path}/{folder}"
    )
    assert_same_rows(table.read(), [(0,)])


def make_archive_df(spark, spec, rows_by_date):
    files = {
        (run_date, spec.source_name): samples.make_export_lines(
            *(samples.to_xml_row(spec, row) for row in rows)
        )
        for run_date, rows in rows_by_date.items()
    }
    return spark.createDataFrame(samples.make_line_archive(files))


POST_EXPORTS = {
    FIRST: [
        {"id": 1, "title": "old"},
        {"id": 2, "title": "returns"},
        {"id": 3, "title": "goes"},
        {"title": "no id"},
    ],
    SECOND: [{"id": 1, "title": "loses"}, {"id": 1}],
    THIRD: [{"id": 1}, {"id": 2, "title": "back"}],
}
MERGED_POSTS = [
    (1, None, FIRST, THIRD, False),
    (2, "back", FIRST, THIRD, False),
    (3, "goes", FIRST, FIRST, True),
]


def merge_post_exports(spark, path, *run_dates):
    lines = make_archive_df(
        spark, POSTS, {run_date: POST_EXPORTS[run_date] for run_date in run_dates}
    )
    return exports.merge_exports(lines, POSTS, str(path)).select(
        "id", "title", "first_seen", "last_seen", "deleted"
    )


def test_incremental_export_merge_is_idempotent(spark, tmp_path):
    for run_date in (FIRST, FIRST, SECOND, THIRD, SECOND):
        merged_df = merge_post_exports(spark, tmp_path, run_date)
    assert_same_rows(merged_df, MERGED_POSTS)


def test_failed_merge_preserves_previous_state_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    original_rows = merge_post_exports(spark, tmp_path, FIRST).collect()
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        patch.setattr(
            exports,
            "merge_export",
            lambda current, *_: current.filter(raise_error("lost").isNull()),
        )
        merge_post_exports(spark, tmp_path, SECOND)
    assert_same_rows(merge_post_exports(spark, tmp_path), original_rows)
    assert_same_rows(merge_post_exports(spark, tmp_path, SECOND, THIRD), MERGED_POSTS)


def test_merge_rejects_export_older_than_stored_table(spark, tmp_path):
    merge_post_exports(spark, tmp_path, SECOND)
    with pytest.raises(ValueError, match="rebuild"):
        merge_post_exports(spark, tmp_path, FIRST)


def test_version_is_closed_when_record_is_missing_or_changed(spark, tmp_path):
    always_present_user = {"id": 1}
    intermittent_user = {"id": 2, "location": "home"}
    rows_by_date = {
        FIRST: [always_present_user, intermittent_user],
        SECOND: [always_present_user],
        THIRD: [always_present_user, intermittent_user],
        FOURTH: [always_present_user | {"location": ""}, intermittent_user],
    }
    for _ in range(2):
        versions = exports.track_versions(
            make_archive_df(spark, USERS, rows_by_date),
            USERS,
            ["location"],
            str(tmp_path),
        )
    expected = [
        (1, FIRST, FOURTH, None),
        (1, FOURTH, None, ""),
        (2, FIRST, SECOND, "home"),
        (2, THIRD, None, "home"),
    ]
    assert_same_rows(versions, expected)
