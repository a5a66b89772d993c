import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import assert_same_rows
from threadmill.cli import BAD_USAGE, DATA_REFUSED, SUCCESS, main
from threadmill.plans.catalog import discover_plans
from threadmill.session import DEFAULT_SETTINGS, session_settings
from threadmill.sources.manifest import FORUM_MANIFEST, FORUM_TABLES

RUN_DATE = date(2021, 1, 5)


@pytest.fixture(autouse=True)
def own_time_zone(spark):
    """Restore the time zone after each test, since CLI commands set it on the shared Spark session."""
    key = "spark.sql.session.timeZone"
    with session_settings(spark, {key: DEFAULT_SETTINGS[key]}):
        yield


@pytest.fixture
def lake(tmp_path) -> list[str]:
    rows = {
        "posts": [samples.make_question(1, "<a><b>")],
        "tags": [{"id": "1", "tag_name": "a", "count": 1}],
    }
    for spec in FORUM_MANIFEST:
        lines = [samples.to_xml_row(spec, row) for row in rows.get(spec.table_name, [])]
        samples.write_raw(
            tmp_path, RUN_DATE, spec.source_name, samples.make_export_lines(*lines)
        )
    return ["--root", str(tmp_path), "--run-date", str(RUN_DATE)]


def test_end_to_end_from_raw_files_to_reports(spark, lake, tmp_path, capsys):
    for command in ("validate", "ingest", "publish"):
        assert main([command, *lake]) == SUCCESS
    assert "posts: 1 rows, 0 bad lines" in capsys.readouterr().out
    assert (
        spark.read.parquet(
            f"{tmp_path}/reports/{RUN_DATE}/chart_points.parquet"
        ).count()
        == 5
    )

    run_args = [
        "run",
        "tag_totals_in_period",
        f"{tmp_path}/parquet/{RUN_DATE}",
        "first_day=2020-01-01",
    ]
    assert main([*run_args, "--output", f"{tmp_path}/totals"]) == SUCCESS
    assert_same_rows(spark.read.parquet(f"{tmp_path}/totals"), [("a", 1), ("b", 1)])


def test_ingests_single_source_with_inline_config(spark, lake, tmp_path):
    entry = FORUM_TABLES["tags"].to_entry() | {
        "file_name": "labels",
        "column_renames": list("vwxyz"),
    }
    assert (
        main(
            [
                "ingest",
                *lake,
                "--source-name",
                "Tags",
                "--file-config",
                json.dumps(entry),
            ]
        )
        == SUCCESS
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/parquet/{RUN_DATE}/labels.parquet").select(
            "w", "x"
        ),
        [("a", 1)],
    )


def test_ingests_with_draft_manifest(spark, lake, tmp_path):
    assert (
        main(["draft-manifest", *lake, "--output", f"{tmp_path}/draft.json"]) == SUCCESS
    )
    assert (
        main(["ingest", *lake, "--resume", "--manifest", f"{tmp_path}/draft.json"])
        == SUCCESS
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/parquet/{RUN_DATE}/tags.parquet"), [(1, 1, "a")]
    )


def test_publishes_and_profiles_snapshot_with_inferred_schema(spark, lake, tmp_path):
    post = samples.to_xml_row(
        FORUM_TABLES["posts"], samples.make_question(1, "<a>", title="why")
    )
    samples.write_raw(tmp_path, RUN_DATE, "Posts", samples.make_export_lines(post))
    samples.write_raw(
        tmp_path, RUN_DATE, "Users", samples.make_export_lines('<row Id="1" />')
    )
    samples.write_raw(
        tmp_path,
        RUN_DATE,
        "Polls",
        samples.make_export_lines('<row Share="0.5" />', '<row Share="1" Note="x" />'),
    )
    manifest_path = f"{tmp_path}/draft.json"
    for command in (
        ["draft-manifest", "--output", manifest_path],
        ["ingest", "--manifest", manifest_path],
        ["publish"],
    ):
        assert main([*command, *lake]) == SUCCESS
    top_scored = spark.read.parquet(
        f"{tmp_path}/reports/{RUN_DATE}/top_scored_questions.parquet"
    )
    assert_same_rows(top_scored, [(1, "why", 0, "<a>")])
    tags_by_year = spark.read.parquet(
        f"{tmp_path}/reports/{RUN_DATE}/top_tags_by_year.parquet"
    )
    assert tags_by_year.first().asDict() == {"creation_year": 2020, "a": 1}

    assert (
        main(
            [
                "run",
                "null_profile",
                f"{tmp_path}/parquet/{RUN_DATE}",
                "--output",
                f"{tmp_path}/nulls",
            ]
        )
        == SUCCESS
    )
    polls_profile = spark.read.parquet(f"{tmp_path}/nulls").filter(
        "table_name = 'polls'"
    )
    assert_same_rows(
        polls_profile,
        [("polls", "note", 1, False, False), ("polls", "share", 0, True, False)],
    )


def test_free_layout_flag_reads_minified_files(lake, tmp_path, capsys):
    for spec in FORUM_MANIFEST:
        samples.write_raw(
            tmp_path,
            RUN_DATE,
            spec.source_name,
            ['<rows><row Id="1"/><row Id="2"/></rows>'],
        )
    draft_args = ["draft-manifest", *lake, "--output", f"{tmp_path}/draft.json"]
    assert main(draft_args) == DATA_REFUSED
    assert (
        main([*draft_args, "--free-layout"])
        == main(["validate", *lake, "--free-layout"])
        == SUCCESS
    )
    assert "Votes: complete, 2 good and 0 bad lines" in capsys.readouterr().out


def test_stored_table_persists_across_runs(spark, tmp_path):
    next_run_date = date(2021, 2, 5)
    for run_date, post_id in [(RUN_DATE, 1), (next_run_date, 2)]:
        root = tmp_path / str(run_date)
        samples.write_raw(
            root,
            run_date,
            "Posts",
            samples.make_export_lines(f'<row Id="{post_id}" />'),
        )
        run_args = ["run", "merge_post_snapshots", str(root), f"store={tmp_path}/posts"]
        assert main([*run_args, "--output", f"{tmp_path}/result"]) == SUCCESS
    current = spark.read.parquet(f"{tmp_path}/result").select(
        "id", "last_seen", "deleted"
    )
    assert_same_rows(current, [(1, RUN_DATE, True), (2, next_run_date, False)])


def test_follow_processes_each_file_exactly_once(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    follow_args = [
        "follow",
        "monthly-tags",
        "--feed",
        f"{tmp_path}/feed",
        "--folder",
        f"{tmp_path}/live",
    ]
    for post_id in (1, 2):
        posts = samples.to_arrow("posts", [samples.make_question(post_id, "<a>")])
        pq.write_table(posts, tmp_path / f"feed/{post_id}.parquet")
        assert main([*follow_args, "--output", f"{tmp_path}/result"]) == SUCCESS
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), [(date(2020, 2, 1), 1, "a", 2)]
    )


def test_truncated_file_fails_validate_ingest_and_backfill(lake, tmp_path, capsys):
    # Simulate a file truncated right after its opening tag.
    samples.write_raw(tmp_path, RUN_DATE, "Badges", ["<badges>"])
    assert (
        main(["validate", *lake])
        == main(["ingest", *lake])
        == main(["backfill", *lake[:2]])
        == DATA_REFUSED
    )
    output = capsys.readouterr()
    assert "Badges: cut off" in output.out
    assert f"{RUN_DATE} votes: cancelled" in output.out
    assert "closing root tag" in output.err


@pytest.mark.parametrize(
    "command",
    [
        "run no_such_plan folder",
        "run top_tags folder colour=red",
        "run top_tags_in_period folder first_day=yesterday",
        "backfill --root folder --source-name Polls",
        "backfill --root folder --file-config {}",
        "backfill --root folder --source-name Tags --file-config {}",
    ],
)
def test_invalid_arguments_report_usage_error(command, capsys):
    assert main(command.split()) == BAD_USAGE
    assert capsys.readouterr().err.startswith("threadmill: ")


def test_lists_every_plan_with_description(capsys):
    assert main(["plans"]) == SUCCESS
    listing = capsys.readouterr().out
    assert "top_tags_in_period [first_day=2022-01-01] [last_day=2022-12-31]" in listing
    assert "None" not in listing


def test_readme_documents_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_plans() if f"- `{name}`: " not in readme] == []
