"""Tests for physical plan properties that matter at scale but do not show up in results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests import samples
from threadmill.ingest import parsing
from threadmill.plans import history, ingest, profiling, reports
from threadmill.sources.line_archive import read_archive
from threadmill.sources.manifest import FORUM_TABLES

# The JVM interprets methods whose bytecode exceeds this size instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Record the physical plan of each subsequent Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "report",
    [
        reports.posts_per_month,
        reports.tag_daily_counts,
        reports.top_tag_totals,
        reports.top_scored_questions,
        reports.question_acceptance,
        reports.top_questions_per_tag,
        reports.top_answerers_per_tag,
        reports.newcomer_returns,
        reports.unanswered_backlog,
        profiling.post_counter_reconciliation,
        profiling.reference_audit,
    ],
)
def test_reports_prune_body_column_and_avoid_python_udfs_and_cross_joins(
    spark, small_forum, explain, report
):
    plan = explain(report(spark, small_forum))
    assert "ReadSchema" in plan
    assert not re.search(r"body:|Python|CartesianProduct|NestedLoop", plan)


def test_top_n_pushes_down_filter_and_avoids_global_sort(spark, small_forum, explain):
    plan = explain(reports.most_viewed_questions(spark, small_forum))
    assert "EqualTo(post_type_id,1)" in plan
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 0


def test_period_totals_push_down_date_filter_and_shuffle_once(
    spark, small_forum, explain
):
    plan = explain(reports.tag_totals_in_period(spark, small_forum))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(creation_date.*LessThan\(creation_date",
        plan,
    )
    assert count_shuffles(plan) == 1


def test_window_group_limit_is_applied_before_shuffle(spark, small_forum, explain):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain(reports.top_questions_per_tag(spark, small_forum)),
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.validate_dump_files,
        ingest.schema_drift,
        profiling.raw_dump_profile,
        history.snapshot_diff,
    ],
)
def test_raw_line_jobs_parse_once_and_stay_under_jit_limit(
    spark, small_forum, explain, job
):
    df = job(spark, small_forum)
    assert explain(df).count("str_to_map") == 1
    df.collect()
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))))
        < JIT_LIMIT
    )


def test_parsing_widest_table_avoids_shuffle_and_stays_under_jit_limit(
    spark, small_forum, explain
):
    df = parsing.split_file(read_archive(spark, small_forum), FORUM_TABLES["posts"])
    plan = explain(df)
    assert (plan.count("str_to_map"), count_shuffles(plan)) == (1, 0)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))))
        < JIT_LIMIT
    )


@pytest.mark.parametrize(
    "job", [ingest.validate_dump_files, profiling.preview_dump_rows]
)
def test_jobs_avoid_full_sort_of_raw_lines(spark, tmp_path, explain, monkeypatch, job):
    samples.write_raw(
        tmp_path,
        samples.RUN_DATES[-1],
        "Tags",
        samples.make_export_lines(*['<row Id="1" />'] * 2000),
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(explain(writer._df, "simple"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans.append(explain(job(spark, str(tmp_path)), "simple"))
    downstream_plans = [
        plan.partition("FileScan text")[0] for plan in plans if "FileScan text" in plan
    ]
    assert downstream_plans
    for downstream_plan in downstream_plans:
        assert (
            re.findall(r"Sort|HashAggregate|sequence <= \d+", downstream_plan)[-1]
            != "Sort"
        )


def test_recovery_avoids_recomputation_and_prunes_partitions_per_output(
    spark, small_forum, tmp_path, written
):
    ingest.recover_split_rows(spark, small_forum, store=str(tmp_path))
    partition_filters = {
        name: f" = {spec.source_name})" for name, spec in FORUM_TABLES.items()
    } | {"quarantine": "isnull("}
    for name, partition_filter in partition_filters.items():
        assert (
            partition_filter
            in re.search(
                r"PartitionFilters: \[.*?]", written[f"{tmp_path}/{name}.parquet"]
            )[0]
        )
    plans = "\n".join(written.values())
    assert plans.count(" AS exits#") == 1
    assert not re.search(r"rangepartitioning\(.*line_id", plans)
