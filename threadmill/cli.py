"""Ingest, audit and analyse exports of question-and-answer forums."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadmill.ingest import inference, snapshot, validation
from threadmill.ingest.onboarding import onboard_export
from threadmill.ingest.table import IngestError, IngestOptions
from threadmill.plans.catalog import Plan, discover_plans
from threadmill.reports.publishing import publish_reports
from threadmill.session import build_session
from threadmill.sources import layout
from threadmill.sources.documents import read_documents
from threadmill.sources.lines import open_lines
from threadmill.sources.manifest import (
    FORUM_MANIFEST,
    Manifest,
    ManifestError,
    TableSpec,
    load_manifest,
    save_manifest,
)
from threadmill.sources.raw_files import read_export, require_sources
from threadmill.sources.tables import write_table
from threadmill.streaming.answers import PromptAnswers
from threadmill.streaming.counts import DailyPostCounts, MonthlyTopTags, VoteTallies
from threadmill.streaming.ingest import StreamingIngest
from threadmill.streaming.revisions import CurrentRevisions
from threadmill.streaming.sessions import CommentSessions

SUCCESS, DATA_REFUSED, BAD_USAGE = 0, 1, 2

_STREAMING_TABLES = {
    "ingest": StreamingIngest,
    "daily-posts": DailyPostCounts,
    "monthly-tags": MonthlyTopTags,
    "vote-tallies": VoteTallies,
    "prompt-answers": PromptAnswers,
    "current-revisions": CurrentRevisions,
    "comment-sessions": CommentSessions,
}


class UsageError(ValueError):
    """Raised when the arguments parse but their values or combination are invalid."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (IngestError, FileNotFoundError, FileExistsError) as data_error:
        print(f"threadmill: {data_error}", file=sys.stderr)
        return DATA_REFUSED
    except (UsageError, ManifestError) as usage_error:
        print(f"threadmill: {usage_error}", file=sys.stderr)
        return BAD_USAGE


def _ingest(arguments: Namespace) -> int:
    """Convert the XML files of a run date into a Parquet snapshot."""
    spark = build_session()
    ingest_fn = (
        snapshot.resume_snapshot if arguments.resume else snapshot.ingest_snapshot
    )
    for result in ingest_fn(
        spark,
        arguments.root,
        arguments.run_date,
        _resolve_manifest(spark, arguments),
        _build_ingest_options(arguments),
    ):
        print(
            f"{result.table_name}: {result.row_count} rows, {result.bad_lines} bad lines"
        )
    return SUCCESS


def _backfill(arguments: Namespace) -> int:
    """Ingest every run date that has raw files."""
    spark = build_session()
    results = snapshot.backfill(
        spark,
        arguments.root,
        _resolve_manifest(spark, arguments),
        _build_ingest_options(arguments),
    )
    for result in results:
        print(f"{result.run_date} {result.table_name}: {result.status}")
    return (
        SUCCESS
        if all(result.status == snapshot.LOADED for result in results)
        else DATA_REFUSED
    )


def _validate(arguments: Namespace) -> int:
    """Audit every line of a run date's files, and fail if a file is missing or truncated."""
    spark = build_session()
    manifest = _resolve_manifest(spark, arguments)
    if arguments.free_layout:
        documents = read_documents(
            spark, require_sources(spark, arguments.root, arguments.run_date)
        )
        audit_df = validation.audit_documents(documents, manifest)
    else:
        audit_df = validation.audit_lines(
            read_export(spark, arguments.root, arguments.run_date), manifest
        )
    audits_by_source = {audit.source_name: audit for audit in audit_df.collect()}
    for spec in manifest:
        if audit := audits_by_source.get(spec.source_name):
            status = "complete" if audit.complete else "cut off"
            print(
                f"{spec.source_name}: {status}, {audit.good_lines} good and {audit.bad_lines} bad lines"
            )
        else:
            print(f"{spec.source_name}: missing")
    return (
        SUCCESS
        if sum(audit.complete for audit in audits_by_source.values()) == len(manifest)
        else DATA_REFUSED
    )


def _draft_manifest(arguments: Namespace) -> int:
    """Infer the schemas of a run date's files and save them as a manifest."""
    spark = build_session()
    lines = open_lines(
        spark, arguments.root, arguments.run_date, free_layout=arguments.free_layout
    )
    manifest = inference.draft_manifest(inference.infer_fields(lines))
    if not manifest:
        raise IngestError(
            "no row with an attribute was found; if rows span or share lines, pass --free-layout"
        )
    save_manifest(spark, manifest, arguments.output)
    return SUCCESS


def _onboard(arguments: Namespace) -> int:
    """Infer a manifest for documents of any layout, ingest them, publish reports, and save or show a profile."""
    return _output_result(
        onboard_export(build_session(), arguments.root, arguments.run_date), arguments
    )


def _publish(arguments: Namespace) -> int:
    """Save a snapshot's standard reports and their chart data."""
    chart_points = publish_reports(
        build_session(), arguments.root, arguments.run_date, arguments.year
    )
    write_table(
        chart_points,
        layout.report_table(arguments.root, arguments.run_date, "chart_points"),
    )
    return SUCCESS


def _follow(arguments: Namespace) -> int:
    """Update a streaming table from the new files in a feed, and save or show it."""
    streaming_table = _STREAMING_TABLES[arguments.table](
        build_session(), arguments.folder
    )
    input_stream = streaming_table.file_feed(arguments.feed)
    if arguments.every:
        streaming_table.start(
            input_stream, processingTime=arguments.every
        ).awaitTermination()
    else:
        streaming_table.catch_up(input_stream)
    return _output_result(streaming_table.read(), arguments)


def _plans(_: Namespace) -> int:
    """List the plans that can be run."""
    for name, plan in discover_plans().items():
        options = "".join(
            f" [{key}={default}]"
            for key, default in (plan.__kwdefaults__ or {}).items()
        )
        print(f"{name}{options}\n    {plan.__doc__}")
    return SUCCESS


def _run(arguments: Namespace) -> int:
    """Run one plan on a data directory, and save or show its result."""
    plan = discover_plans().get(arguments.plan)
    if plan is None:
        raise UsageError(
            f"there is no plan named {arguments.plan}; see the plans command"
        )
    options = _parse_plan_options(plan, arguments.options)
    return _output_result(
        plan(build_session(), arguments.data_dir, **options), arguments
    )


def _output_result(result: DataFrame, arguments: Namespace) -> int:
    if arguments.output:
        write_table(result, arguments.output)
    else:
        result.show(arguments.rows, truncate=60)
    return SUCCESS


def _parse_plan_options(plan: Plan, assignments: Sequence[str]) -> dict[str, Any]:
    defaults, options = plan.__kwdefaults__ or {}, {}
    for key, _, value in (assignment.partition("=") for assignment in assignments):
        if key not in defaults:
            raise UsageError(f"{plan.__name__} has no option {key}")
        parse = {date: date.fromisoformat, bool: _flag}.get(
            type(defaults[key]), type(defaults[key])
        )
        try:
            options[key] = parse(value)
        except ValueError as error:
            raise UsageError(f"{key}: {error}") from error
    return options


def _flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text.lower() == "true"


def _resolve_manifest(spark: SparkSession, arguments: Namespace) -> Manifest:
    if arguments.file_config is not None:
        if not arguments.source_name:
            raise UsageError("--file-config needs --source-name")
        return [TableSpec.from_entry(arguments.source_name, arguments.file_config)]
    manifest = (
        load_manifest(spark, arguments.manifest)
        if arguments.manifest
        else FORUM_MANIFEST
    )
    selected_specs = [
        spec for spec in manifest if arguments.source_name in (None, spec.source_name)
    ]
    if not selected_specs:
        raise UsageError(f"the manifest has no source named {arguments.source_name}")
    return selected_specs


def _build_ingest_options(arguments: Namespace) -> IngestOptions:
    return IngestOptions(
        not arguments.allow_incomplete, arguments.max_bad_lines, arguments.free_layout
    )


def _build_parser() -> ArgumentParser:
    root_opts, date_opts, source_opts, validation_opts, layout_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    root_opts.add_argument(
        "--root",
        required=True,
        help="the folder that holds raw/ and parquet/, as a path or URI",
    )
    date_opts.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="the export's date, as YYYY-MM-DD",
    )
    source_opts.add_argument(
        "--source-name", help="take only this source, such as Posts"
    )
    schema_group = source_opts.add_mutually_exclusive_group()
    schema_group.add_argument(
        "--manifest", help="a JSON manifest to use instead of the built-in one"
    )
    schema_group.add_argument(
        "--file-config",
        type=json.loads,
        help="the manifest entry of that one source, as JSON",
    )
    validation_opts.add_argument(
        "--allow-incomplete", action="store_true", help="load files that were cut off"
    )
    validation_opts.add_argument(
        "--max-bad-lines", type=int, help="refuse a file with more bad lines than this"
    )
    layout_opts.add_argument(
        "--free-layout", action="store_true", help="rows may span or share lines"
    )
    output_opts.add_argument(
        "--output",
        help="save the result here as Parquet; an earlier table is set aside",
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )

    parser = ArgumentParser(prog="threadmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[Namespace], int], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command(
        "ingest",
        _ingest,
        root_opts,
        date_opts,
        source_opts,
        validation_opts,
        layout_opts,
    ).add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that an earlier attempt finished",
    )
    add_command(
        "backfill", _backfill, root_opts, source_opts, validation_opts, layout_opts
    )
    add_command("validate", _validate, root_opts, date_opts, source_opts, layout_opts)
    draft_parser = add_command(
        "draft-manifest", _draft_manifest, root_opts, date_opts, layout_opts
    )
    draft_parser.add_argument("--output", required=True, help="the JSON file")
    add_command("onboard", _onboard, root_opts, date_opts, output_opts)
    add_command("publish", _publish, root_opts, date_opts).add_argument(
        "--year", type=int, help="default: the last full year"
    )
    follow_parser = add_command("follow", _follow, output_opts)
    follow_parser.add_argument("table", choices=_STREAMING_TABLES)
    follow_parser.add_argument(
        "--feed", required=True, help="the folder in which new Parquet files land"
    )
    follow_parser.add_argument(
        "--folder", required=True, help="where the table and its checkpoint are kept"
    )
    follow_parser.add_argument(
        "--every",
        help='keep running, and look for new files this often, such as "1 minute"',
    )
    add_command("plans", _plans)
    run_parser = add_command("run", _run, output_opts)
    run_parser.add_argument("plan")
    run_parser.add_argument(
        "data_dir",
        help="a snapshot such as <root>/parquet/<run_date>, or <root> for plans on raw lines",
    )
    run_parser.add_argument(
        "options",
        nargs="*",
        metavar="option=value",
        help="such as first_day=2019-01-01",
    )
    return parser
