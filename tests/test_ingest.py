"""Tests for ingesting raw files into a data lake. All corrupt files here are synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import IntegerType, StringType

from tests import samples
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import make_export_lines, write_raw
from threadmill.ingest import inference, parsing, snapshot, validation
from threadmill.ingest.table import (
    IngestError,
    IngestOptions,
    ingest_table,
    ingest_tables,
    read_ingested,
)
from threadmill.session import session_settings
from threadmill.sources import layout, raw_files
from threadmill.sources.line_archive import restore_lake
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.snapshots import CommitRecord
from threadmill.sources.tables import read_table

DAY, NEXT_DAY = date(2024, 5, 1), date(2024, 5, 2)
BADGES, TAGS, VOTES = MANIFEST = tuple(
    FORUM_TABLES[name] for name in ("badges", "tags", "votes")
)
FREE_LAYOUT = IngestOptions(free_layout=True)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}


def rows(*ids) -> list[str]:
    return [f'  <row Id="{row_id}" />' for row_id in ids]


def read_ingested_ids(spark, root, spec=BADGES, run_date=DAY) -> list:
    return sorted(
        row.id for row in read_ingested(spark, spec, str(root), run_date).collect()
    )


def list_parquet_files(root, table_name) -> set[Path]:
    return set(
        Path(layout.snapshot_table(str(root), DAY, table_name)).glob("*.parquet")
    )


@pytest.mark.parametrize("table_name", FORUM_TABLES)
def test_edge_case_rows_round_trip_through_xml(spark, tmp_path, table_name):
    spec = FORUM_TABLES[table_name]
    source_rows = samples.make_edge_case_tables()[table_name]
    write_raw(
        tmp_path,
        DAY,
        spec.source_name,
        make_export_lines(*(samples.to_xml_row(spec, row) for row in source_rows)),
    )
    assert ingest_table(spark, spec, str(tmp_path), DAY) == CommitRecord(
        table_name, len(source_rows), 0
    )
    expected = to_sorted_rows(samples.to_arrow(table_name, source_rows))
    assert_same_rows(read_ingested(spark, spec, str(tmp_path), DAY), expected)


def test_quarantines_bad_lines_and_loads_adjacent_rows(spark, tmp_path):
    path = write_raw(
        tmp_path,
        DAY,
        "Badges",
        make_export_lines(
            *rows(1, "x"), '<row Id="3', '<row Name="??" />', *rows(4, 4)
        ),
    )
    path.write_bytes(path.read_bytes().replace(b'"??"', b'"\xff\xfe"'))
    assert ingest_table(spark, BADGES, f"file://{tmp_path}", DAY) == CommitRecord(
        "badges", row_count=3, bad_lines=3
    )
    assert read_ingested_ids(spark, tmp_path) == [1, 4, 4]
    quarantine_df = spark.read.parquet(layout.quarantine_table(str(tmp_path))).orderBy(
        "line_id"
    )
    assert to_sorted_rows(
        quarantine_df.selectExpr("run_date", "source_name", "reason", "binary(line)")
    ) == [
        (DAY, "Badges", "misfit", b'  <row Id="x" />'),
        (DAY, "Badges", "malformed", b'<row Id="3'),
        (DAY, "Badges", "malformed", b'<row Name="\xff\xfe" />'),
    ]


def test_quarantines_all_bad_lines_despite_hash_collisions_with_valid_lines(
    spark, tmp_path
):
    ids = [i if i % 3 else f"x{i}" for i in range(3000)]
    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows(*ids)))
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert ingest_table(spark, BADGES, str(tmp_path), DAY) == CommitRecord(
            "badges", row_count=2000, bad_lines=1000
        )
    quarantine_df = spark.read.parquet(layout.quarantine_table(str(tmp_path))).orderBy(
        "line_id"
    )
    assert [row.line for row in quarantine_df.collect()] == rows(*ids[::3])


def test_rerun_overwrites_only_its_table_and_quarantine_partition(spark, tmp_path):
    for run_date in (DAY, NEXT_DAY):
        for spec in (BADGES, VOTES):
            write_raw(
                tmp_path, run_date, spec.source_name, make_export_lines(*rows(1, "x"))
            )
            ingest_table(spark, spec, str(tmp_path), run_date)
    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows(2)))
    ingest_table(spark, BADGES, str(tmp_path), DAY)
    assert read_ingested_ids(spark, tmp_path) == [2]
    assert (
        read_ingested_ids(spark, tmp_path, VOTES)
        == read_ingested_ids(spark, tmp_path, run_date=NEXT_DAY)
        == [1]
    )
    assert spark.read.parquet(layout.quarantine_table(str(tmp_path))).count() == 3


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (["<rows>", *rows(2), '<row Id="3'], "closing root tag"),
        (["<rows>", *rows(2)], "closing root tag"),
        (["<rows>", "</rows>", *rows(2)], "closing root tag"),
        ([], "closing root tag"),
        (make_export_lines(*rows(2, "x", "y")), "2 bad lines"),
    ],
)
def test_rejected_file_preserves_existing_table(spark, tmp_path, lines, complaint):
    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows(1)))
    ingest_table(spark, BADGES, str(tmp_path), DAY)
    write_raw(tmp_path, DAY, "Badges", lines)
    with pytest.raises(IngestError, match=complaint):
        ingest_table(spark, BADGES, str(tmp_path), DAY, IngestOptions(max_bad_lines=1))
    assert read_ingested_ids(spark, tmp_path) == [1]


@pytest.mark.parametrize("free_layout", [False, True])
def test_large_file_is_split_across_tasks(spark, tmp_path, free_layout):
    lines = make_export_lines(*rows(*range(1500)))
    write_raw(tmp_path, DAY, "Badges", ["".join(lines)] if free_layout else lines)
    with session_settings(spark, SMALL_SPLITS_CONF):
        commit = ingest_table(
            spark, BADGES, str(tmp_path), DAY, IngestOptions(free_layout=free_layout)
        )
    assert commit.bad_lines == 0
    assert read_ingested_ids(spark, tmp_path) == list(range(1500))
    assert len(list_parquet_files(tmp_path, "badges")) > 4


def test_task_failure_during_write_preserves_existing_table_and_quarantine(
    spark, tmp_path
):
    def inject_row_failure(spec, typed_df):
        assert (
            "InMemory" not in typed_df._jdf.queryExecution().optimizedPlan().toString()
        )
        return typed_df.filter(assert_true(col("id") != 900, "lost").isNull())

    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows(1, "x")))
    ingest_table(spark, BADGES, str(tmp_path), DAY)
    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows(*range(1000), "y", "z")))
    with pytest.raises(PySparkException, match="lost"):
        list(
            ingest_tables(spark, [BADGES], str(tmp_path), DAY, check=inject_row_failure)
        )
    assert read_ingested_ids(spark, tmp_path) == [1]
    assert [
        row.line
        for row in spark.read.parquet(layout.quarantine_table(str(tmp_path))).collect()
    ] == rows("x")
    assert not list(tmp_path.glob("_staging/*"))


def test_read_table_rejects_ingested_table_without_commit_record(spark, tmp_path):
    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows(1)))
    ingest_table(spark, BADGES, str(tmp_path), DAY)
    snapshot_dir = layout.snapshot_folder(str(tmp_path), DAY)
    assert read_table(spark, snapshot_dir, "badges").count() == 1
    Path(snapshot_dir, "badges.parquet/_receipt.json").unlink()
    with pytest.raises(FileNotFoundError, match="no finished table"):
        read_table(spark, snapshot_dir, "badges")


def test_line_ids_preserve_file_order_across_splits(spark, tmp_path):
    lines = rows(*range(1500))
    with session_settings(spark, SMALL_SPLITS_CONF):
        actual = (
            raw_files.read_lines(spark, str(write_raw(tmp_path, DAY, "Badges", lines)))
            .orderBy("line_id")
            .collect()
        )
    assert [row.line for row in actual] == lines


def test_ingests_directory_of_compressed_part_files(spark, tmp_path):
    source_dir = Path(layout.raw_file(str(tmp_path), DAY, "Badges"))
    source_dir.mkdir(parents=True)
    for index, line in enumerate(make_export_lines(*rows(*range(9)))):
        (source_dir / f"part-{index}.gz").write_bytes(gzip.compress(line.encode()))
    ingest_table(spark, BADGES, str(tmp_path), DAY)
    assert read_ingested_ids(spark, tmp_path) == list(range(9))


def test_restore_lake_preserves_archived_line_order(spark):
    lines = rows(*range(200))
    archive_df = spark.createDataFrame(
        samples.make_line_archive({(DAY, "Badges"): lines, (DAY, "Polls"): rows(1)})
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        root = restore_lake(archive_df, MANIFEST)
    restored_df = raw_files.read_export(spark, root, DAY).orderBy("line_id")
    assert to_sorted_rows(restored_df.select("source_name", "line")) == [
        ("Badges", line) for line in lines
    ]


def test_snapshot_stops_at_first_failed_table(spark, tmp_path):
    for source_name in ("Badges", "Votes"):
        write_raw(tmp_path, DAY, source_name, make_export_lines(*rows(1)))
    with pytest.raises(IngestError, match=r"Tags\.xml is missing"):
        snapshot.ingest_snapshot(spark, str(tmp_path), DAY, MANIFEST)
    assert read_ingested_ids(spark, tmp_path) == [1]
    assert not list_parquet_files(tmp_path, "votes")


def test_resumed_snapshot_loads_only_uncommitted_tables(spark, tmp_path):
    def interrupt_on_tags(spec, typed_df):
        if spec is TAGS:
            raise InterruptedError
        return typed_df

    for spec in MANIFEST:
        write_raw(tmp_path, DAY, spec.source_name, make_export_lines(*rows(1, 2)))
    with pytest.raises(InterruptedError):
        snapshot.resume_snapshot(
            spark, str(tmp_path), DAY, MANIFEST, check=interrupt_on_tags
        )
    with pytest.raises(IngestError, match="not a finished table"):
        read_ingested(spark, TAGS, str(tmp_path), DAY)
    committed_files = list_parquet_files(tmp_path, "badges")

    commits = snapshot.resume_snapshot(spark, str(tmp_path), DAY, MANIFEST)
    assert [commit.attempt for commit in commits] == [1, 2, 2]
    assert list_parquet_files(tmp_path, "badges") == committed_files
    assert read_ingested_ids(spark, tmp_path, TAGS) == ["1", "2"]


def test_backfill_preserves_existing_output_of_failed_and_cancelled_tables(
    spark, tmp_path
):
    for spec in MANIFEST:
        write_raw(tmp_path, DAY, spec.source_name, make_export_lines(*rows(1)))
    snapshot.ingest_snapshot(spark, str(tmp_path), DAY, MANIFEST)
    for run_date in (DAY, NEXT_DAY):
        for spec in MANIFEST:
            write_raw(
                tmp_path, run_date, spec.source_name, make_export_lines(*rows(2, 3))
            )
    write_raw(tmp_path, DAY, "Tags", ["<tags>", *rows(2)])

    assert snapshot.backfill(spark, str(tmp_path), MANIFEST) == [
        (DAY, "badges", "loaded", 2),
        (DAY, "tags", "failed", None),
        (DAY, "votes", "cancelled", None),
        *((NEXT_DAY, spec.table_name, "loaded", 2) for spec in MANIFEST),
    ]
    assert [read_ingested_ids(spark, tmp_path, spec) for spec in MANIFEST] == [
        [2, 3],
        ["1"],
        [1],
    ]


@pytest.mark.parametrize(
    "tags", [None, ["<tags>", *rows(2), ""], ["<tags>", '<row Id="2']]
)
def test_backfill_does_not_scan_files_of_failed_or_cancelled_tables(
    spark, tmp_path, monkeypatch, tags
):
    scanned_files = set()

    def spy_on_scan(scan):
        def record_and_scan(lines_df, *args):
            scanned_files.update(Path(file).name for file in lines_df.inputFiles())
            return scan(lines_df, *args)

        return record_and_scan

    monkeypatch.setattr(parsing, "split_file", spy_on_scan(parsing.split_file))
    monkeypatch.setattr(
        raw_files, "count_and_check_end", spy_on_scan(raw_files.count_and_check_end)
    )
    for source_name in ("Badges", "Votes"):
        write_raw(
            tmp_path,
            DAY,
            source_name,
            make_export_lines(*rows(1, 1, "x"), "", "<row />"),
        )
    if tags:
        write_raw(tmp_path, DAY, "Tags", tags)
    assert snapshot.backfill(spark, str(tmp_path), MANIFEST) == [
        (DAY, "badges", "loaded", 3),
        (DAY, "tags", "failed", None),
        (DAY, "votes", "cancelled", None),
    ]
    assert scanned_files == {"Badges.xml"}


def test_bad_line_limit_failure_takes_precedence_over_later_missing_file(
    spark, tmp_path
):
    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows("x")))
    outcomes = snapshot.backfill(
        spark, str(tmp_path), MANIFEST, IngestOptions(max_bad_lines=0)
    )
    assert [outcome.status for outcome in outcomes] == [
        "failed",
        "cancelled",
        "cancelled",
    ]


@pytest.mark.parametrize(
    ("pieces", "complete"),
    [
        ({"0.txt": b""}, False),
        ({"0.txt": b"<rows>\n</row"}, False),
        ({"0.txt": b'<row Id="1" /></rows>\n'}, False),
        ({"0.txt": b'<row Name="' + b"a" * 5000}, False),
        ({"0.txt": b'<row Id="1" />\n</rows>' + b"\n" * 5000}, True),
        ({"0.txt": '<row Id="1" />\n</räume >\r\n\ufeff\n'.encode()}, True),
        ({"9.txt": b'<row Id="1" />', "10.txt": b"</rows>", "11.txt": b""}, True),
        ({"0.txt": b'<row Id="1" />', "a/1.txt": b"</rows>"}, True),
        (
            {
                "0.txt.gz": gzip.compress(
                    b'<row Id="1" />\n' * 500 + b"</rows>", mtime=ord("=")
                )
            },
            True,
        ),
    ],
)
def test_completeness_check_uses_last_non_blank_line(spark, tmp_path, pieces, complete):
    for name, content in pieces.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert raw_files.is_complete(spark, str(tmp_path)) == complete


def test_quarantine_is_partitioned_by_source_file_and_overwritten_on_rerun(
    spark, tmp_path
):
    write_raw(tmp_path, DAY, "Badges", make_export_lines(*rows(1, "x")))
    for _ in range(2):
        quarantine_df = validation.quarantine_invalid_lines(
            raw_files.read_export(spark, str(tmp_path), DAY), f"{tmp_path}/bad"
        )
    assert quarantine_df.count() == 1
    assert (tmp_path / f"bad/run_date={DAY}/source_name=Badges").is_dir()


def test_ingests_new_source_with_inferred_manifest(spark, tmp_path):
    polls = [
        '<row Id="1" IsOpen="True" Share="1" Code="7" ID="a" Asked="2020-01-01T00:00:00.000" />',
        '<row Id="2" IsOpen="False" Share=".5" Code="x" Note="" />',
    ]
    write_raw(tmp_path, DAY, "UserPolls", make_export_lines(*polls))
    (spec,) = inference.draft_manifest(
        inference.infer_fields(raw_files.read_export(spark, str(tmp_path), DAY))
    )
    assert spec.table_schema.simpleString() == (
        "struct<asked:timestamp,code:string,id:string,id_:bigint,is_open:boolean,note:string,share:double>"
    )
    assert spec.required_columns == ["code", "id_", "is_open", "share"]
    assert ingest_table(spark, spec, str(tmp_path), DAY) == CommitRecord(
        "user_polls", row_count=2, bad_lines=0
    )


def test_retype_file_casts_from_raw_strings_and_preserves_all_rows(spark, tmp_path):
    path = write_raw(
        tmp_path,
        DAY,
        "Tags",
        make_export_lines('<row Id="007" Count="x" Rank="1" />', '<row Count="3" />'),
    )
    casts = {"_Id": StringType(), "_Count": IntegerType(), "_Absent": StringType()}
    typed_df = inference.retype_file(
        spark, str(path), f"{tmp_path}/tags.parquet", casts
    )
    assert typed_df.dtypes == [
        ("_Absent", "string"),
        ("_Count", "int"),
        ("_Id", "string"),
        ("_Rank", "bigint"),
    ]
    assert_same_rows(typed_df, [(None, None, "007", 1), (None, 3, None, None)])
