"""Tests that writing to an existing path does not lose data."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.comparing import assert_same_rows
from threadmill.sources.tables import write_table


def test_overwriting_source_table_succeeds_and_keeps_backup(spark, tmp_path):
    original_df = write_table(spark.range(2), f"{tmp_path}/numbers")
    assert_same_rows(
        write_table(original_df.selectExpr("id + 5 AS id"), f"{tmp_path}/numbers/"),
        [(5,), (6,)],
    )
    (backup_path,) = tmp_path.glob("_replaced/*/numbers")
    assert_same_rows(spark.read.parquet(str(backup_path)), [(0,), (1,)])


def test_failed_write_preserves_existing_table_and_removes_staging_files(
    spark, tmp_path
):
    path = f"{tmp_path}/numbers"
    write_table(spark.range(1), path)
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        write_table(spark.range(9).filter(raise_error("lost").isNull()), path)
    assert_same_rows(spark.read.parquet(path), [(0,)])
    assert not list(tmp_path.glob("_*/*"))


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_rejects_path_with_non_table_content(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match=r"notes\.txt"):
        write_table(spark.range(1), f"{tmp_path}/{target}")
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_writes_to_empty_directory_and_overwrites_all_partitions(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    for part in (1, 2):
        written_df = write_table(
            spark.range(1).withColumn("part", lit(part)),
            f"{tmp_path}/numbers",
            ["part"],
        )
        assert_same_rows(written_df, [(0, part)])


def test_full_table_read_ignores_partition_backup(spark, tmp_path):
    for row_count in (3, 1):
        write_table(spark.range(row_count), f"{tmp_path}/part=7")
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 7)])
