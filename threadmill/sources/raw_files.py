"""Read raw XML exports as text.

Spark's XML source reads each file in a single task, drops everything after a malformed row and
accepts truncated files. The text source can split files of any size and never silently drops data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from threadmill.functions import xml
from threadmill.operators.frames import union_labelled
from threadmill.sources import filesystem, layout

LINE_ID_TYPE = "struct<piece_name_length: int, piece: string, block_start: bigint, sequence: bigint>"

_TAIL_BYTES = 4096
_ENDS_WITH_ROOT_TAG = re.compile(rb"\n[ \t\r]*</(?!row>)[A-Za-z_][\w.-]*>[ \t\r\n]*\Z")
# Matches markup that cannot appear in a blank line or a closing tag.
_OTHER_MARKUP = re.compile(rb"""<(?!/)|["'=&]""")

# Spark infers the compression codec from the file extension and reads these as uncompressed.
_PLAIN_SUFFIXES = (layout.RAW_SUFFIX, ".txt")


def read_lines(
    spark: SparkSession, path: str, separator: str = "\n", name_by: str = "file_name"
) -> DataFrame:
    """Read a file or a directory of part files as ``(line_id, line)``.

    ``line_id`` is a struct that records each line's location and sorts in file order; consecutive
    line numbers would require a second pass. Part files sort by name length and then by name,
    which puts ``part-10`` after ``part-9``.
    """
    part_name = col("_metadata")[name_by]
    line_id = struct(
        length(part_name).alias("piece_name_length"),
        part_name.alias("piece"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("sequence"),
    )
    raw_lines = spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    return raw_lines.select(line_id.alias("line_id"), col("value").alias("line"))


def with_block_and_sequence(lines: DataFrame) -> DataFrame:
    """Derive two columns from ``line_id``: a low-cardinality ``block`` and a numeric ``sequence`` within it.

    Min/max over a numeric column can use hash aggregation, whereas a struct would force Spark to sort all lines.
    """
    line_id = col("line_id")
    if dict(lines.dtypes)["line_id"].startswith("struct"):
        return lines.withColumns(
            {"block": line_id.dropFields("sequence"), "sequence": line_id["sequence"]}
        )
    return lines.withColumns({"block": lit(""), "sequence": line_id})


def find_sources(spark: SparkSession, root: str, run_date: date) -> dict[str, str]:
    """Map each source name to the path of its XML file or directory for a run date."""
    raw_dir = layout.raw_folder(root, run_date)
    names = [
        name
        for name in filesystem.list_names(spark, raw_dir)
        if name.endswith(layout.RAW_SUFFIX)
    ]
    return {name.removesuffix(layout.RAW_SUFFIX): f"{raw_dir}/{name}" for name in names}


def require_sources(spark: SparkSession, root: str, run_date: date) -> dict[str, str]:
    """Like :func:`find_sources`, but raise ``FileNotFoundError`` if there are no sources."""
    if sources := find_sources(spark, root, run_date):
        return sources
    raise FileNotFoundError(f"no XML files in {layout.raw_folder(root, run_date)}")


def read_export(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Read all XML files for a run date as ``(line_id, run_date, source_name, line)``, like the line archive."""
    lines_by_source = {
        name: read_lines(spark, path)
        for name, path in require_sources(spark, root, run_date).items()
    }
    return with_run_date(union_labelled(lines_by_source, "source_name"), run_date)


def with_run_date(lines: DataFrame, run_date: date) -> DataFrame:
    """Add a ``run_date`` column and select the line archive's columns."""
    return lines.select(
        "line_id", lit(run_date).alias("run_date"), "source_name", "line"
    )


def find_run_dates(spark: SparkSession, root: str) -> list[date]:
    """Return the run dates that have a raw data directory, in ascending order."""
    names = filesystem.list_names(spark, layout.raw_root(root))
    return [
        date.fromisoformat(name)
        for name in names
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]


def count_and_check_end(
    lines: DataFrame, file: Sequence[str] = (), **counters: Column
) -> DataFrame:
    """Aggregate the counters per file and flag it as ``complete`` if its last non-blank line is a closing root tag."""
    line, sequence = col("line"), col("sequence")
    block_stats = (
        with_block_and_sequence(lines)
        .groupBy(*file, "block")
        .agg(
            *(counter.alias(name) for name, counter in counters.items()),
            F.max(when(~xml.is_blank(line), sequence)).alias("last"),
            F.max(when(xml.is_closing_root_tag(line), sequence)).alias("closing"),
        )
    )
    ends_with_root_tag = max_by(
        col("last").eqNullSafe(col("closing")), when(isnotnull("last"), col("block"))
    )
    totals = [F.sum(name).alias(name) for name in counters]
    return block_stats.groupBy(*file).agg(
        *totals, coalesce(ends_with_root_tag, lit(False)).alias("complete")
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether an export is there and its last non-blank line is a closing root tag.

    The last bytes settle this at once for a healthy file, and for one that breaks off among its rows.
    Only a file that is compressed, or whose end leaves doubt, is scanned.
    """
    if not filesystem.exists(spark, path):
        return False
    part_files = [path]
    if filesystem.is_folder(spark, path):
        part_files = [
            f"{path}/{name}"
            for name in filesystem.list_names(spark, path)
            if not name.startswith(("_", "."))
        ]
        if not part_files:
            return False
    tail = filesystem.read_tail(
        spark,
        max(part_files, key=lambda part_file: (len(part_file), part_file)),
        _TAIL_BYTES,
    )
    if _ENDS_WITH_ROOT_TAG.search(tail):
        return True
    last_line = tail.rstrip(b" \t\r\n").rpartition(b"\n")[2]
    if _OTHER_MARKUP.search(last_line) and all(
        _is_plain_file(spark, part_file) for part_file in part_files
    ):
        return False
    return count_and_check_end(read_lines(spark, path)).first().complete


def _is_plain_file(spark: SparkSession, path: str) -> bool:
    return path.endswith(_PLAIN_SUFFIXES) and not filesystem.is_folder(spark, path)
