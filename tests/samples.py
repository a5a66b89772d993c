"""Small forum datasets for tests. All rows and malformed XML lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from threadmill.sources import layout
from threadmill.sources.manifest import FORUM_TABLES, TableSpec

RUN_DATES = [date(2022, 6, 6), date(2022, 12, 1), date(2023, 1, 10), date(2023, 1, 19)]
LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "run_date": pa.date32(),
        "source_name": pa.string(),
        "line": pa.string(),
    }
)

BIGINT_VALUE = 5_000_000_000
TAG_NAMES = [
    "a",
    "A",
    "b",
    ".net",
    "c#",
    "c++",
    "creation_year",
    "é",
    "語",
    "🙂",
    "ｚ",
    "x`y",
    "unused",
]
TAG_STRINGS = [
    None,
    "",
    "<>",
    "<",
    "><",
    "a",
    "<a><a>",
    "< a>",
    "<a><>",
    "<a>\n",
    "<b><a><c#><.net><é><🙂><ｚ>",
]
TEXTS = [
    "",
    " ",
    "  padded  ",
    "10",
    "9",
    "1.5e2",
    "NaN",
    "1d",
    "a \"b\" & <c/> 'd'",
    "&amp;",
    "x\ty\r\nz",
    "ｚ",
    "🙂",
]
TEXTS += ["\ufeffmark\u2028\x85", "long " * 5000]

# Day, month and year boundaries in UTC, plus both DST transitions in the test time zone.
TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 59, 59, 999_000),
    datetime(2020, 2, 29, 23, 59, 59, 900_000),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 9, 30),
    datetime(2021, 12, 31, 23, 59, 59, 999_000),
    datetime(2022, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999_000),
    datetime(2023, 1, 1),
]
TIME_GAPS = [timedelta(0)] * 3 + [
    timedelta(milliseconds=200),
    timedelta(minutes=30),
    timedelta(minutes=60, milliseconds=1),
    timedelta(hours=24),
    timedelta(hours=24, milliseconds=1),
    timedelta(days=6),
    timedelta(days=7),
]

CORRUPT_LINES = [
    '<row Id="1" Score="',
    'Score="1" />',
    '<row Id="1" /> <row Id="2" />',
    '<row Id="1" Name="a & b" />',
    '<row Id="1" Name="a < b" />',
    '<row Id="1" Id="2" />',
    '<row Id="1" Name="&nbsp;" />',
    '<row Id="1"></row>',
    '<row Id="1" /> junk',
    "</row>",
    "<rows/>",
    "read error",
]
EDGE_CASE_LINES = [
    "",
    " \t\r",
    "<row/>",
    "\t<row Extra='1.5' Blank='' Id = '007' ID='x' />\r",
    '<row Id="" Extra="2" />',
    '<row Id="99999999999999999999" />',
    '<row Id="8" Score="3000000000" Class="1.0" Count="n/a" Views="" LinkTypeId="x" BountyAmount="1e3" />',
    '<row Id="9" CreationDate="2021-02-29T00:00:00.000" Date="2021" />',
    '<row Id="10" TagBased="yes" Text="a > b &#337;&#x1F642;&amp;lt;" />',
]


def to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert forum table rows to an Arrow table. Missing columns are null, and datetimes are treated as UTC."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(FORUM_TABLES[table_name].table_schema)
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows))


def make_line_archive(files: dict[tuple[date, str], list[str]]) -> pa.Table:
    """Build a line archive from files keyed by (run date, source name), with rows in random order."""
    lines = [
        (*file_key, line) for file_key, content in files.items() for line in content
    ]
    rows = [
        dict(zip(LINE_SCHEMA.names, (BIGINT_VALUE + 3 * index, *line)))
        for index, line in enumerate(lines)
    ]
    random.Random(0).shuffle(rows)
    return pa.Table.from_pylist(rows, LINE_SCHEMA)


def write_forum(folder: Path, files: dict | None = None, **tables: list[dict]) -> str:
    """Write all eight tables and the line archive as Parquet. Any that are omitted are written empty."""
    for name in FORUM_TABLES:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), folder / f"forum_{name}.parquet"
        )
    pq.write_table(make_line_archive(files or {}), folder / "dump_lines.parquet")
    return str(folder)


def to_xml_row(spec: TableSpec, row: dict) -> str:
    """Serialize a row as an XML line in the export format."""
    attributes = {
        spec.fields_by_column[name].name[1:]: (
            value.isoformat(timespec="milliseconds")
            if isinstance(value, datetime)
            else str(value)
        )
        for name, value in row.items()
        if value is not None
    }
    return f"  <row {' '.join(f'{name}={quoteattr(text)}' for name, text in attributes.items())} />"


def make_export_lines(*lines: str) -> list[str]:
    """Wrap lines in an XML declaration and root element to form a complete export file."""
    return [
        '\ufeff<?xml version="1.0" encoding="utf-8"?>',
        '<rows kind="test">',
        *lines,
        "</rows>\r",
        "",
    ]


def write_raw(root: Path, run_date: date, source_name: str, lines: list[str]) -> Path:
    """Write a raw file to the data lake at ``root``."""
    path = Path(layout.raw_file(str(root), run_date, source_name))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return path


def make_question(
    post_id: int, tags: str | None = None, created: datetime = TIMESTAMPS[1], **columns
) -> dict:
    return {
        "id": post_id,
        "post_type_id": 1,
        "creation_date": created,
        "score": 0,
        "tags": tags,
    } | columns


def make_answer(
    post_id: int, parent_id: int | None, created: datetime = TIMESTAMPS[1], **columns
) -> dict:
    return {
        "id": post_id,
        "post_type_id": 2,
        "creation_date": created,
        "score": 0,
        "parent_id": parent_id,
    } | columns


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a forum table as a list of dicts for brute-force reference implementations."""
    return pq.read_table(f"{data_dir}/forum_{table_name}.parquet").to_pylist()


def parse_post_tags(post: dict) -> set[str]:
    return set((post["tags"] or "").removeprefix("<").removesuffix(">").split("><")) - {
        ""
    }


def make_edge_case_tables() -> dict:
    """Generate forum data with nulls, ties, duplicates, dangling foreign keys and boundary values.

    The data is skewed: one hot key accounts for a third of the rows.
    """
    rng = random.Random(7)
    choice = rng.choice
    post_ids = [*range(1, 150), BIGINT_VALUE, BIGINT_VALUE + 1]
    user_ids = [-1, *range(1, 30), BIGINT_VALUE]

    def sample_foreign_key(ids: list[int]) -> int:
        return (
            ids[0] if rng.random() < 1 / 3 else choice([*ids[:25], *ids[-2:], 404, 405])
        )

    def sample_value(spec: TableSpec, column: str):
        field = spec.fields_by_column[column]
        is_nullable = field.nullable or column in (
            "body",
            "comment_count",
            "display_name",
            "content_license",
        )
        if is_nullable and rng.random() < 0.2:
            return None
        if column.endswith("_id") and field.dataType.typeName() == "long":
            return sample_foreign_key(user_ids if "user" in column else post_ids)
        values_by_type = {
            "integer": [-(2**31), -1, 0, 0, 1, 1, 2, 2**31 - 1],
            "boolean": [True, False],
            "string": TEXTS,
            "timestamp": [choice(TIMESTAMPS) + choice(TIME_GAPS)],
        }
        return choice(values_by_type[field.dataType.typeName()])

    def make_rows(table_name: str, ids, **overrides) -> list[dict]:
        spec = FORUM_TABLES[table_name]
        return [
            {
                name: (
                    choice(overrides[name])
                    if name in overrides
                    else sample_value(spec, name)
                )
                for name in spec.column_names[1:]
            }
            | {"id": row_id}
            for row_id in ids
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + [rows[0]] * 20 + rng.sample(rows, len(rows) // 4)

    tag_strings = TAG_STRINGS + [
        "<" + "><".join(rng.sample(TAG_NAMES[:-1], size)) + ">"
        for size in [1, 2, 3, 4] * 4
    ]
    votes = make_rows("votes", range(300), vote_type_id=[1, 2, 2, 3, 5, 8, 9])
    for vote in votes[5::17]:
        vote["creation_date"] = None
    chain = [(BIGINT_VALUE + step, BIGINT_VALUE + step + 1) for step in range(10, 21)]
    cycle_with_tail = [(900, 901), (901, 902), (902, 900), (903, 900), (904, 904)]
    duplicate_links = [
        {
            "id": index,
            "creation_date": TIMESTAMPS[0],
            "post_id": source,
            "related_post_id": target,
            "link_type_id": 3,
        }
        for index, (source, target) in enumerate(chain + cycle_with_tail, start=1000)
    ]
    tag_counts = {"A": 9, "a": 9, ".net": 9, "creation_year": 8, None: 8}
    tables = {
        "badges": with_duplicates(
            make_rows(
                "badges", range(60), name=["a", "A", "a "], **{"class": [1, 2, 3, 4]}
            )
        ),
        "comments": with_duplicates(make_rows("comments", range(200))),
        "post_history": with_duplicates(
            make_rows(
                "post_history",
                range(400),
                post_history_type_id=[*range(1, 11), 6, 6, 50],
                revision_guid=["g1", "g2", "g3", "g4"],
                text=tag_strings,
            )
        ),
        "post_links": make_rows("post_links", range(25), link_type_id=[1, 3])
        + duplicate_links,
        "posts": make_rows(
            "posts", post_ids[:20], post_type_id=[1], tags=tag_strings[::-1][:20]
        )
        + make_rows(
            "posts", post_ids[20:], post_type_id=[1, 2, 2, 2, 4], tags=tag_strings
        ),
        "tags": [
            row | {"tag_name": name, "count": tag_counts.get(name, choice([0, 1, 7]))}
            for name, row in zip(
                [*TAG_NAMES, None, "", "b", "b", "z"],
                make_rows(
                    "tags",
                    map(str, range(99)),
                    wiki_post_id=[None, "1", "01", " 1", "404", "x", str(BIGINT_VALUE)],
                ),
            )
        ],
        "users": make_rows("users", user_ids),
        "votes": with_duplicates(votes),
    }

    files = {}
    for run_date in RUN_DATES:
        for name, spec in FORUM_TABLES.items():
            sampled = [row for row in tables[name][:30] if rng.random() < 0.8]
            updated = [
                row
                | {
                    (column := choice(spec.column_names[1:])): sample_value(
                        spec, column
                    )
                }
                for row in sampled[::3]
            ]
            lines = (
                [to_xml_row(spec, row) for row in sampled + updated + sampled[:2]]
                + CORRUPT_LINES
                + EDGE_CASE_LINES
            )
            files[run_date, spec.source_name] = make_export_lines(
                *rng.sample(lines, len(lines))
            )
    files[RUN_DATES[0], "PostHistory"] = files[RUN_DATES[0], "PostHistory"][:-2]
    files[RUN_DATES[1], "Users"] = files[RUN_DATES[1], "Posts"] = make_export_lines()
    del files[RUN_DATES[3], "PostLinks"]
    files[RUN_DATES[3], "Polls"] = make_export_lines(
        '<row Id="1" Open="True" Share="1" />', '<row Id="2" Share=".5" />'
    )
    files[date(2023, 2, 1), "Polls"] = make_export_lines()
    return {"files": files, **tables}
