"""Tests for recovering rows from split and concatenated lines. All malformed lines here are synthetic."""

import re
from bisect import bisect_right
from datetime import date
from itertools import accumulate, groupby

import pytest

from tests.comparing import assert_same_rows
from tests.test_parsing import parse_attributes_with_expat
from threadmill.ingest import parsing, recovery
from threadmill.plans import ingest
from threadmill.sources.line_archive import read_document_archive
from threadmill.sources.manifest import FORUM_MANIFEST, FORUM_TABLES
from threadmill.sources.tables import create_small_dataframe

DAY = date(2024, 5, 1)
MANIFEST = [FORUM_TABLES["badges"]]
SCHEMA = "origin string, run_date date, source_name string, document string, line_id bigint, line string"

LINES = [
    '<row Id="1" />',
    "  <ro\r",
    'w Id="0',
    '2" /><row Id="x" /><row Name="é" />',
    '<row Id="3" /> <row Id="3" />',
    'junk <row Id="4" /><row Id="cut',
    '<!-- <row Id="5" />',
    '<row Id="5" /> ?> -',
    '-><row Id="6" /><![CDATA[ <row Id="5" />',
    '<row Id="5" /><row Id="5" />',
    "",
    '<row Id="7" Id="7" /><row Id="8"',
    "/><row",
    '<row Id="x" />',
    ' Id="9" />',
]
EXPECTED_ELEMENTS = [
    (10, 1, 30, '<row Id="02" />'),
    (30, 1, 30, '<row Name="é" />'),
    (40, 1, 40, '<row Id="3" />'),
    (40, 2, 40, '<row Id="3" />'),
    (50, 1, 50, '<row Id="4" />'),
    (80, 1, 80, '<row Id="6" />'),
    (110, 1, 120, '<row Id="8"/>'),
]


@pytest.fixture
def lines(spark):
    rows = [
        ("test", DAY, "Badges", "a", 10 * index, line)
        for index, line in enumerate(LINES)
    ]
    rows += [
        ("test", DAY, "Badges", "b", 15, '<row Id="10"'),
        ("test", DAY, "Badges", "c", 16, " />"),
    ]
    return create_small_dataframe(spark, rows[::-1], SCHEMA)


@pytest.mark.parametrize("block_lines", [1, 3])
def test_recovered_elements_are_independent_of_block_size(spark, lines, block_lines):
    recovered = recovery.recover_elements(
        parsing.classify_sources(lines, MANIFEST), MANIFEST, block_lines
    )
    assert_same_rows(
        recovered.elements.select("line_id", "position", "last_line_id", "element"),
        EXPECTED_ELEMENTS,
    )
    assert sorted(row.line_id for row in recovered.spent_lines.collect()) == [
        10,
        20,
        40,
    ]


def test_loads_recovered_and_valid_rows_idempotently(spark, lines, tmp_path):
    for _ in range(2):
        lineage = recovery.load_with_recovered_rows(lines, str(tmp_path), MANIFEST)
    assert_same_rows(lineage.select("id"), zip(["2", None, "3", "3", "4", "6", "8"]))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/badges.parquet").select("id"),
        zip([1, 2, None, 3, 3, 4, 6, 8]),
    )
    quarantined_ids = sorted(
        row.line_id
        for row in spark.read.parquet(f"{tmp_path}/quarantine.parquet").collect()
    )
    assert quarantined_ids == [15, 16, 30, 50, 60, 70, 80, 90, 110, 120, 130, 140]


@pytest.mark.parametrize(("first", "step"), [(-2000, 300), (-(2**62), 2**59)])
def test_recovery_handles_dense_and_sparse_line_ids(spark, first, step):
    id_map = {10 * index: first + step * index for index in range(len(LINES))}
    lines = create_small_dataframe(
        spark,
        [("test", DAY, "Badges", "a", *line) for line in zip(id_map.values(), LINES)],
        SCHEMA,
    )
    recovered = recovery.recover_elements(
        parsing.classify_sources(lines, MANIFEST), MANIFEST, block_lines=3
    )
    expected = [
        (id_map[start], position, id_map[end], element)
        for start, position, end, element in EXPECTED_ELEMENTS
    ]
    assert_same_rows(
        recovered.elements.select("line_id", "position", "last_line_id", "element"),
        expected,
    )


def test_lines_with_nulls_or_duplicate_ids_are_loaded_or_quarantined(spark, tmp_path):
    concatenated_line = '<row Id="1" /><row Id="2" />'
    rows = [
        *(
            (DAY, "Badges", "no text", *line)
            for line in [(1, '<row Id="3"'), (2, None), (3, "/>")]
        ),
        *(
            (DAY, "Badges", "no id", *line)
            for line in [(None, '<row Id="4"'), (-90_000, "/>")]
        ),
        *[
            (DAY, "Badges", "twice", 4, concatenated_line),
            (DAY, "Badges", "twice", 5, '<row Id="5" />'),
        ]
        * 2,
        (DAY, "Badges", None, 6, concatenated_line),
        (None, "Badges", "no date", 7, concatenated_line),
        (None, "Badges", "no date", 8, '<row Id="6" />'),
        (DAY, None, "no source", 9, concatenated_line),
    ]
    lines = create_small_dataframe(spark, [("test", *row) for row in rows], SCHEMA)
    lineage = recovery.load_with_recovered_rows(lines, str(tmp_path), MANIFEST)
    assert_same_rows(
        lineage.select("line_id", "position", "last_line_id", "id"),
        [
            (-90_000, 1, -90_000, "4"),
            (4, 1, 4, "1"),
            (4, 2, 4, "2"),
            (4, 3, 4, "1"),
            (4, 4, 4, "2"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/badges.parquet").select("id"),
        zip([1, 1, 2, 2, 4, 5, 5, 6]),
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine.parquet")
    assert_same_rows(quarantine.select("line_id"), zip([None, 1, 2, 3, 6, 7]))


def reference_element_spans(text: str):
    """Yield the offsets of row elements that Expat accepts, skipping comments, processing instructions and CDATA."""
    for match in re.finditer(
        r"(?s)<!--.*?(?:-->|\Z)|<\?.*?(?:\?>|\Z)|<!\[CDATA\[.*?(?:]]>|\Z)|(<row[^<]*)",
        text,
    ):
        for closing_match in re.finditer("/>", match[1] or ""):
            if parse_attributes_with_expat(match[1][: closing_match.end()]) is not None:
                yield match.start(), match.start() + closing_match.end()


def test_recovery_matches_python_reference_on_sample_documents(spark, small_forum):
    lines = parsing.classify_sources(
        read_document_archive(spark, small_forum), FORUM_MANIFEST
    ).drop("attributes")
    sorted_rows = lines.orderBy("source_name", "document", "line_id").collect()
    candidates = []
    for (source_name, _, kind), group in groupby(
        sorted_rows, lambda row: (row.source_name, row.document, row.kind)
    ):
        line_ids, texts = zip(
            *((row.line_id, row.line.removesuffix("\r")) for row in group)
        )
        text, end_offsets = "".join(texts), list(accumulate(map(len, texts)))
        for start, end in reference_element_spans(
            text if kind == parsing.MALFORMED else ""
        ):
            first_line_id, last_line_id = (
                line_ids[bisect_right(end_offsets, offset)]
                for offset in (start, end - 1)
            )
            candidates.append(
                (source_name, first_line_id, last_line_id, text[start:end])
            )
    well_formed = create_small_dataframe(
        spark,
        candidates,
        "source_name string, line_id long, last_line_id long, line string",
    )
    expected = parsing.classify_sources(well_formed, FORUM_MANIFEST).filter(
        parsing.is_valid()
    )

    actual = ingest.recover_split_rows(spark, small_forum).filter(
        "origin = 'loose_lines'"
    )
    assert len(candidates) > 100
    location_columns = well_formed.drop("line").columns
    assert_same_rows(
        actual.select(*location_columns, "element"),
        expected.select(*location_columns, "line").collect(),
    )


def test_empty_input_returns_no_rows(spark, empty_forum):
    assert ingest.recover_split_rows(spark, empty_forum).collect() == []
