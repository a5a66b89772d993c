"""Tests for line classification and type casting. All malformed XML here is synthetic."""

import random
from datetime import datetime
from xml.parsers import expat

import pytest

from tests import samples
from tests.comparing import to_sorted_rows
from threadmill.functions import xml
from threadmill.ingest import parsing
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.tables import create_small_dataframe

BADGES = FORUM_TABLES["badges"]

LINES_BY_KIND = {
    parsing.ENVELOPE: [
        "",
        " \t\r",
        "\ufeff",
        '\ufeff<?xml version="1.0"?>',
        "<rows>",
        "<a b='c'>",
        " </badges >\r",
    ],
    parsing.VALID: [
        "<row/>",
        '\ufeff  <row Id="-1" />\r',
        "<row Class='2147483647' Id = '9223372036854775807'/>",
        '<row Name="a /> b" Unknown="" />',
        '<row Id="1" id="other case, other attribute" />',
        '<row Date="2020-02-29T23:59:59.997" TagBased="False" />',
    ],
    parsing.TYPE_MISMATCH: [
        *(
            f'<row Class="{value}" />'
            for value in ["", "x", "1.0", "1e3", "2147483648"]
        ),
        '<row Id="9223372036854775808" />',
        *(f'<row TagBased="{value}" />' for value in ["", "yes", "1", "t"]),
        *(
            f'<row Date="{value}" />'
            for value in ["", "now", "2021", "18:12:15", "2021-01-01T"]
        ),
        *(
            f'<row Date="{value}:00.000" />'
            for value in ["2021-02-29T00:00", "2021-13-01T00:00", "2021-01-01T25:00"]
        ),
    ],
    parsing.MALFORMED: [
        *samples.CORRUPT_LINES,
        *[
            "<row>",
            "<row Id=1 />",
            '<row Id="1"Name="a" />',
            '<Row Id="1" />',
            "<row/>\ufeff",
        ],
        *[
            '<row Id="1">/>',
            '<row Id="1">text/>',
            "</line/>",
            "<!-- a --/>",
            "</>",
            "/><",
            "<",
            "/>",
        ],
    ],
}


def make_lines_df(spark, lines):
    return create_small_dataframe(
        spark, enumerate(lines), "line_id bigint, line string"
    )


@pytest.mark.parametrize("kind", LINES_BY_KIND)
def test_classifies_lines_by_kind(spark, kind):
    classified_df = parsing.classify_file(
        make_lines_df(spark, LINES_BY_KIND[kind]), BADGES
    )
    assert dict(classified_df.select("line", "kind").collect()) == dict.fromkeys(
        LINES_BY_KIND[kind], kind
    )


def test_casts_values_and_decodes_entities_exactly_once(spark):
    lines = [
        '<row TagBased="True" Date="2021-03-14T02:30:00.997" Id="5000000000" Name="  &amp;lt;&#xA;&#x1F642; " />',
        '<row Name="" Class="3" />',
    ]
    assert to_sorted_rows(
        parsing.parse_valid_rows(make_lines_df(spark, lines), BADGES)
    ) == [
        (
            5_000_000_000,
            None,
            "  &lt;\n🙂 ",
            datetime(2021, 3, 14, 2, 30, 0, 997_000),
            None,
            True,
        ),
        (None, None, "", None, 3, None),
    ]


@pytest.mark.parametrize(
    ("piece", "times"),
    [("x", 524_000), ("x", 524_288), ("<", 130_000), ("<p>é & 語\n", 200_000)],
)
def test_large_text_is_not_truncated(spark, piece, times):
    text = piece * times
    parsed_df = parsing.parse_valid_rows(
        make_lines_df(spark, [samples.to_xml_row(BADGES, {"name": text})]), BADGES
    )
    assert [row.name == text for row in parsed_df.collect()] == [True]


def parse_attributes_with_expat(line: str) -> dict | None:
    content = line.removeprefix("\ufeff").strip(" \t\r")
    elements = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, attributes: elements.append(
        (name, attributes)
    )
    try:
        parser.Parse(content, True)
    except expat.ExpatError:
        return None
    name, attributes = elements[0]
    is_row = name == "row" and content.startswith("<row") and content.endswith("/>")
    return {f"_{key}": value for key, value in attributes.items()} if is_row else None


@pytest.mark.parametrize("padding", [0, 600_000])
def test_parses_unusual_names_and_many_attributes_regardless_of_line_length(
    spark, padding
):
    extra_attributes = " ".join(f'A{i}="{i}"' for i in range(1100))
    line = f'<row a·b="1" _.-é="&#38;lt;&#xFEFF;&#0065;" Pad="{"x" * padding}" {extra_attributes} />'
    (row,) = parsing.with_attributes(make_lines_df(spark, [line])).collect()
    assert row.attributes == parse_attributes_with_expat(line) | {xml.ROW_MARKER: ""}


def test_parser_matches_expat_on_fuzzed_lines(spark):
    rng = random.Random(3)
    valid_line = """  <row Id="12" Name='a &amp; "b" &#233; >' Date="2020-02-29T23:59:59.997" Note="" />"""
    insertions = [
        *"<>&\"'/= \t\r;#x0é\x01\x7f\x85\u2028\ufffe",
        "",
        "",
        "/>",
        ' Id="1"',
        "&#0;",
        "&#xD800;",
        "]]>",
    ]
    insertions += [
        ' xmlns="a"',
        ' xmlns:p="a"',
        ' p:Id="x"',
        ' xml:lang="en"',
        "<!-- -->",
        "&#x1F;",
        "&#x110000;",
    ]

    def make_fuzzed_line() -> str:
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(insertions)
                + line[offset + rng.choice([0, 0, 1, 3]) :]
            )
        return line

    lines = sorted({make_fuzzed_line() for _ in range(5000)})
    actual = dict(
        parsing.with_attributes(make_lines_df(spark, lines))
        .select("line", "attributes")
        .collect()
    )
    for attributes in filter(None, actual.values()):
        del attributes[xml.ROW_MARKER]
    assert (
        500
        < sum(attributes is not None for attributes in actual.values())
        < len(lines) - 500
    )
    assert {
        line: actual[line]
        for line in lines
        if actual[line] != parse_attributes_with_expat(line)
    } == {}
