"""Tests for free-layout XML parsing, checked against Expat. All documents, including malformed ones, are synthetic."""

import random
import statistics
from collections import defaultdict
from datetime import date
from pathlib import Path
from xml.parsers import expat

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import write_raw
from threadmill.functions import xml
from threadmill.ingest import inference, parsing
from threadmill.ingest.onboarding import onboard_export
from threadmill.ingest.table import (
    IngestError,
    IngestOptions,
    ingest_table,
    read_ingested,
)
from threadmill.plans import ingest, profiling
from threadmill.session import session_settings
from threadmill.sources import layout
from threadmill.sources.documents import read_documents
from threadmill.sources.manifest import FORUM_TABLES

DAY = date(2024, 5, 1)
BADGES = FORUM_TABLES["badges"]
FREE_LAYOUT = IngestOptions(free_layout=True)


def write_documents(root, source_name, documents) -> str:
    folder = Path(layout.raw_file(str(root), DAY, source_name))
    folder.mkdir(parents=True)
    for index, document in enumerate(documents):
        (folder / str(index)).write_bytes(document.encode())
    return str(folder)


def parse_records_with_expat(document: str) -> list[dict] | None:
    elements, parser = [], expat.ParserCreate("utf-8")
    parser.StartElementHandler = lambda name, attributes: elements.append(
        (name, attributes)
    )
    try:
        parser.Parse(document.encode(), True)
    except expat.ExpatError:
        return None
    return [attributes for name, attributes in elements[1:] if name == "row"]


def test_parses_rows_in_any_layout_and_ignores_non_element_content(spark, tmp_path):
    documents = [
        """<?xml version="1.0"?><!DOCTYPE rows><rows><!-- three
        badges --><row Id="1"/><row
           Id="2" Name="a > b/>&#xA;"
        ></row >  <row Id='3' Name=""></row></rows>""",
        '<rows><?note <row Id="8"/> <row Id="9"/> ?><row Id="4"/><!-- <row Id="8"/> --></rows>',
        "<rows/>",
        '<row Id="8"><row Id="5">x<![CDATA[<row Id="8"/>]]></row></row>',
    ]
    write_documents(tmp_path, "Badges", documents)
    assert ingest_table(spark, BADGES, str(tmp_path), DAY, FREE_LAYOUT).bad_lines == 0
    badges = read_ingested(spark, BADGES, str(tmp_path), DAY)
    assert_same_rows(
        badges.select("id", "name"),
        [(1, None), (2, "a > b/>\n"), (3, ""), (4, None), (5, None)],
    )


@pytest.mark.parametrize(
    "documents",
    [['<rows><row Id="1"/>', "<rows></rows>"], ['<rows><row Id="2"></row>'], []],
)
def test_rejects_source_with_any_truncated_document(spark, tmp_path, documents):
    write_documents(tmp_path, "Badges", documents)
    with pytest.raises(IngestError, match="closing root tag"):
        ingest_table(spark, BADGES, str(tmp_path), DAY, FREE_LAYOUT)
    assert not (tmp_path / "parquet").exists()


def test_parsing_matches_expat_across_block_boundaries(spark, tmp_path):
    rng = random.Random(4)
    ignored_markup = '<row Id="hidden"/> <a> ' * 12
    fragments = [
        '<row Id="1"/>',
        "<row\nId='a\r\nb>'>x &lt;</row>",
        "<a><row/></a>",
        "\n",
        "é ]] ?> -->",
    ]
    fragments += [
        f"<!-- {ignored_markup} ?> ]]> -->",
        f"<?note {ignored_markup} --> ?>",
        f"<![CDATA[{ignored_markup} & <!-- ]]>",
    ]
    corruptions = [
        "&",
        "<",
        "</a>",
        "<b>",
        "--",
        "]]>",
        "\x01",
        "&#0;",
        ' Id="2"',
        "<?xml ?>",
        "<c/>",
        "x",
    ]

    def make_document() -> str:
        root = rng.choice(["row", "rows"])
        text = f"{rng.choice(['', fragments[5]])}<{root}>{''.join(rng.choices(fragments, k=10))}</{root}> "
        offset = rng.choice(
            [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
        )
        fuzzed = rng.choice(
            [
                text,
                text[: offset or 9],
                text[:offset] + rng.choice(corruptions) + text[offset:] + " ",
            ]
        )
        return rng.choice(["", '<?xml version="1.0"?>', "\ufeff"]) + fuzzed

    documents = [make_document() for _ in range(120)]
    small_block_settings = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.maxPartitionNum": "4",
    }
    with session_settings(spark, small_block_settings):
        result = read_documents(
            spark, {"Any": write_documents(tmp_path, "Any", documents)}
        )
    records = {
        Path(row.document).name: [] if row.well_formed else None
        for row in result.verdicts.collect()
    }
    for row in parsing.parse_row_lines(result.rows).orderBy("line_id").collect():
        attributes = {
            name[1:]: value
            for name, value in row.attributes.items()
            if name != xml.ROW_MARKER
        }
        records[Path(row.line_id.piece).name].append(attributes)
    assert records == {
        str(index): parse_records_with_expat(text)
        for index, text in enumerate(documents)
    }


def test_jobs_return_same_rows_for_every_layout(spark, tmp_path):
    lines = [
        "<rows>",
        '<row Id="1" Name="a"/>',
        '<row Id="2" Share=".5"/>',
        '<row Id="10"/>',
        "</rows>",
    ]
    layouts = {
        "lines": lines,
        "pretty": [line.replace(" ", "\n  ") for line in lines],
        "minified": ["".join(lines)],
    }

    def run_jobs(layout_name: str) -> list:
        root = tmp_path / layout_name
        free_layout = layout_name != "lines"
        path = write_raw(root, DAY, "Polls", layouts[layout_name])
        jobs = (
            ingest.infer_schema,
            profiling.raw_dump_profile,
            profiling.preview_dump_rows,
        )
        tables = [
            job(spark, str(root), run_date=DAY, free_layout=free_layout) for job in jobs
        ]
        tables.append(
            inference.retype_file(
                spark, str(path), f"{root}/retyped", {}, free_layout=free_layout
            )
        )
        return [sorted(to_sorted_rows(table), key=repr) for table in tables]

    assert run_jobs("lines") == run_jobs("pretty") == run_jobs("minified")


def test_onboarding_produces_expected_outputs(spark, tmp_path):
    truncated_xml = '<rows><row Score="word"/>\n<row '
    posts_xml = '<a><row CreationDate="2020-01-02T03:04:05.000" Tags="&lt;x>" Score=""/><row Score="3" Tags=""/></a>'
    write_documents(tmp_path, "Posts", [posts_xml, truncated_xml])
    write_documents(tmp_path, "Tags", ['<a><row TagName="x" Count="1" a.b="0.5"/></a>'])
    write_documents(tmp_path, "Broken", [truncated_xml])
    null_string_stats = (None,) * 3
    assert_same_rows(
        onboard_export(spark, str(tmp_path), DAY),
        [
            (
                "Posts",
                "CreationDate",
                "timestamp",
                1,
                1,
                None,
                None,
                None,
                None,
                *null_string_stats,
            ),
            ("Posts", "Score", "bigint", 1, 1, 3.0, None, 3.0, 3.0, *null_string_stats),
            ("Posts", "Tags", "string", 2, 0, None, None, None, None, "", "<x>", 3),
            ("Tags", "Count", "bigint", 1, 0, 1.0, None, 1.0, 1.0, *null_string_stats),
            ("Tags", "TagName", "string", 1, 0, None, None, None, None, "x", "x", 1),
            ("Tags", "a.b", "double", 1, 0, 0.5, None, 0.5, 0.5, *null_string_stats),
        ],
    )
    quarantine = (
        spark.read.parquet(layout.quarantine_table(str(tmp_path)))
        .orderBy("line_id")
        .collect()
    )
    for source_name in ("Posts", "Broken"):
        assert (
            "<".join(row.line for row in quarantine if row.source_name == source_name)
            == truncated_xml
        )
    assert Path(layout.inferred_manifest(str(tmp_path), DAY)).is_file()
    tags_by_year = spark.read.parquet(
        layout.report_table(str(tmp_path), DAY, "top_tags_by_year")
    )
    assert tags_by_year.columns == ["creation_year", "x"]
    assert not Path(
        layout.report_table(str(tmp_path), DAY, "top_scored_questions")
    ).exists()


def test_onboarding_profile_matches_reference_on_sample_documents(spark, small_forum):
    lines = defaultdict(list)
    records = defaultdict(list)
    for row in (
        pq.read_table(f"{small_forum}/loose_lines.parquet")
        .sort_by("line_id")
        .to_pylist()
    ):
        lines[row["source_name"], row["document"]].append(row["line"])
    for (source_name, _), document_lines in lines.items():
        records[source_name] += (
            parse_records_with_expat("\n".join(document_lines)) or []
        )

    profile = ingest.onboard_unknown_export(spark, small_forum).collect()
    attributes = {
        (name, key)
        for name, source_records in records.items()
        for record in source_records
        for key in record
    }
    assert {row[:2] for row in profile} == attributes
    for row in profile:
        raw_values = [
            record[row.attribute]
            for record in records[row.source_name]
            if row.attribute in record
        ]
        values = [text for text in raw_values if text or row.data_type == "string"]
        assert (row["count"], row.null_count) == (
            len(values),
            len(records[row.source_name]) - len(values),
        )
        if row.data_type == "string":
            assert row[-3:] == (min(values), max(values), len("".join(values)))
        elif row.data_type in ("bigint", "double"):
            assert row.mean == pytest.approx(statistics.fmean(map(float, values)))


def test_onboarding_empty_export_returns_no_rows(spark, empty_forum):
    assert ingest.onboard_unknown_export(spark, empty_forum).collect() == []
