import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.sources.manifest import (
    FORUM_MANIFEST,
    FORUM_TABLES,
    ManifestError,
    TableSpec,
    load_manifest,
    save_manifest,
    snake_case,
)

TAGS_ENTRY = FORUM_TABLES["tags"].to_entry()


def test_builtin_manifest_matches_stored_schemas(small_forum):
    assert sum(len(spec.column_names) for spec in FORUM_MANIFEST) == 75
    for name, spec in FORUM_TABLES.items():
        stored_schema = from_arrow_schema(
            pq.read_schema(f"{small_forum}/forum_{name}.parquet")
        )
        assert stored_schema.simpleString() == spec.table_schema.simpleString()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("Id", "id"),
        ("PostTypeId", "post_type_id"),
        ("RevisionGUID", "revision_guid"),
        ("Md5Sum", "md5_sum"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_manifest_round_trip_preserves_content_and_order(spark, tmp_path):
    manifest = FORUM_MANIFEST[::-1]
    save_manifest(spark, manifest, f"{tmp_path}/manifest.json")
    assert load_manifest(spark, f"{tmp_path}/manifest.json") == manifest


def test_accepts_empty_list_as_field_metadata():
    entry = json.loads(json.dumps(TAGS_ENTRY).replace("{}", "[]"))
    assert TableSpec.from_entry("Tags", entry) == FORUM_TABLES["tags"]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"column_renames": ["id", "tag_name"]}, "2 column names for 5 fields"),
        ({"column_renames": ["id", "ID", "c", "d", "e"]}, "column names repeat"),
        ({"file_name": "../elsewhere"}, "cannot be used as a file name"),
        ({"schema": {"fields": []}, "column_renames": []}, "no fields"),
        (
            {
                "schema": {"fields": [{"name": "Id", "type": "long"}]},
                "column_renames": ["id"],
            },
            "not an XML attribute",
        ),
    ],
)
def test_rejects_invalid_entry(change, complaint):
    with pytest.raises(ManifestError, match=complaint):
        TableSpec.from_entry("Tags", TAGS_ENTRY | change)


def test_rejects_entry_with_missing_required_keys():
    with pytest.raises(ManifestError, match="file_name"):
        TableSpec.from_entry("Tags", {"schema": TAGS_ENTRY["schema"]})


def test_rejects_sources_with_same_target_table(spark, tmp_path):
    (tmp_path / "manifest.json").write_text(
        json.dumps({"Tags": TAGS_ENTRY, "Labels": TAGS_ENTRY})
    )
    with pytest.raises(ManifestError, match="same table"):
        load_manifest(spark, f"{tmp_path}/manifest.json")
