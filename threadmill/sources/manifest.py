"""The ingestion manifest, which defines the schema, column names and target table of each XML source.

It is stored as JSON of the form ``{source: {schema, column_renames, file_name}}``, where ``schema``
is Spark's schema JSON with fields named like ``_Id``. Add an entry to ingest a new table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from threadmill.functions.xml import ATTRIBUTE_PREFIX
from threadmill.sources import filesystem

# Matches the boundary between a lowercase letter or digit and the uppercase letter that follows it.
WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])"


class ManifestError(ValueError):
    """Raised when a manifest entry is not a valid table definition."""


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``PostTypeId`` to ``post_type_id`` or ``RevisionGUID`` to ``revision_guid``."""
    return re.sub(WORD_BOUNDARY, "_", name).lower()


@dataclass(frozen=True)
class TableSpec:
    """A manifest entry. ``column_names`` rename the fields of ``raw_schema`` by position.

    Non-nullable fields are *required*. Rows missing a required field are still ingested,
    but are reported by the audits.
    """

    source_name: str
    table_name: str
    raw_schema: StructType
    column_names: tuple[str, ...]

    def __post_init__(self) -> None:
        for name in (self.source_name, self.table_name):
            if "/" in name:
                raise ManifestError(f"{name!r} cannot be used as a file name")
        if not self.raw_schema.fields:
            raise ManifestError(f"{self.source_name}: the schema has no fields")
        if len(self.column_names) != len(self.raw_schema):
            raise ManifestError(
                f"{self.source_name}: {len(self.column_names)} column names for {len(self.raw_schema)} fields"
            )
        if len({name.lower() for name in self.column_names}) != len(self.column_names):
            raise ManifestError(f"{self.source_name}: column names repeat")
        for field in self.raw_schema:
            if not field.name.startswith(ATTRIBUTE_PREFIX) or not isinstance(
                field.dataType, AtomicType
            ):
                raise ManifestError(
                    f"{self.source_name}: {field.simpleString()} is not an XML attribute"
                )

    @property
    def fields_by_column(self) -> dict[str, StructField]:
        """A mapping from column name to raw field, in column order."""
        return dict(zip(self.column_names, self.raw_schema))

    @property
    def table_schema(self) -> StructType:
        """The schema of the typed, renamed table."""
        return StructType(
            [
                StructField(name, field.dataType)
                for name, field in self.fields_by_column.items()
            ]
        )

    @property
    def declared_schema(self) -> StructType:
        """:attr:`table_schema` with the required columns marked as non-nullable."""
        return StructType(
            [
                StructField(name, f.dataType, f.nullable)
                for name, f in self.fields_by_column.items()
            ]
        )

    @property
    def required_columns(self) -> list[str]:
        """The names of the columns declared non-nullable."""
        return [
            name for name, field in self.fields_by_column.items() if not field.nullable
        ]

    def schema_of(self, *columns: str) -> StructType:
        """Return :attr:`table_schema` projected to the given columns."""
        schema = self.table_schema
        return StructType([schema[name] for name in columns])

    @classmethod
    def from_entry(cls, source_name: str, entry: Mapping[str, Any]) -> TableSpec:
        """Build a table spec from a JSON manifest entry."""
        try:
            schema = StructType.fromJson(entry["schema"])
            return cls(
                source_name, entry["file_name"], schema, tuple(entry["column_renames"])
            )
        except KeyError as exc:
            raise ManifestError(f"{source_name}: the entry lacks {exc}") from exc

    def to_entry(self) -> dict[str, Any]:
        """Serialize this table spec to a JSON manifest entry."""
        return {
            "schema": self.raw_schema.jsonValue(),
            "column_renames": list(self.column_names),
            "file_name": self.table_name,
        }


Manifest = Sequence[TableSpec]


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a JSON manifest. Entry order determines ingestion order."""
    entries = json.loads(filesystem.read_text(spark, path))
    manifest = tuple(
        TableSpec.from_entry(source_name, entry)
        for source_name, entry in entries.items()
    )
    if len({spec.table_name for spec in manifest}) != len(manifest):
        raise ManifestError(f"{path}: two sources would write the same table")
    return manifest


def save_manifest(spark: SparkSession, manifest: Manifest, path: str) -> None:
    """Write a JSON manifest."""
    entries = {spec.source_name: spec.to_entry() for spec in manifest}
    filesystem.write_text(
        spark, path, json.dumps(entries, indent=2, ensure_ascii=False) + "\n"
    )


def _required_field(attribute: str, data_type: DataType) -> StructField:
    return StructField(ATTRIBUTE_PREFIX + attribute, data_type, nullable=False)


def _optional_field(attribute: str, data_type: DataType) -> StructField:
    return StructField(ATTRIBUTE_PREFIX + attribute, data_type, nullable=True)


def _build_table_spec(source_name: str, *fields: StructField) -> TableSpec:
    columns = tuple(
        snake_case(field.name.removeprefix(ATTRIBUTE_PREFIX)) for field in fields
    )
    return TableSpec(
        source_name, snake_case(source_name), StructType(list(fields)), columns
    )


_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()
_FLAG = BooleanType()

# The eight files of a forum export and their attributes, in column order. IDs are 64-bit integers,
# except for Id and WikiPostId in Tags, which are stored as strings.
FORUM_MANIFEST: Manifest = (
    _build_table_spec(
        "Badges",
        _required_field("Id", _ID),
        _required_field("UserId", _ID),
        _required_field("Name", _TEXT),
        _required_field("Date", _TIME),
        _required_field("Class", _INT),
        _required_field("TagBased", _FLAG),
    ),
    _build_table_spec(
        "Comments",
        _required_field("Id", _ID),
        _required_field("PostId", _ID),
        _required_field("Score", _INT),
        _required_field("Text", _TEXT),
        _required_field("CreationDate", _TIME),
        _optional_field("UserDisplayName", _TEXT),
        _optional_field("UserId", _ID),
        _required_field("ContentLicense", _TEXT),
    ),
    _build_table_spec(
        "PostHistory",
        _required_field("Id", _ID),
        _required_field("PostHistoryTypeId", _INT),
        _required_field("PostId", _ID),
        _required_field("RevisionGUID", _TEXT),
        _required_field("CreationDate", _TIME),
        _optional_field("UserId", _ID),
        _optional_field("UserDisplayName", _TEXT),
        _optional_field("Comment", _TEXT),
        _optional_field("Text", _TEXT),
        _optional_field("ContentLicense", _TEXT),
    ),
    _build_table_spec(
        "PostLinks",
        _required_field("Id", _ID),
        _required_field("CreationDate", _TIME),
        _required_field("PostId", _ID),
        _required_field("RelatedPostId", _ID),
        _required_field("LinkTypeId", _INT),
    ),
    _build_table_spec(
        "Posts",
        _required_field("Id", _ID),
        _required_field("PostTypeId", _INT),
        _optional_field("AcceptedAnswerId", _ID),
        _optional_field("ParentId", _ID),
        _required_field("CreationDate", _TIME),
        _required_field("Score", _INT),
        _optional_field("ViewCount", _INT),
        _required_field("Body", _TEXT),
        _optional_field("OwnerUserId", _ID),
        _optional_field("OwnerDisplayName", _TEXT),
        _optional_field("LastEditorUserId", _ID),
        _optional_field("LastEditorDisplayName", _TEXT),
        _optional_field("LastEditDate", _TIME),
        _required_field("LastActivityDate", _TIME),
        _optional_field("Title", _TEXT),
        _optional_field("Tags", _TEXT),
        _optional_field("AnswerCount", _INT),
        _required_field("CommentCount", _INT),
        _optional_field("FavoriteCount", _INT),
        _optional_field("ClosedDate", _TIME),
        _optional_field("CommunityOwnedDate", _TIME),
        _required_field("ContentLicense", _TEXT),
    ),
    _build_table_spec(
        "Tags",
        _required_field("Id", _TEXT),
        _optional_field("TagName", _TEXT),
        _required_field("Count", _INT),
        _optional_field("ExcerptPostId", _ID),
        _optional_field("WikiPostId", _TEXT),
    ),
    _build_table_spec(
        "Users",
        _required_field("Id", _ID),
        _required_field("Reputation", _INT),
        _required_field("CreationDate", _TIME),
        _required_field("DisplayName", _TEXT),
        _required_field("LastAccessDate", _TIME),
        _optional_field("WebsiteUrl", _TEXT),
        _optional_field("Location", _TEXT),
        _optional_field("AboutMe", _TEXT),
        _required_field("Views", _INT),
        _required_field("UpVotes", _INT),
        _required_field("DownVotes", _INT),
        _optional_field("ProfileImageUrl", _TEXT),
        _optional_field("AccountId", _ID),
    ),
    _build_table_spec(
        "Votes",
        _required_field("Id", _ID),
        _required_field("PostId", _ID),
        _required_field("VoteTypeId", _INT),
        _optional_field("UserId", _ID),
        _required_field("CreationDate", _TIME),
        _optional_field("BountyAmount", _INT),
    ),
)

FORUM_TABLES: Mapping[str, TableSpec] = {
    spec.table_name: spec for spec in FORUM_MANIFEST
}
