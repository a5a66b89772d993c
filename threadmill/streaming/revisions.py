"""Each post's current title, body and tags, from a stream of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.posts import HISTORY_TYPES, revises
from threadmill.operators.ranking import latest_per_key
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.stored_tables import UpsertTable
from threadmill.streaming.live_table import StreamingTable

_SCHEMA = (
    "post_id bigint, field string, history_id bigint, revised_at timestamp, text string"
)
_KEYS = ("post_id", "field")
_ORDERING_COLUMNS = ("revised_at", "history_id")


class CurrentRevisions(StreamingTable):
    """The latest history row per post and field, ordered by event time and then ID.

    The stored table uses the same ordering, so a late-arriving older edit never overwrites a newer one.
    This makes the query stateless, so no text is held in a state store.
    """

    feed_schema = FORUM_TABLES["post_history"].schema_of(
        "id", "post_history_type_id", "post_id", "creation_date", "text"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, self.table_path, _SCHEMA, _KEYS, _ORDERING_COLUMNS
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        edits = stream_df.filter(revises(*HISTORY_TYPES)).select(
            "post_id",
            coalesce(*(when(revises(field), field) for field in HISTORY_TYPES)).alias(
                "field"
            ),
            col("id").alias("history_id"),
            col("creation_date").alias("revised_at"),
            "text",
        )
        return edits.writeStream.foreachBatch(self._apply)

    def _apply(self, edits: DataFrame, batch_id: int) -> None:
        self.table.upsert(latest_per_key(edits, _KEYS, _ORDERING_COLUMNS), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
