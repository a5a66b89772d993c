"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str = "id") -> DataFrame:
    """Keep only the first row for each key, no matter how late its duplicates arrive.

    This requires one state entry per key. Spark's streaming deduplication shuffles every row, so a
    heavily duplicated key would skew one task; each Arrow batch is deduplicated before the shuffle.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
