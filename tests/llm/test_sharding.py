"""Test that shard assignment is complete, balanced and deterministic, with contiguous slots."""

import random
import zlib
from collections import defaultdict

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import documents, get_executed_plan, with_conflicting_columns
from threadmill.llm import queries
from threadmill.llm.sharding import assign_shards, write_shards


def assert_balanced(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    mean_size = sum(row.size for row in rows) / num_shards
    tolerance = max(2 * mean_size / 64, max(row.size for row in rows))
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert (
            abs(sum(row.size for row in rows_by_shard[shard]) - mean_size) <= tolerance
        )


def make_skewed_rows(count):
    """Generate rows where a third share one text and the rest form duplicate pairs of varying length."""
    rng = random.Random(0)
    lengths = [int(rng.expovariate(0.01)) for _ in range(count)]
    return [
        (i, "copy " * 20 if i % 3 == 0 else f"{i // 3} " + "x" * lengths[i // 3])
        for i in range(count)
    ]


def test_assigns_shard_and_slot_to_every_row(spark, odd_corpus):
    layout_df = queries.shard_layout(spark, odd_corpus.folder)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in odd_corpus.documents]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert_same_rows(layout_df.drop("shard", "slot"), expected)
    assert_balanced(layout_df.collect(), 40)
    assert "Python" not in get_executed_plan(layout_df)


def test_splits_only_oversized_groups(spark):
    rows = assign_shards(documents(spark, make_skewed_rows(30_000)), 12).collect()
    assert_balanced(rows, 12)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "copy " * 20
    ]


def test_assignment_is_independent_of_partitioning_and_extra_columns(spark):
    docs = documents(spark, make_skewed_rows(3000))
    expected_df = assign_shards(docs, 5)
    actual_df = assign_shards(with_conflicting_columns(docs).repartition(7), 5)
    assert_same_rows(
        actual_df.select(*expected_df.columns), to_sorted_rows(expected_df)
    )
    assert actual_df.select("key", "range").distinct().collect() == [("mine", "mine")]


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = make_skewed_rows(600)
    write_shards(documents(spark, rows), f"{tmp_path}/shards", 3)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text"), rows
    )
