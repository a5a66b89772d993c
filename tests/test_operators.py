import random
import statistics
from collections import defaultdict
from itertools import pairwise
from math import ceil

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.comparing import assert_same_rows, to_sorted_rows
from threadmill.operators.frames import deduplicate_column_names
from threadmill.operators.quantiles import (
    compute_medians,
    nearest_rank,
    compute_order_statistics,
)
from threadmill.operators.ranking import with_running_totals
from threadmill.operators.sequences import find_value_changes
from threadmill.operators.skew import find_hot_keys, lookup_join
from threadmill.session import session_settings
from threadmill.sources.tables import create_small_dataframe

# Force the plans Spark uses for tables that are too large to broadcast or to fit in one partition.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_keys_are_hot, how):
    keys = [1] * 30 + [None] * 20 + [404] * 10 + [2, 3, 3, 405]
    skewed_df = create_small_dataframe(
        spark,
        [(key, index % 25) for index, key in enumerate(keys)],
        "key bigint, value int",
    )
    lookup_df = create_small_dataframe(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")],
        "key bigint, label string",
    )
    assert set(find_hot_keys(skewed_df, "key")) == {1, None, 404}
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(
            lookup_join(skewed_df, lookup_df, "key", how),
            to_sorted_rows(skewed_df.join(lookup_df, "key", how)),
        )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(600_000).withColumn(
        "key", when(col("id") < 200_000, 0).otherwise(col("id"))
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(skewed_df, spark.range(600_000).toDF("key"), "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 1.5 * statistics.mean(partition_sizes)


def test_order_statistics_and_medians_match_python_reference(spark):
    rng = random.Random(1)
    groups = {
        "one": [-5],
        "two": [2**40, 1],
        "equal": [7] * 50,
        "edges": [-(2**15) - 1, -(2**15), -1, 0, 2**15 - 1, 2**15],
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(1000)] * 2 + [0] * 901,
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("one", None),
        (None, 1),
    ]
    frequencies_df = (
        create_small_dataframe(spark, rows, "key string, value bigint")
        .groupBy("key", "value")
        .count()
    )

    ranks = {"p10": nearest_rank(1, 10), "max": nearest_rank(1, 1)}
    expected = [
        (key, sorted(values)[ceil(len(values) / 10) - 1], max(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_order_statistics(frequencies_df, "key", "value", ranks), expected
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        compute_medians(frequencies_df, "key", "value", "median"), expected
    )


@pytest.mark.parametrize("length", [5, 20, 500])
def test_detects_hot_key_value_changes_across_range_boundaries(
    spark, small_keys_are_hot, length
):
    rng = random.Random(length)
    rows = [(1, step, rng.choice("ab")) for step in range(length)] + [
        (2, 1, "a"),
        (2, 2, "b"),
        (3, 1, "a"),
    ]
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[0]].append(row)
    expected = [
        (*row, prev[2])
        for group in rows_by_key.values()
        for prev, row in pairwise(group)
        if prev[2] != row[2]
    ]

    with_duplicates_df = create_small_dataframe(
        spark, rows + rows[::2], "key int, step int, value string"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(
            find_value_changes(with_duplicates_df, "key", ["step"], "value"), expected
        )


def test_deduplicates_column_names():
    assert deduplicate_column_names(["a", "A", "a_", "", ".net"]) == (
        "a",
        "A_",
        "a__",
        "_",
        ".net",
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 2000, 'hot', string(id)) AS key", "id"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        totals_df = with_running_totals(
            skewed_df, ["key"], [desc("id")], place=lit(1), total=col("id")
        )
        actual = totals_df.withColumn("task", spark_partition_id()).collect()
    hot_key_rows = [row for row in actual if row.key == "hot"]
    assert sorted(row[1:4] for row in hot_key_rows) == [
        (n, 2000 - n, sum(range(n, 2000))) for n in range(2000)
    ]
    assert sorted(row[1:4] for row in actual if row.key != "hot") == [
        (n, 1, n) for n in range(2000, 3000)
    ]
    assert len({row.task for row in hot_key_rows}) > 1
