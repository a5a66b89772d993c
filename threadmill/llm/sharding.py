"""Size-balanced sharding by sample-based range partitioning.

Records are ordered by a hashed key, which also shuffles them for training. Boundaries from a
size-weighted sample split that order into many small ranges. Exact sizes identify the oversized
ranges, which are resampled and split again. Consecutive ranges are then grouped into shards.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from threadmill.llm.columns import (
    get_words_from,
    evaluate_once,
    long_array,
    text_or_empty,
)
from threadmill.llm.steps import materialize, get_unused_column_name

# Bytes per record in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16

_SAMPLES_PER_RANGE = 8

# A sort key is (group hash, row hash), both below this modulus. A boundary is a range's inclusive upper bound.
_HASH_MODULUS = 2**62
_SortKey = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_col: str = "text",
    ranges_per_shard: int = 64,
    range_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    A record's size is its text's UTF-8 length (zero if null) plus :data:`RECORD_OVERHEAD_BYTES`. The target
    range size is the smaller of ``range_bytes`` and ``1 / ranges_per_shard`` of a shard. Shard sizes deviate
    from the mean by at most two such ranges or the largest record. Tasks sort ranges, never whole shards.

    Rows with the same ``group_col`` value stay in one shard unless they overflow a range, in which case they
    are split by id. Rows that also have the same id, null or not, always share a shard. The result does not
    depend on the partitioning of the input. With fewer records than shards, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
        "size"
    )
    key = struct(
        _hash_columns(group_col).alias("group"), _hash_columns("doc_id").alias("row")
    )
    records = materialize(docs.select(key.alias("key"), size))
    boundaries, range_stats = _compute_range_boundaries(
        records, num_shards * ranges_per_shard, range_bytes
    )
    shard_ids, first_slots = _assign_ranges_to_shards(
        range_stats, len(boundaries) + 1, num_shards
    )

    key_col = get_unused_column_name(docs, "key")
    range_col = get_unused_column_name(docs, "range")
    keyed_df = docs.withColumns({key_col: key, "size": size})
    ranged_df = keyed_df.withColumn(
        range_col, _find_range_index(col(key_col), boundaries)
    )
    position = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id")) - 1
    )
    shard, first_slot = (
        long_array(values)[col(range_col)] for values in (shard_ids, first_slots)
    )
    return ranged_df.withColumns(
        {"shard": shard.cast("int"), "slot": first_slot + position}
    ).drop(key_col, range_col)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group_col: str = "text"
) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sharded_df = materialize(assign_shards(docs, num_shards, group_col))
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_columns(*columns: str | Column) -> Column:
    return pmod(xxhash64(*columns), lit(_HASH_MODULUS))


def _find_range_index(key: Column, boundaries: Sequence[_SortKey]) -> Column:
    """Count the boundaries below ``key`` by binary search over a literal array."""
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search(hashes: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            group_hash, row_hash = get_words_from(hashes, 2 * (index + step - 1), 2)
            is_below = (group_hash < key["group"]) | (
                (group_hash == key["group"]) & (row_hash < key["row"])
            )
            return when(is_below, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return evaluate_once(long_array(chain.from_iterable(boundaries)), binary_search)


def _compute_range_boundaries(
    records: DataFrame, min_ranges: int, range_bytes: int
) -> tuple[list[_SortKey], list[Row]]:
    """Split oversized ranges as far as possible. Return the boundaries and exact stats for each non-empty range."""
    boundaries: list[_SortKey] = []
    for attempt in count():
        ranged_df = records.withColumn(
            "range", _find_range_index(col("key"), boundaries)
        )
        range_stats = sorted(_measure_ranges(ranged_df).collect())
        target_bytes = min(
            sum(stats.size for stats in range_stats) / min_ranges, range_bytes
        )
        oversized = {
            stats.range: stats
            for stats in range_stats
            if stats.size > 2 * target_bytes and (stats.mixed or stats.many_ids)
        }
        if not oversized:
            return boundaries, range_stats

        # Sample each record with probability size / bytes_per_sample, and weight it by the larger of the two.
        bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
        is_sampled = (
            _hash_columns("key", lit(attempt)) / _HASH_MODULUS
            < col("size") / bytes_per_sample
        )
        is_oversized = (
            long_array(int(index in oversized) for index in range(len(boundaries) + 1))[
                col("range")
            ]
            == 1
        )
        samples = defaultdict(list)
        for record in ranged_df.filter(is_sampled & is_oversized).collect():
            samples[record.range].append(
                (tuple(record.key), max(record.size, bytes_per_sample))
            )
        split_points = [
            key
            for index, stats in oversized.items()
            for key in _compute_split_points(stats, samples[index], target_bytes)
        ]
        boundaries = sorted({*boundaries, *split_points})


def _measure_ranges(ranged_df: DataFrame) -> DataFrame:
    return ranged_df.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        (F.min("key.group") < F.max("key.group")).alias("mixed"),
        (F.min("key.row") < F.max("key.row")).alias("many_ids"),
    )


def _compute_split_points(
    stats: Row, sample: list[tuple[_SortKey, float]], target_bytes: float
) -> Iterator[_SortKey]:
    """Yield a boundary after every ``target_bytes`` of weight. Multi-group ranges split only between groups."""
    weights: Counter[_SortKey] = Counter()
    for (group_hash, row_hash), weight in sample:
        weights[group_hash, _HASH_MODULUS if stats.mixed else row_hash] += weight
    running_weight = 0.0
    for (group_hash, row_hash), weight in sorted(weights.items()):
        if weight >= target_bytes:
            yield (
                (group_hash - 1, _HASH_MODULUS)
                if stats.mixed
                else (group_hash, row_hash - 1)
            )
        running_weight += weight
        if running_weight >= target_bytes:
            yield group_hash, row_hash
            running_weight = 0.0


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, determined by its byte midpoint, and its first slot in that shard."""
    total_bytes = sum(stats.size for stats in range_stats)
    shard_ids = [0] * num_ranges
    first_slots = [0] * num_ranges
    row_counts = Counter()
    byte_offset = 0
    for stats in range_stats:
        shard = (2 * byte_offset + stats.size) * num_shards // (2 * total_bytes)
        shard_ids[stats.range], first_slots[stats.range] = shard, row_counts[shard]
        row_counts[shard] += stats.rows
        byte_offset += stats.size
    return shard_ids, first_slots
