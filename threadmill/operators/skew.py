"""Hot key detection and a salted many-to-one join for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, pmod, sequence, when

# A key is hot if it is among the most frequent and has enough rows to overload a single task.
MAX_HOT_KEYS = 100
HOT_KEY_ROWS = 100_000

# Every task emits a sketch, so keep it small. This size detects any key with at least 0.2% of the rows.
_TRACKED_KEYS = 1_500

# Salts are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 4


def approx_top_k_sql(value: str, k: int, tracked: int) -> str:
    """Return a SQL aggregate for the ``k`` most frequent values, including null, as an array of ``(item, count)``.

    The counts come from a fixed-size mergeable sketch, with an error of at most ``3 / tracked`` of
    the total row count.
    """
    return f"approx_top_k({value}, {k}, {tracked})"


def hot_keys_of(key: str) -> Column:
    """Return an aggregate for the array of a column's hot keys, up to :data:`MAX_HOT_KEYS`. May include null."""
    top_k_sql = approx_top_k_sql(key, MAX_HOT_KEYS, _TRACKED_KEYS)
    return expr(f"filter({top_k_sql}, entry -> entry.count >= {HOT_KEY_ROWS}).item")


def find_hot_keys(rows: DataFrame, key: str) -> list[Any]:
    """Find a column's hot keys in a single pass that shuffles only sketches."""
    return rows.agg(hot_keys_of(key)).first()[0]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    hot_keys: Sequence[Any] | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that has few rows per key.

    Rows with a hot key are salted across all shuffle partitions, and the matching lookup rows are
    replicated for each salt; other keys are joined as usual. The result equals that of a plain join.
    The salt is a hash of the row, so a retried task sends its rows to the same partitions.

    ``hot_keys`` are values of the first join column. If omitted, they are detected from ``rows``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, join_keys[0])
    if not hot_keys:
        return rows.join(lookup, join_keys, how)

    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = col(join_keys[0]).isin(*hot_keys)
    row_salt = when(
        is_hot | isnull(join_keys[0]), pmod(F.hash(*rows.columns), lit(num_salts))
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined = rows.withColumn("_salt", row_salt).join(
        lookup.withColumn("_salt", all_salts), [*join_keys, "_salt"], how
    )
    return joined.drop("_salt")
