"""Edge lists: DataFrames with the columns ``source`` and ``target``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan, preserving any other columns."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = edges.drop("source", "target").columns
    return edges.select(
        inline(array(struct("source", "target"), reversed_edge)), *other_cols
    )


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    return edges.filter(col("source") != col("target")).distinct()
