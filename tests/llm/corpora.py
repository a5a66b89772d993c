"""Small test corpora. All text written by this module is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadmill.sources.tables import create_small_dataframe

Document = tuple[int | None, str | None]

# Variants of the operators' internal and output column names, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "row_key",
    "Result",
    "key",
    "range",
    "row",
    "words",
    "fingerprint",
    "component_id",
    "token",
    "position",
    "size",
    "shard",
    "spans",
    "kept",
    "ids",
    "n_words",
    "removed_spans",
    "bucket",
    "grade",
    "score",
    "x",
    "a.b",
)


class Corpus(NamedTuple):
    folder: str
    documents: list[Document]
    benchmark: list[Document]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a partitioned DataFrame so work runs in tasks. Spark would evaluate a local relation during planning."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(*(lit("mine").alias(name) for name in CONFLICTING_COLUMNS), "*")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(
    output_dir: Path,
    rows: Sequence[Document],
    benchmark: Sequence[Document] = (),
    labels: Sequence[tuple] = (),
) -> Corpus:
    def write(table_name: str, records: Sequence[tuple], **types: pa.DataType) -> None:
        arrow_table = pa.Table.from_pylist(
            [dict(zip(types, record)) for record in records], pa.schema(types)
        )
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")

    int_type, str_type = pa.int64(), pa.string()
    document_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    write(
        "documents",
        document_rows,
        doc_id=int_type,
        text=str_type,
        lang=str_type,
        source=str_type,
        n_chars=int_type,
    )
    write("benchmark", benchmark, item_id=int_type, text=str_type)
    write("labels", labels, doc_id=int_type, quality=int_type, toxic=int_type)
    return Corpus(str(output_dir), list(rows), list(benchmark))


def write_edge_case_corpus(output_dir: Path, sample_dir: str) -> Corpus:
    shared_text = random_text(1, 120)
    leaked_text = random_text(2, 14)
    rows = [
        *read_rows(sample_dir, "documents", "doc_id", "text")[:400],
        (-5, shared_text),
        (2**40, f"{random_text(3, 30)}\n{shared_text}\t{random_text(4, 30)}"),
        (5001, None),
        (5002, ""),
        (5003, " \t\r\n\x0b\x0c"),
        (5004, "One"),
        (5005, "ÉCOLE İ Straße ΣΑΣ x\x00y 😀"),
        (5006, f"{random_text(5, 70_000)} {leaked_text.upper()}"),
        (5007, "a " * 3000),
        (5008, "x" * 3000),
        (5009, random_text(6, 90)),
        (5009, random_text(6, 90)),
        (5009, random_text(7, 90)),
        (
            5010,
            f"{random_text(8, 60)} é😀 write to ann@mail.example.org {random_text(9, 9)}",
        ),
        (None, f"{leaked_text} {shared_text}"),
        (None, random_text(10, 80)),
        (None, None),
    ]
    benchmark = [
        *read_rows(sample_dir, "benchmark", "item_id", "text"),
        (900, leaked_text),
        (900, leaked_text),
        (1000, leaked_text.replace(" ", ", ")),
        (901, "one"),
        (902, "a a"),
        (903, None),
        (904, "?!"),
    ]
    labels = read_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    labels += [(5001, 0, None), (5009, None, 1), (None, 1, 0)]
    return write_corpus(output_dir, rows, benchmark, labels)
