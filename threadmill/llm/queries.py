"""Queries that run each operator on the tables in a data directory, as functions of ``(spark, data_dir)``.

The directory must contain ``documents.parquet``; some queries also need ``benchmark.parquet`` or ``labels.parquet``.
Each query returns one row per document, with digests in place of large outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from threadmill.llm import pieces, pii, quality_rules
from threadmill.llm.columns import text_or_empty
from threadmill.llm.decontamination import find_contamination
from threadmill.llm.language_model import Corpus
from threadmill.llm.quality_classifier import fit_quality_classifier, predict_quality
from threadmill.llm.sharding import assign_shards
from threadmill.llm.simhash import find_near_duplicates
from threadmill.llm.substrings import remove_repeated_passages
from threadmill.llm.text_measures import MEASURES, Text

# Ordinal grades derived from the quality and toxicity labels.
JUNK, TOXIC, CLEAN = range(3)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic one-seventh of ids as the holdout set for all models. Null ids stay in the training set."""
    return (crc32(doc_id.cast("string")) % 7).eqNullSafe(2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(read(spark, data_dir))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, plus a count and digest of the matched items."""
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_layout(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard, slot and text checksum.

    Shards are balanced by byte size, so assignments are not stable when a shard is added.
    """
    docs = read(spark, data_dir).withColumn("text_crc32", crc32(text_or_empty()))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (junk < toxic < clean), with ``kept`` set if ``P(clean) >= 0.5``."""
    docs = read(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    is_high_quality = col("quality") > 0
    is_toxic = col("toxic") > 0
    rating = (
        when(~is_high_quality, JUNK)
        .when(is_high_quality & is_toxic, TOXIC)
        .when(is_high_quality & ~is_toxic, CLEAN)
    )
    model = fit_quality_classifier(
        docs,
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", rating.alias("grade")),
    )
    predictions_df = predict_quality(docs, model, least_grade=CLEAN)
    return predictions_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def language_model_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and under a word-level unigram baseline."""
    corpus = Corpus(
        read(spark, data_dir),
        pieces.load_codec(model_path),
        ~is_held_out(col("doc_id")),
    )
    scores_df = corpus.score(corpus.train()).withColumn("held_out", ~col("is_learnt"))
    baseline_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    return scores_df.select(
        "doc_id", "held_out", *baseline_columns, "score", "n_subwords"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures, whether it is too short or repetitive, and whether it passes all rules."""
    evaluated_df = quality_rules.apply_rules(read(spark, data_dir), with_measures=True)
    text = Text(col("text"), lit(None), struct(*MEASURES))
    base_failed = quality_rules.TOO_SHORT.rejects(
        text
    ) | quality_rules.REPEATED_PHRASES.rejects(text)
    return evaluated_df.select(
        "doc_id", *MEASURES, base_failed.alias("base_failed"), "kept"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.detect_pii(read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded_df = pieces.encode(read(spark, data_dir), pieces.load_codec(model_path))
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the remaining words."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " "))
    deduplicated_df = remove_repeated_passages(read(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
