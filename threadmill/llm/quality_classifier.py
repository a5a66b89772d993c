"""Grade document quality with ordinal regression on hashed word features.

Each word contributes three features: its lowercase form, a prefix that approximates its stem, and its
word shape. A feature's value is the square root of its count divided by the word count, so scores do
not grow with text length.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, size, xxhash64

from threadmill.llm.buffers import (
    apply_in_chunks,
    run_start_mask,
    get_string_buffers,
    hash_strings,
    list_array,
    list_offsets,
    offsets_to_segment_ids,
    hash_int64,
    split_words,
    struct_array,
)
from threadmill.llm.columns import valid_utf8_text
from threadmill.llm.ordinal import FitConfig, OrdinalModel, SparseRowMatrix, fit_ordinal
from threadmill.llm.steps import (
    materialize_with_metrics,
    materialize_for_join,
    with_struct_fields,
)

_FEATURE_BITS = 20
_STEM_CHARACTERS = 4

# A word shape is a bitmask: one bit per character class present, plus one set if the word repeats the previous word.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_BYTE_CLASS_MASKS = np.array(
    [
        sum(
            2 << bit
            for bit, char_class in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in char_class
        )
        for byte in range(256)
    ],
    np.uint64,
)


def fit_quality_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    sample_rows: int = 20_000,
    sample_features: int = 8_000_000,
    config: FitConfig = FitConfig(),
) -> OrdinalModel:
    """Fit a quality classifier on ``ratings`` with columns ``(doc_id, grade)``, where higher grades are better.

    Training uses a hash-based sample of at most ``sample_rows`` ratings, downsampled to about
    ``sample_features`` feature values if the texts are long. Ratings with nulls or no matching
    document are ignored, and duplicate rows count once.
    """
    valid_ratings_df = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    # Prefilter by hash so that the final top-k task receives few rows.
    is_sampled = _hash_to_unit_interval("doc_id") <= 2 * sample_rows / max(
        1, valid_ratings_df.count()
    )
    sampled_ratings_df = (
        valid_ratings_df.filter(is_sampled)
        .orderBy(_hash_to_unit_interval("doc_id"), "doc_id", "grade")
        .limit(sample_rows)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = hashed_features(texts)
        features, values = (
            list_array(array, matrix.offsets)
            for array in (matrix.features, matrix.values)
        )
        return struct_array(features=features, values=values)

    @arrow_udf("features array<int>, values array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(extract_features, texts)

    examples_df = (
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(materialize_for_join(sampled_ratings_df), "doc_id")
        .distinct()
    )
    examples_df = with_struct_fields(
        examples_df, extract_features_udf("text")
    ).withColumn("place", _hash_to_unit_interval("text", "doc_id", "grade"))
    examples_df, metrics = materialize_with_metrics(
        examples_df.drop("text", "doc_id"), size=F.sum(size("features"))
    )
    sample = (
        examples_df.filter(col("place") <= sample_features / (metrics["size"] or 1))
        .toArrow()
        .sort_by("place")
    )
    features, values = (
        sample[name].combine_chunks() for name in ("features", "values")
    )
    matrix = SparseRowMatrix(
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        list_offsets(features),
    )
    return fit_ordinal(matrix, sample["grade"].to_numpy(), 1 << _FEATURE_BITS, config)


def predict_quality(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= least_grade)``) and ``kept``.

    ``kept`` is true if ``tail_probability`` is at least ``min_probability``. Rows are graded independently, so
    document ids and duplicates do not affect the result. Null or empty text has no features and is graded
    by the thresholds alone. A model fitted on no ratings predicts nulls and keeps every row.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(hashed_features(texts))
        tail_probability = probabilities[:, model.grades >= least_grade].sum(axis=1)
        return struct_array(
            expected_grade=probabilities @ model.grades,
            tail_probability=tail_probability,
        )

    result_type = "struct<expected_grade: double, tail_probability: double>"

    @arrow_udf(result_type)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(predict, texts)

    predictions_df = with_struct_fields(
        docs,
        (
            predict_udf(valid_utf8_text())
            if len(model.grades)
            else lit(None).cast(result_type)
        ),
    )
    return predictions_df.withColumn(
        "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
    )


def hashed_features(texts: pa.Array) -> SparseRowMatrix:
    """Return hashed features with indices in ascending order within each row. ``texts`` must not contain nulls."""
    words = split_words(texts)
    row_ids = offsets_to_segment_ids(words.offsets)
    lowercase_words = pc.utf8_lower(words.distinct)
    stems = pc.utf8_slice_codeunits(
        lowercase_words, 0, _STEM_CHARACTERS
    ).dictionary_encode()
    data, offsets = get_string_buffers(words.distinct)
    shapes = np.bitwise_or.reduceat(_BYTE_CLASS_MASKS[data], offsets[:-1])
    feature_groups = (
        _hash_to_feature_index(hash_strings(lowercase_words))[words.codes],
        _hash_to_feature_index(hash_int64(hash_strings(stems.dictionary)))[
            stems.indices.to_numpy()
        ][words.codes],
        _hash_to_feature_index(
            hash_int64(shapes[words.codes] | ~run_start_mask(words.codes, row_ids))
        ),
    )
    packed_keys = np.concatenate(
        [
            row_ids << _FEATURE_BITS | feature_indices
            for feature_indices in feature_groups
        ]
    )
    packed_keys.sort()
    run_starts = np.flatnonzero(run_start_mask(packed_keys))
    counts = np.diff(run_starts, append=len(packed_keys))
    packed_keys = packed_keys[run_starts]
    row_ids = packed_keys >> _FEATURE_BITS
    return SparseRowMatrix(
        (packed_keys & ((1 << _FEATURE_BITS) - 1)).astype(np.int32),
        np.sqrt(counts / np.diff(words.offsets)[row_ids]).astype(np.float32),
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
    )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _hash_to_unit_interval(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52
