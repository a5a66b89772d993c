"""Predict whether a question will get an accepted answer."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    length,
    lit,
    log1p,
    rtrim,
    zeroifnull,
)

from threadmill.functions.dates import (
    SECONDS_PER_DAY,
    start_of_day,
    whole_seconds_between,
)
from threadmill.functions.posts import is_question, parse_distinct_tags
from threadmill.operators.skew import find_hot_keys, lookup_join
from threadmill.sources.workspace import materialize

# Smoothing prior: a tag's target encoding gets full weight only with many more questions than this.
_TAG_PRIOR_QUESTIONS = 30
_ACCOUNT_AGE_THRESHOLDS_DAYS = (1, 7, 30, 365)
_L2_PENALTY = 0.01


def predict_acceptance(posts: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Return ``(question_id, accepted, probability)`` for questions asked on or after ``cutoff``.

    Fits a logistic regression on earlier questions, using only features available at posting
    time: title and body structure, the asker's account age, and the acceptance rate of earlier
    questions with the same tags. ``accepted`` is the ground-truth label.
    """
    questions = posts.filter(is_question()).withColumns(
        {
            "accepted": col("accepted_answer_id").isNotNull(),
            "training": col("creation_date") < start_of_day(cutoff),
        }
    )
    train_count, accepted_count = (
        questions.filter("training").agg(count("*"), count_if("accepted")).first()
    )
    base_rate = (accepted_count + 1) / (train_count + 2)
    if accepted_count in (0, train_count):
        return _select_predictions(questions, lit(base_rate))

    examples = materialize(_build_examples(questions, users, base_rate))
    train_examples = examples.filter("training").select(
        array_to_vector(col("features")).alias("features"),
        col("accepted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_L2_PENALTY).fit(train_examples)
    # Score with a column expression: the model references its SparkSession and cannot be serialized to executors.
    terms = (
        weight * col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return _select_predictions(
        examples, 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def _select_predictions(questions: DataFrame, probability: Column) -> DataFrame:
    return questions.filter("not training").select(
        col("id").alias("question_id"), "accepted", probability.alias("probability")
    )


def _to_feature_array(*values: Column) -> Column:
    return array(*(zeroifnull(value.cast("double")) for value in values))


def _build_examples(
    questions: DataFrame, users: DataFrame, base_rate: float
) -> DataFrame:
    post_features = _to_feature_array(
        log1p(length("body")),
        log1p(length("title")),
        rtrim("title").endswith("?"),
        col("body").contains("<code>"),
        col("body").contains("<a "),
        array_size(parse_distinct_tags("tags")),
    )
    accounts = users.select(
        col("id").alias("owner_user_id"), col("creation_date").alias("joined")
    )
    with_accounts = lookup_join(
        questions.select(
            "id",
            "owner_user_id",
            "creation_date",
            "accepted",
            "training",
            post_features.alias("form"),
        ),
        accounts,
        "owner_user_id",
        "left",
        find_hot_keys(questions, "owner_user_id"),
    )
    age = greatest(
        whole_seconds_between("joined", "creation_date") / SECONDS_PER_DAY, lit(0.0)
    )
    context_features = _to_feature_array(
        col("joined").isNull(),
        log1p(age),
        *(age > days for days in _ACCOUNT_AGE_THRESHOLDS_DAYS),
        col("tag_record"),
    )
    return with_accounts.join(
        _target_encode_tags(questions, base_rate), "id", "left"
    ).select(
        "id", "accepted", "training", concat("form", context_features).alias("features")
    )


def _target_encode_tags(questions: DataFrame, base_rate: float) -> DataFrame:
    """Encode each question's tags as their smoothed training acceptance rate minus the base rate.

    Uses leave-one-out encoding for training questions to avoid target leakage.
    """
    weight = col("training").cast("int")
    tag_rows = questions.select(
        "id",
        explode(parse_distinct_tags("tags")).alias("tag"),
        weight.alias("own_count"),
        (weight * col("accepted").cast("int")).alias("own_success"),
    )
    tag_stats = tag_rows.groupBy("tag").agg(
        F.sum("own_count").alias("count"), F.sum("own_success").alias("success")
    )
    trials = F.sum(col("count") - col("own_count"))
    successes = F.sum(col("success") - col("own_success"))
    return (
        lookup_join(tag_rows, tag_stats, "tag")
        .groupBy("id")
        .agg(
            ((successes - base_rate * trials) / (trials + _TAG_PRIOR_QUESTIONS)).alias(
                "tag_record"
            )
        )
    )
