"""Question topic modeling with spherical k-means on word vectors (Dhillon and Modha, 2001).

Questions are short and cover a single subject, so each gets one topic rather than a mixture.
Feature hashing keeps the model size fixed without dropping any words or questions.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    sort_array,
    struct,
    unwrap_udt,
)

from threadmill.functions.dates import utc_year
from threadmill.functions.posts import is_question
from threadmill.functions.text import question_words
from threadmill.models.kmeans import KMeans, nearest_centre
from threadmill.operators.frames import union_all
from threadmill.operators.ranking import top_k_per_group
from threadmill.sources.workspace import materialize, materialize_and_measure

WORD_BUCKETS = 2**16
_TOP_WORDS_PER_TOPIC = 10

# The tolerance equals a cosine distance of 0.002, below which topic assignments barely change.
DEFAULT_TOPIC_KMEANS = KMeans(k=20, tolerance=0.06, spherical=True)


def compute_topic_shares(
    posts: DataFrame,
    kmeans: KMeans = DEFAULT_TOPIC_KMEANS,
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Return ``(creation_year, topic, top_words, questions, share)`` from all question titles and bodies.

    ``share`` is the topic's fraction of that year's questions, and ``top_words`` are its most
    distinctive words. Questions with no informative words are counted under a null topic.
    """
    assigned = materialize(assign_topics(posts, kmeans, word_buckets))
    return (
        assigned.groupBy("creation_year", "topic")
        .agg(count("*").alias("questions"))
        .withColumn(
            "share",
            col("questions")
            / F.sum("questions").over(Window.partitionBy("creation_year")),
        )
        .join(broadcast(_get_top_words(assigned)), "topic", "left")
        .select("creation_year", "topic", "top_words", "questions", "share")
    )


def assign_topics(
    posts: DataFrame,
    kmeans: KMeans = DEFAULT_TOPIC_KMEANS,
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Return ``(question_id, creation_year, words, topic)`` for every question, with ``words`` deduplicated.

    Words are IDF-weighted, so stop words in any language have negligible influence. They are hashed
    into ``word_buckets``, which should exceed the vocabulary size, or rare words collide and share a weight.
    """
    questions = posts.filter(is_question()).select(
        col("id").alias("question_id"),
        utc_year("creation_date").alias("creation_year"),
        array_distinct(question_words()).alias("words"),
    )
    without_topics = questions.withColumn("topic", lit(None).cast("int"))
    if questions.isEmpty():
        return without_topics

    hashed = HashingTF(
        inputCol="words", outputCol="buckets", numFeatures=word_buckets, binary=True
    ).transform(questions)
    weighted = (
        IDF(inputCol="buckets", outputCol="weights").fit(hashed).transform(hashed)
    )
    vector = unwrap_udt("direction")
    points = Normalizer(inputCol="weights", outputCol="direction").transform(weighted)
    points = points.select(
        *questions.columns,
        vector["indices"].alias("dimensions"),
        vector["values"].alias("values"),
    )
    is_nonzero = coalesce(array_max("values") > 0, lit(False))
    documents, metrics = materialize_and_measure(points, telling=count_if(is_nonzero))
    if not metrics["telling"]:
        return without_topics

    nonzero_documents = documents.filter(is_nonzero)
    assigned = nonzero_documents.withColumn(
        "topic", nearest_centre(kmeans.fit(nonzero_documents, word_buckets))
    )
    return union_all([assigned, documents.filter(~is_nonzero)]).select(
        *without_topics.columns
    )


def _get_top_words(assigned: DataFrame) -> DataFrame:
    """Return one row per topic with the words that are frequent in that topic and rare in others."""
    word_counts = (
        assigned.select("topic", explode("words").alias("word"))
        .groupBy("word", "topic")
        .count()
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = word_counts.withColumn("score", log1p("count") * exclusivity)
    top_words = top_k_per_group(
        scored, ["topic"], [desc("score"), "word"], _TOP_WORDS_PER_TOPIC
    )
    words_by_rank = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy("topic").agg(words_by_rank.alias("top_words"))
