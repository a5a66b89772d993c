"""Tests that models beat simple baselines on held-out data, avoid data leakage, and handle edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_answer, make_question, read_table_rows, parse_post_tags
from threadmill.functions.dates import start_of_day
from threadmill.models import (
    acceptance,
    forecast,
    segments,
    subject_areas,
    tagging,
    topics,
)
from threadmill.models.kmeans import KMeans
from threadmill.plans import models as plans
from threadmill.sources.tables import read_table

CUTOFF = date(2022, 1, 1)


def is_before_cutoff(post: dict) -> bool:
    return post["creation_date"].date() < CUTOFF


def read_questions(data_dir: str) -> dict[int, dict]:
    return {
        post["id"]: post
        for post in read_table_rows(data_dir, "posts")
        if post["post_type_id"] == 1
    }


def replace_after_cutoff(posts_df, **replacements):
    """Replace the given column values in posts created on or after the cutoff."""
    is_future = col("creation_date") >= start_of_day(CUTOFF)
    return posts_df.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )


def ranked_lists(rows) -> dict[int, list[str]]:
    tags_by_id = defaultdict(list)
    for entity_id, rank, tag in sorted(rows):
        assert rank == len(tags_by_id[entity_id]) + 1
        assert tag not in tags_by_id[entity_id]
        tags_by_id[entity_id].append(tag)
    return tags_by_id


def test_acceptance_model_beats_random_baseline(spark, large_forum):
    predictions = pd.DataFrame(
        plans.predict_acceptance(spark, large_forum).collect(),
        columns=["id", "label", "score"],
    )
    positive_scores, negative_scores = (
        predictions.score[predictions.label == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (positive_scores[:, None] > negative_scores).mean()
    assert len(predictions) >= 500
    assert roc_auc >= 0.65


def test_acceptance_model_has_no_target_leakage(spark, odd_forum, small_keys_are_hot):
    posts_df, users_df = (
        read_table(spark, odd_forum, name) for name in ("posts", "users")
    )
    predictions = acceptance.predict_acceptance(posts_df, users_df, CUTOFF).collect()
    holdout = [
        post
        for post in read_questions(odd_forum).values()
        if not is_before_cutoff(post)
    ]
    assert sorted(row[:2] for row in predictions) == [
        (post["id"], post["accepted_answer_id"] is not None) for post in holdout
    ]
    assert all(0 <= row.probability <= 1 for row in predictions)

    perturbed_df = replace_after_cutoff(
        posts_df,
        accepted_answer_id=1,
        score=99,
        view_count=99,
        answer_count=9,
        comment_count=9,
    )
    rescored_df = acceptance.predict_acceptance(perturbed_df, users_df, CUTOFF)
    assert_same_rows(
        rescored_df.drop("accepted"),
        [(row.question_id, row.probability) for row in predictions],
    )


def test_tag_suggestions_beat_most_frequent_baseline(spark, large_forum):
    questions = read_questions(large_forum)
    counts = Counter(
        tag
        for post in questions.values()
        if is_before_cutoff(post)
        for tag in parse_post_tags(post)
    )
    suggestions = ranked_lists(
        plans.suggest_question_tags(spark, large_forum).collect()
    )
    hits = sum(
        tag in parse_post_tags(questions[post_id])
        for post_id, tags in suggestions.items()
        for tag in tags
    )
    baseline = sum(
        tag in parse_post_tags(questions[post_id])
        for post_id in suggestions
        for tag, _ in counts.most_common(3)
    )
    assert hits >= 2.5 * baseline > 0


def test_suggests_three_known_tags_per_holdout_question_without_target_leakage(
    spark, odd_forum, small_keys_are_hot
):
    questions = read_questions(odd_forum)
    posts_df = read_table(spark, odd_forum, "posts")
    train_tags = {
        tag
        for post in questions.values()
        if is_before_cutoff(post)
        for tag in parse_post_tags(post)
    }
    rows = tagging.suggest_tags(posts_df, CUTOFF).collect()
    suggestions = ranked_lists(rows)
    assert suggestions.keys() == {
        post_id for post_id, post in questions.items() if not is_before_cutoff(post)
    }
    assert all(
        len(tags) == 3 and train_tags.issuperset(tags) for tags in suggestions.values()
    )
    assert_same_rows(
        tagging.suggest_tags(replace_after_cutoff(posts_df, tags="<new>"), CUTOFF), rows
    )


def test_tag_suggestions_use_predictive_token_at_end_of_long_body(spark):
    train_questions = [
        make_question(i, f"<{word}>", body=word)
        for i, word in enumerate(["cats"] * 9 + ["dogs"] * 5)
    ]
    new_question = make_question(
        99,
        created=samples.TIMESTAMPS[-1],
        body="<p>filler</p> " * 50_000 + "<b>Dogs</b>",
    )
    assert_same_rows(
        tagging.suggest_tags(
            samples.table(spark, "posts", [*train_questions, new_question]), CUTOFF, k=1
        ),
        [(99, 1, "dogs")],
    )


def answered_tags(data_dir: str, *, past: bool) -> dict[int, set[str]]:
    questions = read_questions(data_dir)
    tags_by_user = defaultdict(set)
    for post in read_table_rows(data_dir, "posts"):
        is_owned_answer = (
            post["post_type_id"] == 2 and post["owner_user_id"] is not None
        )
        if (
            is_owned_answer
            and post["parent_id"] in questions
            and is_before_cutoff(post) == past
        ):
            for tag in parse_post_tags(questions[post["parent_id"]]):
                tags_by_user[post["owner_user_id"]].add(tag)
    return tags_by_user


@pytest.fixture
def specialists_forum(tmp_path) -> str:
    """Write a forum where 1,500 users each answer in one of ten subject areas, before and after the cutoff."""
    rng = random.Random(1)
    posts = [
        make_question(
            i, "".join(f"<{i % 10}-{tag}>" for tag in rng.sample(range(12), 2))
        )
        for i in range(1000)
    ]
    for user in range(1500):
        for created in (samples.TIMESTAMPS[0], samples.TIMESTAMPS[-1]):
            posts.append(
                make_answer(
                    len(posts),
                    rng.randrange(user % 10, 1000, 10),
                    created,
                    owner_user_id=user,
                )
            )
    return samples.write_forum(tmp_path, posts=posts)


@pytest.mark.parametrize(
    ("forum", "least_returning"), [("large_forum", 100), ("specialists_forum", 1000)]
)
def test_tag_recommendations_beat_popularity_baseline(
    spark, request, forum, least_returning
):
    data_dir = request.getfixturevalue(forum)
    train_tags = answered_tags(data_dir, past=True)
    holdout_tags = answered_tags(data_dir, past=False)
    assert (
        sum(bool(holdout_tags[user] - train_tags[user]) for user in train_tags)
        >= least_returning
    )
    popularity = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(popularity, key=lambda tag: (-popularity[tag], tag))
    recommendations = ranked_lists(
        plans.recommend_tags_to_answerers(spark, data_dir).collect()
    )
    hits = sum(
        len(holdout_tags[user].intersection(recommendations[user]))
        for user in train_tags
    )
    baseline = sum(
        len(
            holdout_tags[user].intersection(
                [t for t in popular_tags if t not in train_tags[user]][:5]
            )
        )
        for user in train_tags
    )
    assert hits >= 1.2 * baseline > 0


def test_recommendations_exclude_answered_tags_and_ignore_holdout_answers(
    spark, odd_forum, small_keys_are_hot
):
    train_tags = answered_tags(odd_forum, past=True)
    posts_df = read_table(spark, odd_forum, "posts")
    all_tags = set().union(*train_tags.values())
    rows = subject_areas.recommend_tags(posts_df, CUTOFF).collect()
    recommendations = ranked_lists(rows)
    assert recommendations.keys() <= train_tags.keys()
    for user, tags in train_tags.items():
        assert set(recommendations[user]) <= all_tags - tags
        assert len(recommendations[user]) == min(5, len(all_tags - tags))
    assert_same_rows(
        subject_areas.recommend_tags(
            replace_after_cutoff(posts_df, owner_user_id=1), CUTOFF
        ),
        rows,
    )


def test_tag_communities_have_high_modularity(spark, large_forum):
    community_by_tag = {
        row.tag: row.community
        for row in plans.tag_communities(spark, large_forum).collect()
    }
    question_communities = [
        [community_by_tag[tag] for tag in parse_post_tags(post)]
        for post in read_questions(large_forum).values()
    ]
    edges = [
        pair
        for communities in question_communities
        for pair in combinations(communities, 2)
    ]
    degrees = Counter(community for edge in edges for community in edge)
    intra_community_fraction = sum(src == dst for src, dst in edges) / len(edges)
    modularity = intra_community_fraction - sum(
        (degree / degrees.total()) ** 2 for degree in degrees.values()
    )
    assert modularity >= 0.5


def test_each_tag_belongs_to_one_community_labeled_by_most_frequent_tag(
    spark, odd_forum, small_keys_are_hot
):
    counts = Counter(
        tag
        for post in read_questions(odd_forum).values()
        for tag in parse_post_tags(post)
    )
    rows = plans.tag_communities(spark, odd_forum).collect()
    assert sorted(row[:2] for row in rows) == sorted(counts.items())
    for row in rows:
        members = [other.tag for other in rows if other.community == row.community]
        assert (row.community, row.community_size) == (
            min(members, key=lambda tag: (-counts[tag], tag)),
            len(members),
        )


def test_edge_count_is_linear_for_question_with_thousands_of_tags(spark):
    posts_df = samples.table(
        spark,
        "posts",
        [
            make_question(1, "".join(f"<t{n}>" for n in range(3000))),
            make_question(2, "<a><b>"),
        ],
    )
    assert (
        subject_areas._build_tag_edges(subject_areas._count_tag_sets(posts_df)).count()
        == 3001
    )
    actual_df = (
        subject_areas.detect_tag_communities(posts_df)
        .groupBy("community", "community_size")
        .count()
    )
    assert_same_rows(actual_df, [("t0", 3000, 3000), ("a", 2, 2)])


def test_clustering_is_independent_of_partition_count(spark, small_forum):
    users_df, posts_df = (
        read_table(spark, small_forum, name) for name in ("users", "posts")
    )

    def assign_clusters(num_partitions):
        topics_df = topics.assign_topics(posts_df.repartition(num_partitions)).select(
            "question_id", "topic"
        )
        return dict(
            segments.segment_users(users_df.repartition(num_partitions)).collect()
        ), dict(topics_df.collect())

    assert assign_clusters(1) == assign_clusters(4) == assign_clusters(8)


def test_kmeans_logs_non_convergence(spark, small_forum, caplog):
    segments.segment_users(
        read_table(spark, small_forum, "users"), KMeans(k=5, tolerance=0, max_passes=1)
    )
    assert "not converged" in caplog.text


def test_segments_have_lower_inertia_than_reputation_quintiles(spark, large_forum):
    users = pd.DataFrame(read_table_rows(large_forum, "users")).sort_values(
        ["reputation", "id"]
    )
    users["days"] = (users.last_access_date - users.creation_date) / pd.Timedelta(
        days=1
    )
    log_features = np.log1p(
        users[["reputation", "views", "up_votes", "down_votes", "days"]]
        .clip(lower=0)
        .to_numpy(float)
    )
    features = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(5)])

    segment_by_user = dict(plans.segment_users(spark, large_forum).collect())
    labels = users.id.map(segment_by_user).to_numpy()
    quintiles = np.arange(len(users)) * 5 // len(users)
    nearest_labels = np.linalg.norm(
        features[:, None] - compute_centroids(labels), axis=2
    ).argmin(axis=1)
    assert set(labels) == set(range(5))
    assert (nearest_labels == labels).mean() >= 0.98
    assert ((features - compute_centroids(labels)[labels]) ** 2).sum() < 0.9 * (
        (features - compute_centroids(quintiles)[quintiles]) ** 2
    ).sum()
    assert dict(plans.segment_users(spark, large_forum).collect()) == segment_by_user


@pytest.mark.parametrize("reputations", [[5], [5, 5, 5], [-3, 0, 0, 900, 900]])
def test_users_with_identical_features_share_segment(spark, reputations):
    shared_fields = {"views": 0, "up_votes": 3, "down_votes": -1}
    shared_fields |= {
        "creation_date": samples.TIMESTAMPS[1],
        "last_access_date": samples.TIMESTAMPS[0],
    }
    users = [
        shared_fields | {"id": user_id, "reputation": reputation}
        for user_id, reputation in enumerate(reputations)
    ]
    actual_df = segments.segment_users(samples.table(spark, "users", users))
    assert_same_rows(
        actual_df, [(user["id"], int(user["reputation"] == 900)) for user in users]
    )


def count_monthly_posts_by_tag(data_dir: str) -> Counter:
    posts = read_table_rows(data_dir, "posts")
    return Counter(
        (tag, post["creation_date"].date().replace(day=1))
        for post in posts
        for tag in parse_post_tags(post)
    )


@pytest.mark.parametrize("year", [2016, 2019, 2022])
def test_forecast_beats_seasonal_naive_baseline(spark, large_forum, year):
    counts = count_monthly_posts_by_tag(large_forum)
    rows = plans.forecast_tag_activity(
        spark, large_forum, cutoff=date(year, 1, 1)
    ).collect()
    baseline_sse = sum(
        (counts[tag, month.replace(year=year - 1)] - actual) ** 2
        for tag, month, actual, _ in rows
    )
    assert sum((row.forecast - row.actual) ** 2 for row in rows) < 0.8 * baseline_sse


def test_forecast_covers_prior_year_tags_without_data_leakage(spark, odd_forum):
    counts = count_monthly_posts_by_tag(odd_forum)
    posts_df = read_table(spark, odd_forum, "posts")
    expected_keys = {
        (tag, date(2022, month, 1))
        for tag, post_month in counts
        if post_month.year == 2021
        for month in range(1, 13)
    }
    rows = forecast.forecast_tag_counts(posts_df, CUTOFF).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts[key]) for key in expected_keys
    )
    assert all(0 <= row.forecast < np.inf for row in rows)
    perturbed_forecast_df = forecast.forecast_tag_counts(
        replace_after_cutoff(posts_df, tags="<a><new>"), CUTOFF
    )
    assert_same_rows(
        perturbed_forecast_df.drop("actual"),
        [(row.tag, row.forecast_month, row.forecast) for row in rows],
    )


def test_forecast_training_includes_oldest_posts(spark, small_forum):
    posts_df = read_table(spark, small_forum, "posts")
    retagged_df = posts_df.withColumn(
        "tags", when(F.year("creation_date") == 2012, "<old>").otherwise(col("tags"))
    )
    original, perturbed = (
        sorted(forecast.forecast_tag_counts(df, CUTOFF).collect())
        for df in (posts_df, retagged_df)
    )
    assert [row.forecast for row in perturbed] != pytest.approx(
        [row.forecast for row in original], rel=1e-6
    )


def test_text_topics_align_with_withheld_tags(spark, large_forum):
    topics_df = topics.assign_topics(
        read_table(spark, large_forum, "posts").drop("tags")
    )
    topic_by_question = dict(topics_df.select("question_id", "topic").collect())
    topic_counts_by_tag = defaultdict(Counter)
    for post_id, post in read_questions(large_forum).items():
        for tag in parse_post_tags(post):
            topic_counts_by_tag[tag][topic_by_question[post_id]] += 1
    frequent_tag_counts = [
        counts for counts in topic_counts_by_tag.values() if counts.total() >= 20
    ]
    dominant_topic_share = sum(
        max(counts.values()) for counts in frequent_tag_counts
    ) / sum(counts.total() for counts in frequent_tag_counts)
    assert (
        max(Counter(topic_by_question.values()).values()) / len(topic_by_question)
        < 0.25
    )
    assert dominant_topic_share > 0.6


def test_topic_shares_account_for_every_question(spark, odd_forum):
    counts_by_year = Counter(
        post["creation_date"].year for post in read_questions(odd_forum).values()
    )
    rows = plans.question_topics(spark, odd_forum).collect()
    assert (
        sum((Counter({row.creation_year: row.questions}) for row in rows), Counter())
        == counts_by_year
    )
    assert all(
        row.share == row.questions / counts_by_year[row.creation_year] for row in rows
    )
    assert all(bool(row.top_words) == (row.topic is not None) for row in rows)


MODEL_PLANS = {
    plans.predict_acceptance: 1,
    plans.suggest_question_tags: 0,
    plans.recommend_tags_to_answerers: 0,
    plans.tag_communities: 1,
    plans.segment_users: 0,
    plans.forecast_tag_activity: 0,
    plans.question_topics: 1,
}


@pytest.mark.parametrize(("plan", "rows_for_one_question"), MODEL_PLANS.items())
def test_models_handle_forum_without_historical_data(
    spark, empty_forum, tmp_path, plan, rows_for_one_question
):
    assert plan(spark, empty_forum).collect() == []
    single_question_forum = samples.write_forum(
        tmp_path, posts=[make_question(1, "<a>", samples.TIMESTAMPS[-1], title="first")]
    )
    assert len(plan(spark, single_question_forum).collect()) == rows_for_one_question
