"""Test the models against closed-form solutions and held-out reviews."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from reviewlake import schemas
from reviewlake.models import helpfulness, star_classifier, topics
from reviewlake.models.ensemble_weights import WEIGHTS, learn_ensemble_weights
from reviewlake.models.rating_bias import bias_adjusted_ratings
from reviewlake.models.segments import product_segments
from reviewlake.operators.sentiment import SCORERS
from reviewlake.queries import models, wording
from reviewlake.queries.tables import read_scored_reviews, read_table
from tests.support import (
    collect_column,
    make_df,
    products,
    records,
    reviews,
    collect_sorted_tuples,
    without_broadcast,
)


def test_classifier_predicts_all_classes_on_held_out_reviews(spark, data_dir):
    predictions = models.learned_sentiment(spark, data_dir).toPandas()

    recalls = (
        (predictions.predicted == predictions.star_class)
        .groupby(predictions.star_class)
        .mean()
    )
    assert len(recalls) == 3 and recalls.mean() > 0.65
    assert predictions.row_id.is_unique
    assert (
        predictions.predicted.notna().all()
        and predictions.confidence.between(1 / 3, 1).all()
    )


def test_saved_classifier_handles_negation_and_unknown_words(spark, tmp_path):
    examples = [
        ("good", 5.0),
        ("not good", 1.0),
        ("okay", 3.0),
        ("good", 10.0),
        (None, 1.0),
    ]
    train_df = reviews(
        spark, *({"text": text, "rating": rating} for text, rating in examples)
    )
    star_classifier.train_classifier(train_df, str(tmp_path))
    test_rows = [
        {"title": "GOOD"},
        {"text": "it isn’t good"},
        {"text": "okay"},
        {"text": "xyz"},
        {},
    ]

    with without_broadcast(spark):
        model = spark.read.parquet(str(tmp_path))
        predictions = collect_sorted_tuples(
            star_classifier.classify(reviews(spark, *test_rows), model, "row_id")
        )

    assert [row[1] for row in predictions[:3]] == ["positive", "negative", "neutral"]
    assert [row[1:] for row in predictions[3:]] == [("positive", 1 / 3)] * 2


def test_helpfulness_ranks_helpful_held_out_reviews_higher(spark, data_dir):
    scored = models.learned_helpfulness(spark, data_dir).toPandas()
    by_label = scored.groupby("was_helpful").helpful_probability
    probabilities = {label: group.to_numpy() for label, group in by_label}

    assert scored.helpful_probability.between(0, 1).all()
    assert (
        np.sign(probabilities[True][:, None] - probabilities[False]).mean() + 1
    ) / 2 > 0.62


@pytest.mark.parametrize(("votes", "expected"), [(3, 1.0), (0, 0.0), (None, 0.5)])
def test_helpfulness_handles_single_class_or_unlabelled_data(
    spark, tmp_path, votes, expected
):
    train_df = reviews(
        spark, {"helpful_vote": votes, "text": "a?"}, {"helpful_vote": votes}
    )
    helpfulness.train_helpfulness(train_df, str(tmp_path))
    model = spark.read.parquet(str(tmp_path))
    scored = helpfulness.with_helpful_probability(reviews(spark, {}), model)

    assert collect_column(scored, "helpful_probability") == [expected]


@pytest.mark.parametrize(
    ("query", "answer", "output"),
    [
        (models.learned_sentiment, "rating", "confidence"),
        (models.learned_helpfulness, "helpful_vote", "helpful_probability"),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, odd_dir, tmp_path, query, answer, output
):
    baseline = dict(collect_sorted_tuples(query(spark, odd_dir), "row_id", output))
    raw_df = read_table(spark, odd_dir, "raw_reviews")
    masked_label = F.when(F.col("row_id").isin(list(baseline)), None).otherwise(
        F.col(answer)
    )
    raw_df.withColumn(answer, masked_label).write.parquet(
        str(tmp_path / "raw_reviews.parquet")
    )

    assert dict(
        collect_sorted_tuples(query(spark, str(tmp_path)), "row_id", output)
    ) == approx(baseline)


def assert_solves_ridge_regression(gold_df):
    valid_df = gold_df.where("rating BETWEEN 1 AND 5").dropna(subset=list(SCORERS))
    rows = records(valid_df.select("main_category", "rating", *SCORERS))
    fits = records(learn_ensemble_weights(gold_df))

    assert {row["main_category"] for row in fits} == {
        row["main_category"] for row in rows
    }
    for fit in fits:
        category_rows = [
            row for row in rows if row["main_category"] == fit["main_category"]
        ]
        inputs = np.array(
            [[1, *(row[name] for name in SCORERS)] for row in category_rows]
        )
        target = np.array([(row["rating"] - 3) / 2 for row in category_rows])
        solution = np.linalg.solve(
            inputs.T @ inputs + np.diag([0, 1, 1, 1]), inputs.T @ target
        )
        assert fit["training_rows"] == len(category_rows)
        assert [fit[name] for name in ("intercept", *WEIGHTS)] == approx(
            solution, abs=1e-9
        )
        assert fit["rmse"] == approx(
            np.sqrt(np.mean((inputs @ solution - target) ** 2)), abs=1e-7
        )


def test_ensemble_weights_match_closed_form_solution(spark, data_dir, odd_dir):
    assert_solves_ridge_regression(read_scored_reviews(spark, data_dir))
    assert_solves_ridge_regression(read_scored_reviews(spark, odd_dir))


def test_ensemble_weights_with_one_row_or_identical_scorers(spark):
    collinear_rows = [
        {"rating": 3 + 2 * x, **dict.fromkeys(SCORERS, x)}
        for x in np.linspace(-1, 1, 5000)
    ]
    single_row = {**collinear_rows[0], "main_category": "Single"}

    assert_solves_ridge_regression(
        make_df(spark, schemas.GOLD, [single_row, *collinear_rows])
    )


def assert_minimises_rating_error(raw_df):
    rated = (
        raw_df.select("row_id", "user_id", "parent_asin", "rating").toPandas().dropna()
    )
    has_keys = (rated.user_id.str.strip(" ") != "") & (
        rated.parent_asin.str.strip(" ") != ""
    )
    rated = rated[has_keys & rated.rating.between(1, 5)].sort_values("row_id")
    rated = rated.drop_duplicates(["user_id", "parent_asin"], keep="last")
    product_dummies = pd.get_dummies(rated.parent_asin)
    design = np.hstack([product_dummies, pd.get_dummies(rated.user_id)]).astype(float)
    mean = rated.rating.mean()
    regularised_gram = design.T @ design + 5 * np.eye(design.shape[1])
    biases = np.linalg.solve(regularised_gram, design.T @ (rated.rating - mean))

    result = bias_adjusted_ratings(raw_df).toPandas().set_index("parent_asin")

    by_product = rated.groupby("parent_asin").rating
    assert result.reviewers.to_dict() == by_product.count().to_dict()
    assert result.avg_rating.to_dict() == approx(by_product.mean().to_dict())
    assert result.adjusted_rating.to_dict() == approx(
        dict(zip(product_dummies, mean + biases)), abs=1e-8
    )


def test_adjusted_ratings_match_closed_form_solution(spark, data_dir):
    assert_minimises_rating_error(read_table(spark, data_dir, "raw_reviews"))


def test_adjusted_ratings_on_edge_cases_without_broadcast(spark, odd_dir):
    with without_broadcast(spark):
        assert_minimises_rating_error(read_table(spark, odd_dir, "raw_reviews"))


def test_adjusted_ratings_raise_when_not_converged(spark, odd_dir):
    with pytest.raises(RuntimeError, match="did not come within"):
        bias_adjusted_ratings(read_table(spark, odd_dir, "raw_reviews"), max_steps=1)


def test_segments_are_compact_and_numbered_by_rating(spark, data_dir):
    segmented = models.product_segments(spark, data_dir).toPandas()
    features = segmented[["avg_rating", "avg_sentiment", "verified_share"]]
    features = features.assign(volume=np.log(segmented.total_reviews))
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(segmented.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), segmented.segment - 1]

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.avg_rating.is_monotonic_decreasing
    assert np.mean(assigned_sq_distances == sq_distances.min(axis=1)) >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * np.square(points.to_numpy()).sum()


@pytest.mark.parametrize(
    ("ratings", "segments"), [([4, 4], [1, 1]), ([1, 5, 5], [2, 1, 1])]
)
def test_fewer_distinct_points_than_segments(spark, ratings, segments):
    rows = [
        {"asin_unified": str(n), "rating": rating, "ensemble_score": 0.1}
        for n, rating in enumerate(ratings)
    ]
    segmented = product_segments(make_df(spark, schemas.GOLD, rows))

    assert collect_column(segmented.orderBy("asin_unified"), "segment") == segments


def test_synthetic_topics_are_recovered_and_assigned_to_unseen_reviews(spark):
    expected_topics = [
        {"battery", "charger", "standby", "adapter"},
        {"scent", "aroma", "fragrance", "perfume"},
        {"courier", "parcel", "delivery", "tracking"},
    ]
    rng = random.Random(4)

    def make_review(topic_words):
        """Build a synthetic review from topic words, an opinion and optional boilerplate."""
        rating, opinion = rng.choice([(5.0, "wonderful"), (1.0, "dreadful")])
        sentences = [
            f"The {word} is {opinion}" for word in rng.sample(sorted(topic_words), 2)
        ]
        sentences += rng.choice([[], ["Bought last week for home"]])
        return {"text": ". ".join(sentences), "rating": rating}

    model = topics.learn_topics(
        reviews(spark, *map(make_review, expected_topics * 300), {})
    )
    words_by_topic = dict(
        collect_sorted_tuples(model.groupBy("topic").agg(F.collect_set("word")))
    )
    assert sorted(map(sorted, words_by_topic.values())) == sorted(
        map(sorted, expected_topics)
    )

    unseen_df = reviews(
        spark, *map(make_review, expected_topics), {"text": "wonderful"}, {}
    )
    assigned_topics = collect_column(topics.with_topic(unseen_df, model), "topic")
    assert [
        set(words_by_topic[topic]) for topic in assigned_topics[:3]
    ] == expected_topics
    assert assigned_topics[3:] == [topics.NO_TOPIC] * 2
    trends = topics.topic_trends(unseen_df, products(spark), model)
    assert collect_sorted_tuples(trends, "topic", "review_share") == [
        (0, 0.4),
        (1, 0.2),
        (2, 0.2),
        (3, 0.2),
    ]


def test_rare_word_topic_is_recovered_among_thousands_of_frequent_words(spark):
    rng = random.Random(5)
    # Synthetic words and reviews; each common word appears in about 50 reviews.
    common_words = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)]
    rare_words = ["zipper", "stitching", "lining", "buckle"]
    texts = [". ".join(rng.sample(common_words, 20)) for _ in range(5500)]
    texts += [". ".join(rng.sample(rare_words, 4)) for _ in range(24)]
    texts.append(". ".join(rng.choices(common_words, k=20_000)))
    df = reviews(spark, *({"text": text, "rating": 4.0} for text in texts)).repartition(
        4
    )

    assert collect_sorted_tuples(topics.learn_topics(df), "topic", "word") == [
        (1, w) for w in sorted(rare_words)
    ]


def test_large_topics_retain_low_frequency_words(spark):
    rng = random.Random(6)
    # Synthetic words and reviews; each topic has 12 high-frequency words.
    expected_topics = [
        [f"{prefix}x{suffix}" for suffix in "abcdefghijklmnopqrstuvwxy"]
        for prefix in "bcdfgh"
    ]
    texts = [
        ". ".join(rng.choices(words, [4] * 12 + [1] * 13, k=3))
        for words in expected_topics * 4000
    ]
    df = reviews(spark, *({"text": text, "rating": 4.0} for text in texts)).repartition(
        4
    )

    model = topics.learn_topics(df)
    words_by_topic = dict(
        collect_sorted_tuples(model.groupBy("topic").agg(F.collect_list("word")))
    )
    assert sorted(map(sorted, words_by_topic.values())) == expected_topics
    assert topics.NO_TOPIC not in collect_column(topics.with_topic(df, model), "topic")


def test_words_early_in_long_sentence_cooccur_with_next_sentence(spark):
    rng = random.Random(7)
    # Synthetic words and reviews; 11 random filler words follow the first topic word.
    filler = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)]
    expected_topics = [
        [f"{prefix}x{suffix}" for suffix in "abcd"] for prefix in "bcdfgh"
    ]
    pairs = [rng.sample(words, 2) for words in expected_topics * 300]
    texts = [
        f"{first} {' '.join(rng.sample(filler, 11))}. {second}"
        for first, second in pairs
    ]
    model = topics.learn_topics(
        reviews(spark, *({"text": text, "rating": 4.0} for text in texts))
    )

    words_by_topic = dict(
        collect_sorted_tuples(model.groupBy("topic").agg(F.collect_list("word")))
    )
    assert sorted(map(sorted, words_by_topic.values())) == expected_topics


def test_every_review_is_counted_under_one_topic(spark, odd_dir):
    total_reviews = sum(
        collect_column(wording.review_topics(spark, odd_dir), "reviews")
    )

    assert total_reviews == read_table(spark, odd_dir, "raw_reviews").count()
