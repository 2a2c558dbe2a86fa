"""Review text analysis: aspect sentiment, complaint phrases and rating-based word weights."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import text
from reviewlake.functions.reuse import evaluate_once
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.lexicon import with_lexicon_hits
from reviewlake.operators.products import product_categories, aggregate_by_category
from reviewlake.operators.ranking import get_arrival_columns, top_n_per_group
from reviewlake.operators.sentiment import signed_valences

ASPECTS = ("battery", "screen", "sound", "scent", "texture", "shipping", "price")


def aspect_sentiment(
    reviews: DataFrame,
    products: DataFrame,
    lexicon: DataFrame,
    aspects: Sequence[str] = ASPECTS,
) -> DataFrame:
    """Aggregate the sentiment of sentences that mention an aspect, by category and aspect.

    A sentence's score is the sum of its token valences after applying negation.
    """
    aspects = [aspect.lower() for aspect in aspects]
    key_cols = [*get_arrival_columns(reviews), "sentence_no"]
    # Prefilter by substring: it is far cheaper than tokenizing and drops most sentences.
    aspect_filter = reduce(
        operator.or_, (F.col("lowered").contains(name) for name in aspects)
    )
    sentences = (
        reviews.select(
            "*", F.posexplode(text.sentences("text")).alias("sentence_no", "sentence")
        )
        .withColumn("lowered", evaluate_once(F.lower("sentence")))
        .where(aspect_filter)
        .select(*key_cols, "parent_asin", text.tokens("sentence").alias("tokens"))
    )
    score = F.col("score")
    product_totals = (
        with_lexicon_hits(sentences, F.col("tokens"), lexicon, key_cols)
        .withColumn("score", text.array_sum(signed_valences()))
        .withColumn("aspect", F.explode(F.array_intersect("tokens", F.lit(aspects))))
        .groupBy("parent_asin", "aspect")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(score > 0).alias("positive_mentions"),
            F.count_if(score < 0).alias("negative_mentions"),
            F.sum(score).alias("score"),
        )
    )
    category_totals = aggregate_by_category(
        product_totals, product_categories(products), "aspect"
    )
    return category_totals.withColumn("avg_score", score / F.col("mentions")).drop(
        "score"
    )


def complaint_phrases(
    reviews: DataFrame, products: DataFrame, limit: int = 20, min_reviews: int = 3
) -> DataFrame:
    """Return each category's top bigrams by smoothed ratio of negative to positive reviews."""
    bigram = F.explode(F.array_distinct(text.build_bigrams(F.col("tokens"))))
    phrase_counts = (
        lookup_join(
            _filter_polar_reviews(reviews, "parent_asin"),
            product_categories(products),
            "parent_asin",
        )
        .withColumn("tokens", text.tokens("text"))
        .select("main_category", "is_positive", bigram.alias("phrase"))
        .groupBy("main_category", "phrase")
        .agg(*_review_counts_by_polarity())
        .where(F.col("negative_reviews") >= min_reviews)
        .withColumn(
            "complaint_ratio",
            F.col("negative_reviews") / (F.col("positive_reviews") + 1),
        )
    )
    order_by = [F.desc("complaint_ratio"), F.desc("negative_reviews"), "phrase"]
    return top_n_per_group(phrase_counts, ["main_category"], order_by, limit).select(
        "main_category",
        "rk",
        "phrase",
        "negative_reviews",
        "positive_reviews",
        "complaint_ratio",
    )


def learn_word_weights(
    reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Compute each frequent word's positive-to-negative log-likelihood ratio, add-one smoothed.

    The lexicon valence is included to help identify missing or incorrect lexicon entries.
    """
    labeled = _filter_polar_reviews(reviews)
    pos_agg, neg_agg = _review_counts_by_polarity()
    class_ratio = labeled.agg((neg_agg + 2) / (pos_agg + 2)).scalar()
    pos_count = F.col("positive_reviews")
    neg_count = F.col("negative_reviews")
    return (
        labeled.select(
            "is_positive",
            F.explode(F.array_distinct(text.tokens("text"))).alias("word"),
        )
        .groupBy("word")
        .agg(pos_agg, neg_agg)
        .where(pos_count + neg_count >= min_reviews)
        .withColumn(
            "learned_weight", F.log((pos_count + 1) / (neg_count + 1) * class_ratio)
        )
        .join(
            lexicon.select("word", "valence", F.lit(True).alias("in_lexicon")),
            "word",
            "left",
        )
        .fillna(False, "in_lexicon")
    )


def _filter_polar_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return reviews with non-null text rated 1-2 or 4-5, labeled with ``is_positive``."""
    is_positive = F.col("rating").between(4, 5)
    is_negative = F.col("rating").between(1, 2)
    polar_reviews = reviews.where(
        F.col("text").isNotNull() & (is_positive | is_negative)
    )
    return polar_reviews.select(*columns, "text", is_positive.alias("is_positive"))


def _review_counts_by_polarity() -> tuple[Column, Column]:
    return (
        F.count_if("is_positive").alias("positive_reviews"),
        F.count_if(~F.col("is_positive")).alias("negative_reviews"),
    )
