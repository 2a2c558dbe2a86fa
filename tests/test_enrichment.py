"""Tests for cleaning, text features and sentiment against hand-computed expected values."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pytest import approx

from reviewlake import schemas
from reviewlake.functions.text import tokens
from reviewlake.operators import features, sentiment, wording
from reviewlake.operators.gold import Lineage, silver_to_gold
from reviewlake.operators.lexicon import starter_lexicon, with_lexicon_hits
from reviewlake.operators.merge import merge_reviews_metadata
from reviewlake.operators.silver import bronze_to_silver
from reviewlake.operators.validation import count_gold_violations
from reviewlake.sources.scratch import materialize
from tests import odd_tables
from tests.support import (
    collect_column,
    make_df,
    get_physical_plan,
    products,
    records,
    reviews,
    collect_sorted_tuples,
)


@pytest.fixture
def lexicon(spark):
    return make_df(spark, schemas.LEXICON, odd_tables.LEXICON)


def texts(spark, *review_texts):
    return reviews(spark, *({"text": text} for text in review_texts))


def test_raw_merge_keeps_all_reviews_and_fans_out_on_duplicate_metadata(spark):
    reviews_df = reviews(spark, {"parent_asin": "A"}, {"parent_asin": "unknown"}, {})
    products_df = products(spark, {"parent_asin": "A"}, {"parent_asin": "A"}, {})
    id_columns = ("row_id_x", "row_id_y")

    merged_df = merge_reviews_metadata(reviews_df, products_df)
    assert collect_sorted_tuples(merged_df, *id_columns) == [
        (1, 1),
        (1, 2),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_tuples(
        merge_reviews_metadata(reviews_df, products_df, null_safe=True), *id_columns
    )[-1] == (3, 3)
    with pytest.raises(KeyError, match="products"):
        merge_reviews_metadata(reviews_df, products_df.drop("parent_asin"))


def test_silver_keeps_most_helpful_duplicate_and_joins_latest_product(spark):
    duplicate_review = {"user_id": "u", "parent_asin": "A", "text": "same"}
    silver_df = bronze_to_silver(
        reviews(
            spark,
            *({**duplicate_review, "helpful_vote": votes} for votes in (3, 3, 1, None)),
            {"parent_asin": " ", "asin": "A", "rating": 10.0},
            {"parent_asin": "unknown", "asin": "A", "rating": 1.0},
        ),
        products(
            spark,
            {"parent_asin": "A", "title": "Old", "details": '{"brand": "Old"}'},
            {
                "parent_asin": "A",
                "store": "Shop",
                "details": '{"brand": 5, "Brand": " "}',
            },
        ),
    )

    assert collect_sorted_tuples(
        silver_df, "row_id", "match_type", "rating", "product_title", "brand"
    ) == [
        (2, "parent_asin", None, None, "Shop"),
        (5, "asin", None, None, "Shop"),
        (6, "unmatched", 1.0, None, None),
    ]


def test_has_caps_requires_whole_word_of_three_or_more_ascii_capitals(spark):
    expected = {
        "so BAD!": True,
        "1USB2": True,
        "OK": False,
        "DON'T": False,
        "ÉTÉS": False,
    }
    expected |= {"𝒜BCD": False, "": False, None: None}

    features_df = features.with_text_features(texts(spark, *expected))
    assert collect_column(features_df, "has_caps") == list(expected.values())


def test_readability(spark):
    scored_df = features.with_readability(
        texts(spark, "Beautiful rhythm... 42! Hmm it's ok", "?!")
    )
    columns = (
        "word_count",
        "sentence_count",
        "syllable_count",
        "reading_ease",
        "complexity_score",
    )

    assert collect_sorted_tuples(scored_df, *columns) == [
        (0, 0, 0, None, None),
        (5, 2, 7, approx(206.835 - 1.015 * 5 / 2 - 84.6 * 7 / 5), 0.2),
    ]


def test_quality_score_increases_with_each_component(spark):
    base_review = {"text": "fine", "helpful_vote": 0, "total_votes": 2}
    improvements = [
        {"text": "so fine"},
        {"helpful_vote": 1},
        {"verified_purchase": "y"},
        {"asin": "A"},
    ]
    reviews_df = reviews(
        spark, {}, base_review, *({**base_review, **change} for change in improvements)
    )
    empty_score, base_score, *improved_scores = collect_column(
        features.with_quality(reviews_df), "review_quality_score"
    )

    assert (
        0
        == empty_score
        < base_score
        < min(improved_scores)
        <= max(improved_scores)
        <= 1
    )


def test_negator_flips_valence_of_next_three_tokens_once(spark, lexicon):
    valence_sums = {
        "good": 2,
        "NOT good": -2,
        "not, in. truth good": -2,
        "not in all truth good": 2,
        "never wasn't good": -2,
        "good not": 2,
        "no good": -3,
        "filler " * 5000 + "awful": -3,
    }
    scored_df = sentiment.with_scores(texts(spark, *valence_sums), lexicon, "row_id")

    expected = [total / math.sqrt(total**2 + 15) for total in valence_sums.values()]
    assert collect_column(scored_df, "vader_compound") == approx(expected)


def test_text_without_tokens_is_neutral_and_null_text_is_unscored(spark, lexicon):
    scored_df = sentiment.with_scores(texts(spark, "123", None), lexicon, "row_id")
    columns = (
        "vader_neutral",
        "ensemble_score",
        "final_sentiment",
        "sentiment_confidence",
    )

    assert collect_sorted_tuples(sentiment.with_ensemble(scored_df), *columns) == [
        (None,) * 4,
        (1, 0, "neutral", 1),
    ]


def test_ensemble_weights(spark, lexicon):
    scored_df = sentiment.with_scores(texts(spark, "not good"), lexicon, "row_id")

    assert collect_column(sentiment.with_ensemble(scored_df), "final_sentiment") == [
        "positive"
    ]
    assert collect_column(
        sentiment.with_ensemble(scored_df, (9, 1, 1)), "final_sentiment"
    ) == ["negative"]
    with pytest.raises(ValueError, match="weight"):
        sentiment.with_ensemble(scored_df, (0, 0, 0))


def test_lexicon_over_inline_limit_falls_back_to_join_with_same_result(spark, lexicon):
    reviews_df = texts(spark, None, *odd_tables.TEXTS)
    inlined_df = with_lexicon_hits(reviews_df, tokens("text"), lexicon, ["row_id"])
    joined_df = with_lexicon_hits(
        reviews_df, tokens("text"), lexicon, ["row_id"], max_inline=3
    )

    assert "Join" not in get_physical_plan(inlined_df)
    assert "Join" in get_physical_plan(joined_df)
    assert records(joined_df.orderBy("row_id")) == records(inlined_df)


@pytest.mark.parametrize("max_inline", [0, 10], ids=["joined", "shipped"])
def test_duplicate_words_and_keys_do_not_multiply_hits(spark, max_inline):
    lexicon_df = make_df(
        spark, schemas.LEXICON, [{"word": "good", "valence": v} for v in (1.0, 3.0)]
    )
    reviews_df = reviews(
        spark, *({"row_id": 1, "text": t} for t in ("good", "good", "bad", "", None))
    )
    hits_df = with_lexicon_hits(
        reviews_df, tokens("text"), lexicon_df, ["row_id"], max_inline
    )

    expected = [(None, None), ("", []), ("bad", []), ("good", [2.0]), ("good", [2.0])]
    assert collect_sorted_tuples(hits_df, "text", "hits.valence") == expected


def test_aspect_negation_does_not_cross_sentence_boundaries(spark, lexicon):
    reviews_df = texts(
        spark, "Why not? Good PRICE, price and sound. Not a good price. Priceless!"
    )
    result_df = wording.aspect_sentiment(reviews_df, products(spark), lexicon)

    assert collect_sorted_tuples(result_df) == [
        (None, "price", 2, 1, 1, 0.0),
        (None, "sound", 1, 1, 0, 2.0),
    ]


def test_gold_matches_declared_schema_and_needs_no_shuffle(spark):
    raw_df = reviews(spark, {"text": "I love it", "rating": 5.0})
    silver_df = materialize(bronze_to_silver(raw_df, products(spark)), "silver")
    local_time = datetime(2024, 5, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    gold_df = silver_to_gold(
        silver_df, starter_lexicon(spark), Lineage("b7", local_time)
    )

    assert gold_df.dtypes == list(schemas.GOLD.items())
    assert "Exchange" not in get_physical_plan(gold_df)
    columns = (
        "rating_sentiment_alignment",
        "processing_batch_id",
        "processed_timestamp",
    )
    assert collect_sorted_tuples(gold_df, *columns) == [
        ("aligned", "b7", datetime(2024, 4, 30, 23))
    ]


def test_gold_validation_accepts_other_types_only_if_all_values_are_castable(spark):
    gold_df = make_df(
        spark, schemas.GOLD, [{"review_year": 2020, "brand": "x", "unix_ts": 2**40}]
    )

    widened_df = gold_df.withColumn("review_year", gold_df.review_year.cast("string"))
    assert collect_column(count_gold_violations(widened_df), "no_year") == [0]
    for incompatible_column in (gold_df.brand, gold_df.unix_ts, tokens("brand")):
        with pytest.raises(schemas.SchemaMismatchError, match="type"):
            count_gold_violations(
                gold_df.withColumn("review_year", incompatible_column)
            )
    with pytest.raises(schemas.SchemaMismatchError, match="season"):
        count_gold_violations(gold_df.drop("season"))
