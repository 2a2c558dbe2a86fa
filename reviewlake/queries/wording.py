"""Text analytics queries over reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.models import topics
from reviewlake.operators import wording
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.tables import read_for_parsing, read_table

_COUNTS_BY_POLARITY = f"""positive_reviews: count(DISTINCT row_id) FILTER ({sql.STAR_CLASS} = 'positive'),
    negative_reviews: count(DISTINCT row_id) FILTER ({sql.STAR_CLASS} = 'negative')"""


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentence-level sentiment by category and aspect (battery, price, scent, etc.)."""
    return wording.aspect_sentiment(
        read_for_parsing(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "lexicon"),
    )


ASPECT_SENTIMENT_SQL = f"""
WITH sentences AS (
        SELECT row_id, main_category, sentence: unnest(pieces), nth: generate_subscripts(pieces, 1)
        FROM (SELECT *, pieces: regexp_split_to_array(text, '[.!?]')
              FROM {sql.REVIEWS_WITH_CATEGORY})),
    scored AS (
        SELECT main_category, score: sum(signed),
            aspect: unnest(list(DISTINCT token) FILTER (token IN {wording.ASPECTS}))
        FROM ({sql.scored_tokens("sentences", "row_id, nth, main_category", "sentence")})
        GROUP BY row_id, nth, main_category)
SELECT main_category, aspect, mentions: count(*), positive_mentions: count(*) FILTER (score > 0),
    negative_mentions: count(*) FILTER (score < 0), avg_score: avg(score)
FROM scored GROUP BY ALL"""


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 bigrams most associated with negative reviews in each category."""
    reviews = read_for_parsing(spark, data_dir, "raw_reviews")
    return wording.complaint_phrases(
        reviews, read_table(spark, data_dir, "raw_products")
    )


COMPLAINT_PHRASES_SQL = f"""
WITH found AS (
        SELECT row_id, rating, main_category,
            phrase: unnest(list_transform(tokens, lambda token, i: token || ' ' || tokens[i + 1]))
        FROM (SELECT *, tokens: {sql.tokens("text")} FROM {sql.REVIEWS_WITH_CATEGORY})),
    counts AS (
        SELECT main_category, phrase, {_COUNTS_BY_POLARITY},
            complaint_ratio: negative_reviews / (positive_reviews + 1)
        FROM found WHERE phrase IS NOT NULL GROUP BY main_category, phrase)
SELECT main_category, rk: row_number() OVER (PARTITION BY main_category
        ORDER BY complaint_ratio DESC, negative_reviews DESC, phrase)::INT,
    phrase, negative_reviews, positive_reviews, complaint_ratio
FROM counts WHERE negative_reviews >= 3 QUALIFY rk <= 20"""


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word sentiment from star ratings to find missing or incorrect lexicon entries."""
    return wording.learn_word_weights(
        read_for_parsing(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "lexicon"),
    )


LEARNED_LEXICON_SQL = f"""
WITH sides AS (SELECT {_COUNTS_BY_POLARITY} FROM raw_reviews WHERE text IS NOT NULL),
    counts AS (
        SELECT word, {_COUNTS_BY_POLARITY}
        FROM (SELECT row_id, rating, word: unnest({sql.tokens("text")}) FROM raw_reviews)
        GROUP BY word HAVING positive_reviews + negative_reviews >= 10)
SELECT counts.*,
    learned_weight: ln((counts.positive_reviews + 1) / (sides.positive_reviews + 2))
        - ln((counts.negative_reviews + 1) / (sides.negative_reviews + 2)),
    valence, in_lexicon: lexicon.word IS NOT NULL
FROM sides, counts LEFT JOIN lexicon USING (word)"""


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on review text and report topic volume and rating by category and year."""
    reviews = read_for_parsing(spark, data_dir, "raw_reviews")
    products = read_table(spark, data_dir, "raw_products")
    return topics.topic_trends(reviews, products, topics.learn_topics(reviews))
