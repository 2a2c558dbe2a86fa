"""Shared definitions of the business measures over Gold reviews.

They are SQL expressions so that one definition serves both DataFrame jobs and catalog views.
Averages ignore nulls; percentages include unrated and unscored reviews in their denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: str, denominator: str = "count(*)") -> str:
    """Build SQL for one count as a percentage of another, rounded to two decimal places.

    Ties round away from zero, and integer arithmetic keeps them exact: 201 of 20,000 is 1.01, where
    doubles would give 1.0. The numerator may be negative. A zero denominator returns null.
    """
    rounding_offset = f"if(({numerator}) < 0, -({denominator}), {denominator})"
    return f"((({numerator}) * 20000 + {rounding_offset}) div nullif(2 * ({denominator}), 0)) / 100"


POSITIVE = "count_if(final_sentiment = 'positive')"
NEGATIVE = "count_if(final_sentiment = 'negative')"
NEUTRAL = "count_if(final_sentiment = 'neutral')"
VERIFIED = "count_if(is_verified)"
ALIGNED = "count_if(rating_sentiment_alignment = 'aligned')"
LOW_CONFIDENCE = "count_if(sentiment_confidence < 0.5)"
PROMOTERS = "count_if(rating >= 4)"
NET_PROMOTERS = f"{PROMOTERS} - count_if(rating <= 2)"

MEASURES = {
    # Volume
    "total_reviews": "count(*)",
    "unique_products": "count(DISTINCT asin_unified)",
    "unique_reviewers": "count(DISTINCT reviewer_id)",
    "verified_reviews": VERIFIED,
    "verified_purchase_rate": percentage(VERIFIED),
    "avg_product_price": "avg(product_price)",
    # Ratings
    "avg_rating": "avg(rating)",
    "high_rated_reviews": PROMOTERS,
    "high_rating_percentage": percentage(PROMOTERS),
    "net_promoters": NET_PROMOTERS,
    "nps_score": percentage(NET_PROMOTERS),
    # Sentiment labels
    "positive_reviews": POSITIVE,
    "negative_reviews": NEGATIVE,
    "neutral_reviews": NEUTRAL,
    "positive_percentage": percentage(POSITIVE),
    "negative_percentage": percentage(NEGATIVE),
    "neutral_percentage": percentage(NEUTRAL),
    "aligned_reviews": ALIGNED,
    "misaligned_reviews": "count_if(rating_sentiment_alignment = 'misaligned')",
    "alignment_percentage": percentage(ALIGNED),
    # Sentiment scores
    "avg_sentiment": "avg(ensemble_score)",
    "sentiment_std_dev": "stddev_samp(ensemble_score)",
    "avg_vader_score": "avg(vader_compound)",
    "avg_textblob_score": "avg(textblob_polarity)",
    "avg_rule_based_score": "avg(rule_based_score)",
    "avg_volatility": "avg(sentiment_volatility)",
    "avg_emotionality": "avg(text_emotionality)",
    "avg_confidence": "avg(sentiment_confidence)",
    "low_confidence_predictions": LOW_CONFIDENCE,
    "low_confidence_rate": percentage(LOW_CONFIDENCE),
    # Text quality
    "avg_quality": "avg(review_quality_score)",
    "avg_helpfulness": "avg(helpfulness_ratio)",
    "avg_word_count": "int(sum(word_count) div nullif(count(word_count), 0))",
    "avg_word_length": "avg(avg_word_length)",
    "avg_readability": "avg(reading_ease)",
    "avg_complexity": "avg(complexity_score)",
}


def get_measure_sql(*names: str, **aliases: str) -> dict[str, str]:
    """Map output names to SQL for the given measures. Pass ``alias="measure"`` to rename one."""
    selected = {name: name for name in names} | aliases
    return {alias: MEASURES[name] for alias, name in selected.items()}


def get_measure_columns(*names: str, **aliases: str) -> list[Column]:
    """Return the measures from ``get_measure_sql`` as aliased columns for ``agg``."""
    return [
        F.expr(sql).alias(name)
        for name, sql in get_measure_sql(*names, **aliases).items()
    ]


def share(condition: Column) -> Column:
    """Return the fraction (0 to 1) of all rows in a group that satisfy the condition."""
    return F.count_if(condition) / F.count("*")
