"""Per-review calendar, text, readability and quality features. None requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import cleaning, labels, text

HOLIDAY_MONTHS = (11, 12)
VOWELS = "aeiouyAEIOUY"
LONG_WORD_LENGTH = 7

# Flesch reading ease (1948): a base score minus penalties for long sentences and long words.
FLESCH_BASE = 206.835
FLESCH_PER_WORD_IN_SENTENCE = 1.015
FLESCH_PER_SYLLABLE_IN_WORD = 84.6

# Word count at which the length component of the quality score reaches its maximum.
THOROUGH_REVIEW_WORDS = 100

# Columns added by each transform.
CALENDAR_COLUMNS = (
    "unix_ts",
    "review_time",
    "review_date",
    "review_year",
    "review_month",
    "review_quarter",
    "day_of_month",
    "day_of_week",
    "week_of_year",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "season",
    "is_holiday_season",
    "period",
)
TEXT_COLUMNS = (
    "review_length",
    "summary_length",
    "word_count",
    "avg_word_length",
    "question_count",
    "exclamation_count",
    "has_exclamation",
    "has_caps",
)
READABILITY_COLUMNS = (
    "word_count",
    "sentence_count",
    "syllable_count",
    "reading_ease",
    "complexity_score",
)
QUALITY_COLUMNS = (
    "helpfulness_ratio",
    "has_text",
    "has_review_text",
    "has_rating",
    "is_complete",
    "has_sentiment",
    "is_complete_record",
    "review_completeness",
    "review_quality_score",
)


def with_calendar(reviews: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``event_ts``, a naive UTC timestamp. Nulls propagate."""
    event_ts = F.col("event_ts")
    date = F.col("review_date")
    month = F.col("review_month")
    return (
        reviews.withColumn("review_date", event_ts.cast("date"))
        .withColumns({"review_year": F.year(date), "review_month": F.month(date)})
        .withColumns(
            {
                # Avoid timestamp_diff and date_format: they shift timestamps that fall in a
                # daylight saving gap of the session time zone.
                "unix_ts": (event_ts - F.expr(cleaning.EPOCH_SQL)).cast("bigint"),
                "review_time": F.replace(
                    event_ts.cast("string"), F.lit(" "), F.lit("T")
                ),
                "review_quarter": F.quarter(date),
                "day_of_month": F.dayofmonth(date),
                "day_of_week": F.dayofweek(date),
                "week_of_year": F.weekofyear(date),
                "is_weekend": F.weekday(date) >= 5,
                "is_month_start": F.dayofmonth(date) == 1,
                "is_month_end": date == F.last_day(date),
                "season": labels.season("review_month"),
                "is_holiday_season": month.isin(*HOLIDAY_MONTHS),
                "period": labels.time_period("review_year"),
            }
        )
    )


def with_words(reviews: DataFrame) -> DataFrame:
    """Add ``words`` (the text's words, each surrounded by spaces) and ``word_count``.

    This is a no-op if both columns exist, so chaining the transforms below computes them only once.
    """
    if {"words", "word_count"} <= set(reviews.columns):
        return reviews
    padded_words = F.concat(F.lit(" "), text.replace_non_word_chars("text"), F.lit(" "))
    word_count = F.array_size(text.split_on_spaces("words"))
    return reviews.withColumn("words", padded_words).withColumn(
        "word_count", word_count
    )


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add length, word, punctuation and all-caps features from ``text`` and ``title``."""
    word_char_count = F.length(F.replace("words", F.lit(" "), F.lit("")))
    return with_words(reviews).withColumns(
        {
            "review_length": F.length("text"),
            "summary_length": F.length("title"),
            "avg_word_length": F.try_divide(word_char_count, "word_count"),
            "question_count": text.count_occurrences("text", "?"),
            "exclamation_count": text.count_occurrences("text", "!"),
            "has_exclamation": F.col("text").contains("!"),
            "has_caps": F.col("words").rlike(" [A-Z]{3,}+ "),
        }
    )


def with_readability(reviews: DataFrame) -> DataFrame:
    """Add the Flesch reading ease score and ``complexity_score``, the fraction of long words."""
    # Match a sentence from its first word up to its terminating punctuation.
    sentence_pattern = f"[{text.WORD_CHARACTERS}][^{text.SENTENCE_ENDS}]*"
    # Approximate a syllable as a run of vowels, or a whole word with no vowels.
    syllable_pattern = f"[{VOWELS}]+| [^ {VOWELS}]++(?= )"
    reviews_with_counts = with_words(reviews).withColumns(
        {
            "sentence_count": F.regexp_count("text", F.lit(sentence_pattern)),
            "syllable_count": F.regexp_count("words", F.lit(syllable_pattern)),
        }
    )
    long_word_count = text.count_where(
        F.split("words", " "), lambda word: F.length(word) >= LONG_WORD_LENGTH
    )
    return reviews_with_counts.withColumns(
        {
            "reading_ease": FLESCH_BASE
            - FLESCH_PER_WORD_IN_SENTENCE * F.try_divide("word_count", "sentence_count")
            - FLESCH_PER_SYLLABLE_IN_WORD
            * F.try_divide("syllable_count", "word_count"),
            "complexity_score": F.try_divide(long_word_count, "word_count"),
        }
    )


def with_quality(reviews: DataFrame) -> DataFrame:
    """Add field presence flags, helpfulness and completeness ratios, and a quality score.

    The score ranges from 0 to 1 and weights length, helpfulness, verified purchase and
    completeness equally.
    """
    helpful_votes = F.col("helpful_vote")
    total_votes = F.col("total_votes")
    has_text = cleaning.is_not_blank("text")
    has_rating = cleaning.valid_rating().isNotNull()
    has_product = cleaning.product_key().isNotNull()
    presence_flags = [has_text, has_rating, cleaning.is_not_blank("title"), has_product]
    flagged = with_words(reviews).withColumns(
        {
            "helpfulness_ratio": F.when(
                helpful_votes.between(0, total_votes),
                F.try_divide(helpful_votes, total_votes),
            ),
            "has_text": has_text,
            "has_review_text": has_text,
            "has_rating": has_rating,
            "is_complete": has_text & has_rating,
            "has_sentiment": F.col("text").isNotNull(),
            "is_complete_record": has_text & has_rating & has_product,
            "review_completeness": sum(flag.cast("int") for flag in presence_flags)
            / len(presence_flags),
        }
    )
    score_components = [
        F.least(F.zeroifnull("word_count") / THOROUGH_REVIEW_WORDS, F.lit(1.0)),
        F.coalesce("helpfulness_ratio", F.lit(0.0)),
        cleaning.verified_flag(),
        F.col("review_completeness"),
    ]
    return flagged.withColumn(
        "review_quality_score", sum(score_components) / len(score_components)
    )
