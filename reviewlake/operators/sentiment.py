"""Three lexicon-based sentiment scorers and their ensemble.

The ``vader_`` and ``textblob_`` column names are required by the Gold schema. The scores are
modelled on those methods (Hutto and Gilbert 2014; De Smedt and Daelemans 2012) but are not
produced by the libraries themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import labels
from reviewlake.functions.text import count_where, array_sum, tokens
from reviewlake.operators.lexicon import with_lexicon_hits

SCORERS = ("vader_compound", "textblob_polarity", "rule_based_score")
EQUAL_WEIGHTS = (1.0, 1.0, 1.0)

# Normalization constant: higher values make the compound score approach 1 or -1 more slowly.
COMPOUND_DAMPING = 15


def signed_valences(hits: Column | str = "hits") -> Column:
    """Return the valence of each lexicon hit, flipping the sign of negated hits."""
    return F.transform(
        hits,
        lambda hit: F.when(hit["negated"], -hit["valence"]).otherwise(hit["valence"]),
    )


def with_scores(reviews: DataFrame, lexicon: DataFrame, *key: str) -> DataFrame:
    """Add the columns of all three scorers using one lexicon lookup. Null text yields nulls.

    * Valence: the sum of word valences after negation, normalized to [-1, 1], and the
      proportions of positive, neutral and negative tokens.
    * Polarity: the mean polarity and subjectivity of the words found in the lexicon.
    * Rule-based: the positive minus the negative word count, divided by their sum.

    The ``key`` columns must uniquely identify a review.
    """
    hits_df = with_lexicon_hits(reviews, tokens("text"), lexicon, key)
    temp_cols = {
        "_sum": array_sum("_signed"),
        "_above": count_where("_signed", lambda valence: valence > 0),
        "_below": count_where("_signed", lambda valence: valence < 0),
    }
    counts_df = hits_df.withColumn("_signed", signed_valences()).withColumns(
        {
            **temp_cols,
            "positive_hits": count_where("hits.valence", lambda valence: valence > 0),
            "negative_hits": count_where("hits.valence", lambda valence: valence < 0),
        }
    )
    valence_sum, positive_tokens, negative_tokens = map(F.col, temp_cols)
    positive_hits = F.col("positive_hits")
    negative_hits = F.col("negative_hits")
    token_count = _at_least_one(F.col("token_count"))
    return counts_df.withColumns(
        {
            "vader_compound": valence_sum
            / F.sqrt(valence_sum * valence_sum + COMPOUND_DAMPING),
            "vader_positive": positive_tokens / token_count,
            "vader_neutral": (token_count - positive_tokens - negative_tokens)
            / token_count,
            "vader_negative": negative_tokens / token_count,
            "textblob_polarity": _mean_or_zero("hits.polarity"),
            "textblob_subjectivity": _mean_or_zero("hits.subjectivity"),
            "rule_based_score": (positive_hits - negative_hits)
            / _at_least_one(positive_hits + negative_hits),
        }
    ).drop("token_count", "hits", "_signed", *temp_cols)


def with_ensemble(
    scored: DataFrame, weights: Sequence[float] = EQUAL_WEIGHTS
) -> DataFrame:
    """Combine the ``SCORERS`` into a weighted score and label, and compare the label to the rating.

    Volatility is the standard deviation of the scores; confidence is 1 - volatility, floored at 0.
    """
    if len(weights) != len(SCORERS) or min(weights) < 0 or not sum(weights):
        raise ValueError(
            f"Need a non-negative weight for each of {SCORERS}, not all of them 0"
        )
    scores = [F.col(name) for name in SCORERS]
    unweighted_mean = sum(scores) / len(scores)
    variance = sum(
        (score - unweighted_mean) * (score - unweighted_mean) for score in scores
    ) / len(scores)
    ensemble_df = scored.withColumns(
        {
            "ensemble_score": sum(w * score for w, score in zip(weights, scores))
            / sum(weights),
            "sentiment_volatility": F.sqrt(variance),
            "text_emotionality": F.col("vader_positive") + F.col("vader_negative"),
            "rating_category": labels.star_class("rating"),
        }
    )
    # Round to nine decimals so floating-point error cannot flip the label at a threshold.
    labelled_df = ensemble_df.withColumn(
        "_score", F.round("ensemble_score", 9)
    ).withColumns(
        {
            "final_sentiment": labels.sentiment_label("_score"),
            "sentiment_intensity": F.when(
                F.col("_score").isNotNull(), labels.intensity_category("abs(_score)")
            ),
            "sentiment_confidence": F.when(
                F.col("sentiment_volatility") > 1, 0.0
            ).otherwise(1 - F.col("sentiment_volatility")),
        }
    )
    is_aligned = F.col("rating_category") == F.col("final_sentiment")
    alignment = F.when(is_aligned, "aligned").when(~is_aligned, "misaligned")
    return labelled_df.withColumn("rating_sentiment_alignment", alignment).drop(
        "_score"
    )


def _at_least_one(count: Column) -> Column:
    return F.greatest(count, F.lit(1))


def _mean_or_zero(array_col: str) -> Column:
    return array_sum(array_col) / _at_least_one(
        count_where(array_col, lambda x: x.isNotNull())
    )
