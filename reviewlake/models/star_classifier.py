"""A text-only sentiment classifier trained on labels derived from star ratings.

Uses naive Bayes over term counts, treating negated words as separate terms. Training takes one pass
over the text. The model is a table with one row per term, so the vocabulary size is not limited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import text
from reviewlake.functions.labels import SENTIMENTS, star_class
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.lexicon import explode_tokens
from reviewlake.sources.parquet import write_table
from reviewlake.sources.scratch import materialize

# Quantise weights to this step so that sums are exact and identical texts get identical scores.
_WEIGHT_STEP = 2.0**-20


def train_classifier(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train on reviews with a valid rating, save the model to a new directory and return it.

    The model stores the log-likelihood of each ``term`` per class. Classes are weighted equally
    to keep the five-star majority from dominating.
    """
    labelled = reviews.withColumn("label", star_class("rating")).where(
        F.col("label").isNotNull()
    )
    term_counts = (
        _explode_terms(labelled, "label")
        .dropna()
        .groupBy("term")
        .agg(
            *(F.count_if(F.col("label") == label).alias(label) for label in SENTIMENTS)
        )
    )
    term_counts = materialize(term_counts, "term-counts")
    class_totals = [
        total or 1 for total in term_counts.agg(*map(F.sum, SENTIMENTS)).first()
    ]
    mean_total = sum(class_totals) / len(class_totals)

    def compute_weight(label: str, class_total: int) -> Column:
        smoothed = F.log1p(F.col(label) * (mean_total / class_total))
        return (F.rint(smoothed / _WEIGHT_STEP) * _WEIGHT_STEP).alias(label)

    return write_table(
        term_counts.select("term", *map(compute_weight, SENTIMENTS, class_totals)),
        model_path,
    )


def classify(reviews: DataFrame, model: DataFrame, *key_cols: str) -> DataFrame:
    """Return each review's ``predicted`` class and its probability as ``confidence``.

    ``key_cols`` must uniquely identify a review and are included in the result. A review with no
    in-vocabulary terms defaults to the majority class, positive, with a confidence of 1/3.
    """
    class_scores = (
        lookup_join(_explode_terms(reviews, *key_cols), model, "term")
        .groupBy(*key_cols)
        .agg(*(F.zeroifnull(F.sum(label)).alias(label) for label in SENTIMENTS))
        .withColumn("best", F.greatest(*SENTIMENTS))
    )
    max_score = F.col("best")
    predicted = F.coalesce(
        *(F.when(F.col(label) == max_score, label) for label in SENTIMENTS)
    )
    confidence = 1 / sum(F.exp(F.col(label) - max_score) for label in SENTIMENTS)
    return class_scores.select(
        *key_cols, predicted.alias("predicted"), confidence.alias("confidence")
    )


def _explode_terms(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the title and text into one ``term`` per row, prefixing negated words with "not"."""
    tokens = text.tokens(text.normalize_apostrophes(F.concat_ws(" ", "title", "text")))
    term = F.when(F.col("negated"), F.concat(F.lit("not "), "token")).otherwise(
        F.col("token")
    )
    return explode_tokens(reviews, tokens, *passthrough_cols).select(
        *passthrough_cols, term.alias("term")
    )
