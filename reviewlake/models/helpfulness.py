"""Predict the probability that a review gets a helpful vote from its content and style."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import is_not_blank, is_verified
from reviewlake.functions.literals import create_literal_df
from reviewlake.sources.parquet import write_table
from reviewlake.sources.scratch import materialize

INTERCEPT = "intercept"
PENALTY = 1e-3


def was_helpful() -> Column:
    """Return whether a review has a helpful vote, or null if the count is missing or negative."""
    return F.when(F.col("helpful_vote") >= 0, F.col("helpful_vote") > 0)


def helpfulness_features() -> dict[str, Column]:
    """Return the feature expressions by name. All are low-cardinality and non-null."""
    body, rating = F.col("text"), F.col("rating")
    features = {
        # Round log2(length) to the nearest 0.25. Lengths below 32 characters carry no signal.
        "log_length": F.rint(4 * F.log2(F.greatest(F.length(body), F.lit(32)))) / 4,
        "has_title": is_not_blank("title"),
        "has_images": F.array_size("images") > 0,
        "is_verified": is_verified(),
        "is_critical": rating.between(1, 2),
        "is_mixed": (rating > 2) & (rating < 5),
        "asks_question": body.contains("?"),
        "gives_numbers": body.rlike("[0-9]"),
    }
    return {
        name: F.zeroifnull(feature.cast("double")) for name, feature in features.items()
    }


def train_helpfulness(reviews: DataFrame, model_path: str) -> DataFrame:
    """Fit a logistic regression, save its weights to a new directory and return them as one row.

    Reviews with identical features and label are aggregated into one weighted example. This gives
    the same fit while scanning the reviews once and limiting the optimiser to roughly 10,000 rows.
    """
    spark = reviews.sparkSession
    features = helpfulness_features()
    examples = (
        reviews.withColumns({**features, "label": was_helpful().cast("double")})
        .where(F.col("label").isNotNull())
        .groupBy(*features, "label")
        .count()
    )
    examples = materialize(examples, "helpfulness-examples")
    schema = dict.fromkeys([INTERCEPT, *features], "double")
    weights = [0.0] * len(schema)
    if not examples.isEmpty():
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        model = LogisticRegression(weightCol="count", regParam=PENALTY).fit(vectors)
        weights = [model.intercept, *model.coefficients.toArray()]
    return write_table(create_literal_df(spark, schema, [weights]), model_path)


def with_helpful_probability(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Add a non-null ``helpful_probability`` column with values from 0 to 1."""
    weights = model.first()
    log_odds = weights[INTERCEPT] + sum(
        weights[name] * x for name, x in helpfulness_features().items()
    )
    return reviews.withColumn("helpful_probability", 1 / (1 + F.exp(-log_odds)))
