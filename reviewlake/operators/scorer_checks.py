"""Evaluation of the Gold sentiment scorers against star ratings and against each other."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.labels import SENTIMENTS, star_class
from reviewlake.functions.measures import get_measure_columns

CORRELATED_MEASURES = (
    "ensemble_score",
    "product_price",
    "rating",
    "rule_based_score",
    "textblob_polarity",
    "vader_compound",
    "word_count",
)


def build_confusion_matrix(gold_df: DataFrame) -> DataFrame:
    """Build a confusion matrix of star class against predicted label for each model version.

    All nine cells are returned, including empty ones. On the diagonal, ``share_of_star_class`` is
    recall and ``share_of_sentiment`` is precision.
    """
    observed_df = (
        gold_df.withColumns(
            {"stars": star_class("rating"), "label": F.col("final_sentiment")}
        )
        .where(F.col("stars").isNotNull() & F.col("label").isin(*SENTIMENTS))
        .groupBy("sentiment_model_version", "stars", "label")
        .agg(
            *get_measure_columns(
                "avg_confidence", n="total_reviews", low="low_confidence_predictions"
            )
        )
    )
    cells = F.array(
        *(
            F.struct(
                F.lit(actual).alias("star_class"),
                F.lit(predicted).alias("final_sentiment"),
            )
            for actual, predicted in product(SENTIMENTS, repeat=2)
        )
    )
    matches_actual = F.col("stars") == F.col("star_class")
    matches_predicted = F.col("label") == F.col("final_sentiment")

    def sum_if(col_name, condition):
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    cell_count = sum_if("n", matches_actual & matches_predicted)
    return (
        observed_df.select("*", F.inline(cells))
        .groupBy("sentiment_model_version", "star_class", "final_sentiment")
        .agg(
            cell_count.alias("reviews"),
            F.try_divide(cell_count, sum_if("n", matches_actual)).alias(
                "share_of_star_class"
            ),
            F.try_divide(cell_count, sum_if("n", matches_predicted)).alias(
                "share_of_sentiment"
            ),
            F.max(
                F.when(matches_actual & matches_predicted, F.col("avg_confidence"))
            ).alias("avg_confidence"),
            sum_if("low", matches_actual & matches_predicted).alias("low_confidence"),
        )
    )


def compute_correlations(
    gold_df: DataFrame, columns: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute pairwise Pearson correlations per category, using rows where both are non-null.

    The correlation is null if either column is constant, where ``corr`` would raise an error.
    """
    pairs = list(combinations(columns, 2))
    stack_args = ", ".join(
        f"{i}, double(`{a}`), double(`{b}`)" for i, (a, b) in enumerate(pairs)
    )
    stacked_df = gold_df.selectExpr(
        "main_category", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )
    a = F.when(F.col("b").isNotNull(), F.col("a"))
    b = F.when(F.col("a").isNotNull(), F.col("b"))
    both_have_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        stacked_df.groupBy("main_category", "pair")
        .agg(
            F.count(a).alias("pair_count"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
        .select(
            "main_category",
            F.get(F.lit([first for first, _ in pairs]), "pair").alias("measure_a"),
            F.get(F.lit([second for _, second in pairs]), "pair").alias("measure_b"),
            "pair_count",
            "correlation",
        )
    )
