"""Fit per-category ensemble weights that predict the star rating from the three scorers."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.sentiment import SCORERS

WEIGHTS = ("compound_weight", "polarity_weight", "rule_weight")


def learn_ensemble_weights(gold: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of the rating, scaled to [-1, 1], on the ``SCORERS``.

    A single aggregation computes each category's means and co-moments. The normal equations are
    then solved with column expressions for all categories at once. The intercept is not penalised.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive for the weights to be unique")
    variables = [*SCORERS, "target"]
    target_index = len(SCORERS)
    pairs = combinations_with_replacement(enumerate(variables), 2)
    equations = (
        gold.where(F.col("rating").between(1, 5))
        .dropna(subset=list(SCORERS))
        .withColumn("target", (F.col("rating") - 3) / 2)
        .groupBy("main_category")
        .agg(
            F.count("*").alias("training_rows"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                (F.covar_pop(a, b) * F.count("*")).alias(f"m{i}{j}")
                for (i, a), (j, b) in pairs
            ),
        )
        .withColumns(
            {f"m{i}{i}": _matrix_entry(i, i) + penalty for i in range(target_index)}
        )
    )

    # Gaussian elimination leaves the minimum penalised squared error in the last diagonal entry.
    for pivot in range(target_index):
        submatrix_indices = combinations_with_replacement(
            range(pivot + 1, target_index + 1), 2
        )
        equations = equations.withColumns(
            {
                f"m{i}{j}": _matrix_entry(i, j)
                - _matrix_entry(pivot, i)
                * _matrix_entry(pivot, j)
                / _matrix_entry(pivot, pivot)
                for i, j in submatrix_indices
            }
        )
    for i in reversed(range(target_index)):
        solved_terms = sum(
            _matrix_entry(i, j) * F.col(WEIGHTS[j]) for j in range(i + 1, target_index)
        )
        equations = equations.withColumn(
            WEIGHTS[i],
            (_matrix_entry(i, target_index) - solved_terms) / _matrix_entry(i, i),
        )

    weights = [F.col(name) for name in WEIGHTS]
    mean_prediction = sum(
        w * F.col(f"mean_{name}") for w, name in zip(weights, SCORERS)
    )
    squared_error = _matrix_entry(target_index, target_index) - penalty * sum(
        w * w for w in weights
    )
    return equations.select(
        "main_category",
        "training_rows",
        (F.col("mean_target") - mean_prediction).alias("intercept"),
        *WEIGHTS,
        F.sqrt(F.greatest(squared_error, F.lit(0.0)) / F.col("training_rows")).alias(
            "rmse"
        ),
    )


def _matrix_entry(row: int, column: int) -> Column:
    return F.col(f"m{row}{column}")
