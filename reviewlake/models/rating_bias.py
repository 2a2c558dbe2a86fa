"""Product ratings adjusted for reviewer bias.

A rating is modelled as the global mean plus a reviewer offset plus a product offset, with a
ridge penalty on all offsets (Koren 2008). Eliminating the reviewer offsets leaves one linear
equation per product. The system is solved by conjugate gradients, with vectors stored as DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import is_not_blank
from reviewlake.operators.joins import (
    SALT_BUCKET,
    replicate_to_salt_buckets,
    assign_salt_buckets,
    find_hot_keys,
    lookup_join,
    union_all,
)
from reviewlake.operators.ranking import get_arrival_columns, deduplicate_by_key
from reviewlake.operators.sizing import fits_broadcast
from reviewlake.sources.scratch import Materializer, cached, materialize, workspace

USER, PRODUCT = "user_id", "parent_asin"

Step = Callable[[DataFrame], DataFrame]


def bias_adjusted_ratings(
    reviews: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-8,
    max_steps: int = 200,
) -> DataFrame:
    """Return the ``reviewers`` count, ``avg_rating`` and ``adjusted_rating`` for each product.

    Only a reviewer's latest valid rating of a product is used. Adjusted ratings are guaranteed to be
    within ``tolerance`` of the exact solution. Raises ``RuntimeError`` if the solver does not
    converge within ``max_steps`` iterations.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive for the offsets to be unique")
    order_cols = get_arrival_columns(reviews)
    valid_reviews = reviews.where(
        F.col("rating").between(1, 5) & is_not_blank(USER) & is_not_blank(PRODUCT)
    )
    ratings = deduplicate_by_key(
        valid_reviews.select(USER, PRODUCT, "rating", *order_cols),
        [USER, PRODUCT],
        order_cols,
    )
    with workspace(reviews.sparkSession, "offsets") as store, ExitStack() as caches:
        ratings = store(ratings.drop(*order_cols))
        global_mean = ratings.agg(F.zeroifnull(F.avg("rating"))).first()[0]
        equations, links = _build_equations(ratings, global_mean, penalty, store)
        joins = {
            key: caches.enter_context(_prepartitioned_join(links, key, store))
            for key in (USER, PRODUCT)
        }
        matvec = partial(_matrix_vector_product, joins)
        solution = _conjugate_gradients(equations, matvec, tolerance, max_steps, store)
        adjusted_rating = (F.col("offset") + global_mean).alias("adjusted_rating")
        return materialize(
            solution.select(PRODUCT, "reviewers", "avg_rating", adjusted_rating),
            "ratings",
        )


def _build_equations(
    ratings: DataFrame, global_mean: float, penalty: float, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Build one equation per product and the reviewer-product links that couple the equations."""
    # A reviewer's offset is the shrinkage factor `pull` times the sum of their rating residuals
    # after subtracting the global mean and product offsets.
    user_stats = ratings.groupBy(USER).agg(
        (F.count("*") > 1).alias("is_shared"),
        (1 / (F.count("*") + penalty)).alias("pull"),
        F.sum(F.col("rating") - global_mean).alias("surplus"),
    )
    links = store(lookup_join(ratings, user_stats, USER))
    shrinkage = F.col("pull")
    equations = links.groupBy(PRODUCT).agg(
        F.count("*").alias("reviewers"),
        F.avg("rating").alias("avg_rating"),
        (F.count("*") + penalty - F.sum(shrinkage)).alias("diagonal"),
        (penalty * (1 + F.sum(shrinkage))).alias("row_sum"),
        F.sum(F.when(F.col("is_shared"), shrinkage).otherwise(0)).alias("shared_pull"),
        F.sum(F.col("rating") - global_mean - shrinkage * F.col("surplus")).alias(
            "residual"
        ),
    )
    # Only reviewers of multiple products contribute off-diagonal terms.
    return equations, links.where("is_shared").select(USER, PRODUCT, "pull")


@contextmanager
def _prepartitioned_join(
    links: DataFrame, key: str, store: Materializer
) -> Iterator[Step]:
    """Yield a reusable function that joins to ``links``, shuffling ``links`` at most once."""
    if fits_broadcast(links):
        yield lambda df: lookup_join(links, df, key, "inner")
        return
    hot_keys = store(find_hot_keys(links, key))
    join_keys = [key, SALT_BUCKET]
    salted_links = assign_salt_buckets(links, key, hot_keys, F.xxhash64(USER, PRODUCT))
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(
        salted_links.repartition(num_partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )
    ) as partitioned:
        yield lambda df: partitioned.join(
            replicate_to_salt_buckets(df, key, hot_keys), join_keys
        )


def _matrix_vector_product(joins: Mapping[str, Step], state: DataFrame) -> DataFrame:
    """Add ``response``, the system matrix multiplied by the ``probe`` vector.

    Aggregating by reviewer and then by product avoids generating product pairs.
    """
    probes = joins[PRODUCT](state.select(PRODUCT, "probe"))
    user_sums = probes.groupBy(USER).agg(F.sum("probe").alias("probes"))
    coupling_terms = joins[USER](user_sums).selectExpr(
        PRODUCT, "-pull * probes AS response"
    )
    diagonal_terms = state.withColumn(
        "response", F.expr("(diagonal + shared_pull) * probe")
    )
    # Aggregating the union sums the responses and preserves the other state columns.
    agg_exprs = [
        F.sum(name).alias(name) for name in diagonal_terms.columns if name != PRODUCT
    ]
    return union_all([diagonal_terms, coupling_terms]).groupBy(PRODUCT).agg(*agg_exprs)


def _conjugate_gradients(
    equations: DataFrame,
    matvec: Step,
    tolerance: float,
    max_steps: int,
    store: Materializer,
) -> DataFrame:
    """Solve the equations by conjugate gradients and add the solution as ``offset``.

    This variant (Chronopoulos and Gear 1989) computes all inner products during a single write per
    iteration. The matrix is diagonally dominant with non-positive off-diagonal entries, so the
    error in each offset is bounded by ``max(abs(residual) / row_sum)``.
    """
    residual = F.col("residual")
    probe = F.col("probe")
    response = F.col("response")
    metrics = {
        "energy": F.sum(residual * probe),
        "curvature": F.sum(response * probe),
        "error_bound": F.zeroifnull(F.max(F.abs(residual) / F.col("row_sum"))),
    }
    state = equations.withColumns(
        dict.fromkeys(["offset", "direction", "effect"], F.lit(0.0))
    )
    previous_energy, step_size = math.inf, 1.0
    for _ in range(max_steps):
        observation = Observation()
        state = matvec(state.withColumn("probe", residual / F.col("diagonal")))
        state = state.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        state = store(state)
        metric_values = observation.get
        energy, curvature, error_bound = (metric_values[name] for name in metrics)
        if error_bound <= tolerance:
            return state

        beta = energy / previous_energy
        previous_energy = energy
        step_size = energy / (curvature - beta * energy / step_size)
        direction = probe + beta * F.col("direction")
        matvec_direction = response + beta * F.col("effect")
        state = state.withColumns(
            {
                "direction": direction,
                "effect": matvec_direction,
                "offset": F.col("offset") + step_size * direction,
                "residual": residual - step_size * matvec_direction,
            }
        )
    raise RuntimeError(
        f"The offsets did not come within {tolerance} in {max_steps} steps"
    )
