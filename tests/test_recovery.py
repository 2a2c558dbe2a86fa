"""Test that task retries after shuffle output loss do not change results."""

from __future__ import annotations

import pytest

from reviewlake.queries import enrichment, maintenance, products
from tests.support import assert_matches_sql, losing_shuffle_output, without_broadcast


def test_simulated_shuffle_loss_reruns_half_of_the_tasks(spark):
    task_attempts = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(range(4), 4).map(
        lambda n: (n, task_attempts.add(1))
    )
    shuffled = rdd.partitionBy(2)
    with losing_shuffle_output(spark):
        assert [shuffled.count() for _ in range(5)] == [4] * 5

    assert task_attempts.value == 6


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            enrichment.bronze_to_silver, enrichment.BRONZE_TO_SILVER_SQL, id="silver"
        ),
        pytest.param(
            maintenance.review_upsert, maintenance.REVIEW_UPSERT_SQL, id="upsert"
        ),
        pytest.param(
            products.product_families, products.PRODUCT_FAMILIES_SQL, id="families"
        ),
    ],
)
def test_lost_shuffle_output_does_not_change_results(spark, data_dir, query, statement):
    with without_broadcast(spark), losing_shuffle_output(spark):
        assert_matches_sql(query(spark, data_dir), statement, data_dir)
