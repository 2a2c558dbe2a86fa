"""Cluster products by review volume, rating, sentiment and verified share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.measures import get_measure_columns, share
from reviewlake.operators.dashboards import HAS_PRODUCT
from reviewlake.sources.scratch import materialize

# A standard deviation this small is floating-point error in a constant feature.
_ZERO_SPREAD_TOLERANCE = 1e-12


def product_segments(
    gold: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each product's measures and k-means ``segment``, numbered from 1 by descending rating.

    Review volume is log-transformed, and all features are standardised so that none dominates.
    """
    products = (
        gold.where(HAS_PRODUCT)
        .dropna(subset=["rating", "ensemble_score"])
        .groupBy("asin_unified")
        .agg(
            *get_measure_columns("total_reviews", "avg_rating", "avg_sentiment"),
            share(F.col("is_verified")).alias("verified_share"),
        )
    )
    products = materialize(products, "product-measures")

    features = [
        *map(F.col, ["avg_rating", "avg_sentiment", "verified_share"]),
        F.log("total_reviews"),
    ]
    stats = products.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev is not None and stddev > _ZERO_SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return products.withColumn("segment", F.lit(1))

    vectors = products.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        1 + sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    segment = F.get(F.lit(segment_ids), "prediction").alias("segment")
    return model.transform(vectors).select(*products.columns, segment)
