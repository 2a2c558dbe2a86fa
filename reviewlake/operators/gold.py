"""Enrich Silver reviews to build the Gold review table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import features, sentiment

SCORING_METHOD = "lexicon ensemble of valence, polarity and word balance"
MODEL_VERSION = "lexicon-1"

# Mapping from Silver column names to Gold column names.
GOLD_COLUMN_RENAMES = {
    "user_id": "reviewer_id",
    "text": "review_text",
    "title": "summary",
    "helpful_vote": "helpful_votes",
}


@dataclass(frozen=True)
class Lineage:
    """Run metadata recorded on Gold rows. Passing the same values reproduces a run exactly."""

    batch_id: str
    processed_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    model_version: str = MODEL_VERSION
    data_source: str | None = None
    environment: str | None = None
    cluster: str | None = None


def silver_to_gold(
    silver: DataFrame,
    lexicon: DataFrame,
    lineage: Lineage,
    weights: Sequence[float] = sentiment.EQUAL_WEIGHTS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the 72 Gold columns in one pass over the text, passing through ``carried`` columns."""
    return (
        silver.transform(features.with_calendar)
        .transform(features.with_text_features)
        .transform(features.with_readability)
        .transform(features.with_quality)
        .transform(sentiment.with_scores, lexicon, "review_id")
        .transform(sentiment.with_ensemble, weights)
        .transform(with_lineage, lineage)
        .withColumn("is_verified", F.col("verified_flag") == 1)
        .withColumnsRenamed(GOLD_COLUMN_RENAMES)
        .select(*schemas.GOLD, *carried)
    )


def with_lineage(rows: DataFrame, lineage: Lineage) -> DataFrame:
    """Add the run's lineage columns to every row. A naive ``processed_at`` is treated as UTC."""
    processed_at = lineage.processed_at
    if processed_at.tzinfo:
        processed_at = processed_at.astimezone(UTC).replace(tzinfo=None)
    lineage_values = {
        "processed_timestamp": processed_at.isoformat(),
        "analysis_date": processed_at.date().isoformat(),
        "processing_batch_id": lineage.batch_id,
        "sentiment_model_version": lineage.model_version,
        "sentiment_analysis_method": SCORING_METHOD,
        "data_source": lineage.data_source,
        "processing_environment": lineage.environment,
        "processing_cluster": lineage.cluster,
    }
    return rows.withColumns(
        {
            name: F.lit(value).cast(schemas.GOLD[name])
            for name, value in lineage_values.items()
        }
    )
