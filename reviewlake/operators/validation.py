"""Data quality rules for Bronze reviews and for Gold batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import cleaning
from reviewlake.functions.labels import SENTIMENTS
from reviewlake.operators.joins import lookup_join, union_all
from reviewlake.operators.ranking import get_arrival_columns
from reviewlake.sources.parquet import column_types, conform_to_schema

BRONZE_RULES = (
    "no_product_key",
    "unknown_product",
    "no_reviewer",
    "no_text",
    "bad_rating",
    "bad_time",
    "bad_votes",
    "repeated",
)

# Row-level checks for Gold. A condition that evaluates to null is not a violation.
GOLD_VIOLATION_CONDITIONS = {
    "no_year": "review_year IS NULL",
    "no_product": "asin_unified IS NULL OR trim(asin_unified) = ''",
    "date_mismatch": "review_year != year(review_date) OR review_month != month(review_date)",
    "bad_rating": "rating NOT BETWEEN 1 AND 5",
    "bad_score": "abs(ensemble_score) > 1 OR sentiment_confidence NOT BETWEEN 0 AND 1",
    "bad_label": f"final_sentiment NOT IN {SENTIMENTS}",
    "too_wide": " OR ".join(
        f"length({name}) > {n}" for name, n in schemas.GOLD_MAX_LENGTHS.items()
    ),
}


def find_bronze_violations(reviews_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the arrival columns and ``broken_rules`` of reviews violating any ``BRONZE_RULES``."""
    helpful_votes = F.col("helpful_vote")
    violation_conditions = {
        "no_product_key": cleaning.product_key().isNull(),
        "no_reviewer": ~cleaning.is_not_blank("user_id"),
        "no_text": ~cleaning.is_not_blank("text"),
        "bad_rating": cleaning.valid_rating().isNull(),
        "bad_time": cleaning.valid_millis().isNull(),
        "bad_votes": (helpful_votes < 0) | (helpful_votes > F.col("total_votes")),
    }
    arrival_key = F.struct(*get_arrival_columns(reviews_df))
    checked_df = reviews_df.select(
        arrival_key.alias("arrival"),
        cleaning.product_key().alias("code"),
        *(condition.alias(rule) for rule, condition in violation_conditions.items()),
    )
    product_keys_df = products_df.selectExpr(
        "parent_asin AS code", "true AS known"
    ).distinct()
    # Join first occurrences back on the arrival key to avoid skew: it is unique even if a review
    # has millions of duplicates.
    first_arrivals_df = (
        reviews_df.groupBy(cleaning.review_id())
        .agg(F.min(arrival_key).alias("arrival"))
        .select("arrival", F.lit(True).alias("is_first"))
    )
    flagged_df = (
        lookup_join(checked_df, product_keys_df, "code")
        .join(first_arrivals_df, "arrival", "left")
        .withColumns(
            {
                "unknown_product": F.col("code").isNotNull() & F.col("known").isNull(),
                "repeated": F.col("is_first").isNull(),
            }
        )
    )
    violated_rules = F.array_compact(
        F.array(*(F.when(F.col(rule), rule) for rule in BRONZE_RULES))
    )
    invalid_df = flagged_df.where(" OR ".join(BRONZE_RULES))
    return invalid_df.select("arrival.*", violated_rules.alias("broken_rules"))


def violation_report(violations_df: DataFrame, checked_rows: int) -> DataFrame:
    """Summarize the output of ``find_bronze_violations`` as one row per rule in ``BRONZE_RULES``.

    Rules with no violations are included. ``first_row_id`` identifies an example violation among
    the bulk-loaded rows.
    """

    def summarize_rule(rule: str):
        violates_rule = F.array_contains("broken_rules", rule)
        return F.struct(
            F.lit(rule).alias("rule_name"),
            F.lit(checked_rows).cast("bigint").alias("checked_rows"),
            F.count_if(violates_rule).alias("failed_rows"),
            F.min(F.when(violates_rule, F.col("row_id"))).alias("first_row_id"),
        )

    conformed_df = conform_to_schema(
        violations_df, {"row_id": "bigint", "broken_rules": "array<string>"}
    )
    summary_df = conformed_df.agg(
        F.array(*map(summarize_rule, BRONZE_RULES)).alias("rules")
    )
    return summary_df.select(F.inline("rules"))


def enforce_schema(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Validate ``df`` against ``schema`` and cast it to the declared types.

    Raises ``SchemaMismatchError`` if a column is missing or cannot be cast. Values are checked
    only in columns whose actual type differs from the declared one.
    """
    actual_types = column_types(df.schema)
    missing_cols = [name for name in schema if name not in actual_types]
    if missing_cols:
        raise schemas.SchemaMismatchError(f"Missing columns: {', '.join(missing_cols)}")

    cols_to_cast = [
        name for name, sql_type in schema.items() if actual_types[name] != sql_type
    ]
    if cols_to_cast:
        failure_counts = [
            F.count(name) - F.count(F.col(name).try_cast(schema[name]))
            for name in cols_to_cast
        ]
        try:
            failure_counts_df = df.agg(*failure_counts)
        except AnalysisException as error:
            raise schemas.SchemaMismatchError(
                f"A column cannot take its type: {error}"
            ) from error
        invalid_cols = [
            f"{name} ({schema[name]})"
            for name, n in zip(cols_to_cast, failure_counts_df.first())
            if n
        ]
        if invalid_cols:
            raise schemas.SchemaMismatchError(
                f"Values cannot take their type in: {', '.join(invalid_cols)}"
            )
    return conform_to_schema(df, schema)


def count_gold_violations(stored_gold_df: DataFrame) -> DataFrame:
    """Count the rows with each violation that would distort a dashboard, per processing batch."""
    gold_df = enforce_schema(stored_gold_df, schemas.GOLD)
    batch_col = "processing_batch_id"
    violation_counts_df = gold_df.groupBy(batch_col).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("review_id").isNull()).alias("missing_id"),
        *(
            F.count_if(F.expr(condition)).alias(rule)
            for rule, condition in GOLD_VIOLATION_CONDITIONS.items()
        ),
    )
    # Pre-aggregate so each ID's window holds one row per batch, however many duplicates it has.
    duplicate_ids_df = (
        gold_df.dropna(subset="review_id")
        .groupBy("review_id", batch_col)
        .agg(F.count("*").alias("shared_id"))
        .withColumn("holders", F.sum("shared_id").over(Window.partitionBy("review_id")))
        .where(F.col("holders") > 1)
    )
    count_cols = ["row_count", "missing_id", "shared_id", *GOLD_VIOLATION_CONDITIONS]
    return (
        union_all([violation_counts_df, duplicate_ids_df])
        .groupBy(batch_col)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )
