"""Review time series: rolling 12-month metrics, rating drop detection and volume forecasts.

Reviews are pre-aggregated by month or quarter, so no window holds more than a century of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import cleaning
from reviewlake.functions.measures import get_measure_columns, percentage
from reviewlake.operators.joins import union_all
from reviewlake.operators.products import product_categories, aggregate_by_category

TRAILING_MONTHS = 12


def rolling_category_trend(gold_df: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series per category with trailing 12-month measures."""
    year = F.col("review_year")
    month = F.col("review_month")
    reviews_df = gold_df.where(
        year.between(cleaning.FIRST_YEAR, cleaning.LAST_YEAR)
        & month.between(1, TRAILING_MONTHS)
    ).withColumn("month_no", year * TRAILING_MONTHS + month - 1)
    monthly_df = reviews_df.groupBy("main_category", "month_no").agg(
        *get_measure_columns("total_reviews", "net_promoters"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )
    month_spine_df = (
        reviews_df.groupBy("main_category")
        .agg(F.sequence(F.min("month_no"), F.max("month_no")).alias("months"))
        .select(
            "main_category",
            F.explode("months").alias("month_no"),
            F.lit(1).alias("in_series"),
        )
    )
    combined_df = union_all(
        [monthly_df, month_spine_df, _reviewer_count_deltas(reviews_df)]
    )
    measure_cols = [
        name
        for name in combined_df.columns
        if name not in ("main_category", "month_no")
    ]
    series_df = combined_df.groupBy("main_category", "month_no").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in measure_cols)
    )

    category_window = Window.partitionBy("main_category").orderBy("month_no")
    trailing_window = category_window.rangeBetween(1 - TRAILING_MONTHS, 0)
    rolling_df = series_df.withColumns(
        {
            "year_before": F.sum("total_reviews").over(
                category_window.rangeBetween(-TRAILING_MONTHS, -TRAILING_MONTHS)
            ),
            "reviews_12m": F.sum("total_reviews").over(trailing_window),
            "reviewers_12m": F.sum("reviewer_change").over(category_window),
            "rating_sum_12m": F.sum("rating_sum").over(trailing_window),
            "rated_12m": F.sum("rated").over(trailing_window),
            "net_promoters_12m": F.sum("net_promoters").over(trailing_window),
        }
    )
    return rolling_df.where(F.col("in_series") > 0).select(
        "main_category",
        F.floor(F.col("month_no") / TRAILING_MONTHS).cast("int").alias("review_year"),
        (F.col("month_no") % TRAILING_MONTHS + 1).alias("review_month"),
        "total_reviews",
        F.zeroifnull("year_before").alias("reviews_year_before"),
        "reviews_12m",
        "reviewers_12m",
        F.try_divide("rating_sum_12m", "rated_12m").alias("avg_rating_12m"),
        F.expr(percentage("net_promoters_12m", "reviews_12m")).alias("nps_12m"),
    )


def _reviewer_count_deltas(reviews_df: DataFrame) -> DataFrame:
    """Return +1/-1 deltas whose running sum is the trailing 12-month distinct reviewer count.

    A reviewer is counted from each active month until their next one, for at most twelve months.
    """
    active_months_df = (
        reviews_df.where(F.col("reviewer_id").isNotNull())
        .select("reviewer_id", "main_category", "month_no")
        .distinct()
    )
    reviewer_window = Window.partitionBy("reviewer_id", "main_category").orderBy(
        "month_no"
    )
    end_month = F.least(
        F.lead("month_no").over(reviewer_window), F.col("month_no") + TRAILING_MONTHS
    )
    return active_months_df.withColumn("until", end_month).selectExpr(
        "main_category",
        "stack(2, month_no, 1, until, -1) AS (month_no, reviewer_change)",
    )


def detect_rating_drops(
    reviews_df: DataFrame, min_reviews: int = 5, min_drop: float = 1.0
) -> DataFrame:
    """Find quarters where a product's mean rating is at least ``min_drop`` below its prior mean.

    Both the quarter and the history before it must have at least ``min_reviews`` ratings.
    """
    quarterly_df = (
        reviews_df.withColumn("day", cleaning.event_date())
        .where(F.col("day").isNotNull() & F.col("rating").between(1, 5))
        .where(cleaning.is_not_blank("parent_asin"))
        .groupBy(
            "parent_asin",
            F.year("day").alias("year"),
            F.quarter("day").alias("quarter"),
        )
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
    )
    history_window = (
        Window.partitionBy("parent_asin")
        .orderBy("year", "quarter")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    comparison_df = quarterly_df.select(
        *("parent_asin", "year", "quarter", "reviews"),
        (F.col("stars") / F.col("reviews")).alias("avg_rating"),
        F.sum("reviews").over(history_window).alias("earlier_reviews"),
        (
            F.sum("stars").over(history_window) / F.sum("reviews").over(history_window)
        ).alias("earlier_rating"),
    )
    return comparison_df.where(
        (F.col("reviews") >= min_reviews)
        & (F.col("earlier_reviews") >= min_reviews)
        & (F.round(F.col("earlier_rating") - F.col("avg_rating"), 9) >= min_drop)
    )


def forecast_review_volume(
    reviews_df: DataFrame, products_df: DataFrame, year: int, history_years: int = 5
) -> DataFrame:
    """Forecast each category's monthly review count for ``year``, alongside the actual count.

    The model is linear, with one intercept per calendar month and a shared slope. Every month
    occurs equally often in the history, so least squares has a closed form: a month's intercept
    is its mean, and the slope comes from regressing the counts on the mean-centered year.
    """
    if history_years < 2:
        raise ValueError("A trend needs at least two years of history")
    training_years = range(year - history_years, year)
    mean_year = sum(training_years) / history_years
    sum_of_squares = TRAILING_MONTHS * sum(
        (past_year - mean_year) ** 2 for past_year in training_years
    )

    review_year = F.year("day")
    is_history = review_year < year
    per_product_df = (
        reviews_df.withColumn("day", cleaning.event_date())
        .where(review_year.between(training_years.start, year))
        .groupBy("parent_asin", F.month("day").alias("month"))
        .agg(
            F.count_if(is_history).alias("history"),
            F.sum(F.when(is_history, review_year - mean_year).otherwise(0)).alias(
                "moment"
            ),
            F.count_if(~is_history).alias("actual"),
        )
    )
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("history", "actual")))
    )
    category_months_df = (
        aggregate_by_category(per_product_df, product_categories(products_df), "month")
        .groupBy("main_category")
        .agg(
            F.sum("history").alias("history"),
            (F.sum("moment") / sum_of_squares).alias("slope"),
            counts_by_month.alias("twelve_months"),
        )
        .where(F.col("history") > 0)
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(TRAILING_MONTHS))))
    )
    month_counts = F.col("twelve_months")[F.col("month")]
    forecast = F.zeroifnull(month_counts["history"]) / history_years + F.col(
        "slope"
    ) * (year - mean_year)
    return category_months_df.select(
        "main_category",
        "month",
        F.round(F.greatest(forecast, F.lit(0.0)), 3).alias("forecast_reviews"),
        F.zeroifnull(month_counts["actual"]).alias("actual_reviews"),
    )
