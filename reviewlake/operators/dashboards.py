"""Definitions of the seven dashboards built on Gold reviews.

Call a ``Dashboard`` on Gold reviews to get a DataFrame, or use its ``sql`` method to define a view.

Three dashboards re-aggregate another dashboard's output. In those, ``total_reviews`` counts input
rows rather than reviews, and averages are unweighted averages of averages. See ``comparisons`` for
the review-level equivalents.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import labels
from reviewlake.functions.measures import get_measure_sql, percentage
from reviewlake.operators.ranking import top_n_small

HAS_YEAR = "review_year IS NOT NULL"
HAS_PRODUCT = "trim(asin_unified) != ''"

BRAND_MONTH = ("review_year", "review_month", "main_category", "brand")


@dataclass(frozen=True)
class Dashboard:
    """An aggregation of Gold reviews, or of the upstream dashboard given by ``over``.

    ``columns`` maps output names to SQL expressions, in order; ``keys`` lists the grouping columns.
    """

    view: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    where: str = HAS_YEAR
    over: Dashboard | None = None

    def sql(self, source: str) -> str:
        """Build this dashboard's SQL query against the input table or view ``source``."""
        select_list = ",\n  ".join(
            f"{sql} AS {name}" for name, sql in self.columns.items()
        )
        group_by = ", ".join(self.columns[key] for key in self.keys)
        return f"SELECT\n  {select_list}\nFROM {source}\nWHERE {self.where}\nGROUP BY {group_by}"

    def __call__(self, gold: DataFrame) -> DataFrame:
        """Compute the dashboard from Gold reviews."""
        return self.aggregate(self.over(gold) if self.over else gold)

    def aggregate(self, source: DataFrame) -> DataFrame:
        """Aggregate the dashboard's direct input: Gold reviews, or the output of ``over``."""
        return source.sparkSession.sql(self.sql("{source}"), source=source)

    def busiest(
        self, gold: DataFrame, columns: Sequence[str], limit: int = 10
    ) -> DataFrame:
        """Return the top rows by ``total_reviews``, ranked in ``rk``, breaking ties by ``keys``."""
        df = self(gold).select(*dict.fromkeys([*self.keys, "total_reviews", *columns]))
        return top_n_small(df, [F.desc("total_reviews"), *self.keys], limit).select(
            "rk", *columns
        )


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _avg_columns(*names: str) -> dict[str, str]:
    return {name: f"avg({name})" for name in names}


def _pooled_percentage(count_col: str) -> str:
    """Return SQL for the sum of ``count_col`` as a percentage of the sum of ``total_reviews``."""
    return percentage(f"sum({count_col})", "sum(total_reviews)")


executive_dashboard = Dashboard(
    view="v_executive_dashboard",
    keys=(*BRAND_MONTH, "season", "is_holiday_season", "is_weekend"),
    columns={
        **_passthrough_columns(*BRAND_MONTH),
        **get_measure_sql("total_reviews", "unique_products"),
        # Each group has at most one brand. A second distinct count would triple the shuffled rows.
        "unique_brands": "bigint(brand IS NOT NULL)",
        **get_measure_sql(
            overall_customer_satisfaction="avg_rating",
            overall_sentiment_score="avg_sentiment",
        ),
        **get_measure_sql(
            "avg_confidence", "positive_reviews", "negative_reviews", "neutral_reviews"
        ),
        **get_measure_sql("positive_percentage", "negative_percentage"),
        **get_measure_sql(avg_review_quality="avg_quality"),
        **get_measure_sql(
            "avg_helpfulness", "verified_reviews", "verified_purchase_rate"
        ),
        **get_measure_sql(
            "avg_product_price", "high_rated_reviews", "high_rating_percentage"
        ),
        **get_measure_sql("nps_score"),
        "time_period": labels.time_period.sql("review_year"),
        "covid_period": labels.covid_period.sql("review_year"),
        **_passthrough_columns("season", "is_holiday_season", "is_weekend"),
    },
)

product_performance = Dashboard(
    view="v_product_performance_dashboard",
    where=f"{HAS_YEAR} AND {HAS_PRODUCT}",
    keys=(
        "asin_unified",
        "product_title_short",
        "brand",
        "main_category",
        "product_price",
        "review_year",
        "review_month",
    ),
    columns={
        **_passthrough_columns("asin_unified"),
        "product_title_short": "substring(product_title, 1, 200)",
        **_passthrough_columns(
            "brand", "main_category", "product_price", "review_year", "review_month"
        ),
        "price_category": labels.price_category.sql("product_price"),
        **get_measure_sql(
            "total_reviews", "avg_rating", avg_sentiment_score="avg_sentiment"
        ),
        **get_measure_sql(
            "avg_confidence", "positive_reviews", "negative_reviews", "neutral_reviews"
        ),
        **get_measure_sql("positive_percentage", "negative_percentage"),
        **get_measure_sql(avg_quality_score="avg_quality"),
        **get_measure_sql(
            "avg_helpfulness", "verified_reviews", "verified_purchase_rate"
        ),
        **get_measure_sql(
            "avg_volatility", "avg_emotionality", "avg_word_count", "avg_readability"
        ),
        "performance_category": labels.performance_category.sql("avg(rating)"),
        "volume_category": labels.volume_category.sql("count(*)"),
        **get_measure_sql("high_rating_percentage"),
        "price_performance_ratio": "if(product_price > 0, avg(rating) / product_price, NULL)",
    },
)

sentiment_analysis = Dashboard(
    view="v_sentiment_analysis_dashboard",
    keys=(*BRAND_MONTH, "final_sentiment", "sentiment_intensity"),
    columns={
        **_passthrough_columns(*BRAND_MONTH, "final_sentiment", "sentiment_intensity"),
        **get_measure_sql(
            "avg_vader_score", "avg_textblob_score", "avg_rule_based_score"
        ),
        **get_measure_sql(avg_ensemble_score="avg_sentiment"),
        **get_measure_sql("avg_confidence", "total_reviews"),
        **get_measure_sql(
            **{f"{label}_count": f"{label}_reviews" for label in labels.SENTIMENTS}
        ),
        **get_measure_sql(
            "positive_percentage", "negative_percentage", "neutral_percentage"
        ),
        **get_measure_sql(
            "avg_volatility", "avg_emotionality", "avg_readability", "avg_complexity"
        ),
        **get_measure_sql("avg_word_length", "sentiment_std_dev"),
        **get_measure_sql(
            "aligned_reviews", "misaligned_reviews", "alignment_percentage"
        ),
        **get_measure_sql("low_confidence_predictions", "low_confidence_rate"),
    },
)

sentiment_intensity = Dashboard(
    view="v_sentiment_intensity_dashboard",
    over=sentiment_analysis,
    keys=(*BRAND_MONTH, "intensity_category"),
    columns={
        **_passthrough_columns(*BRAND_MONTH),
        "intensity_category": labels.intensity_category.sql("abs(avg_ensemble_score)"),
        **get_measure_sql("total_reviews"),
        **_avg_columns("avg_ensemble_score", "avg_confidence"),
        **_avg_columns("avg_volatility", "avg_emotionality"),
        **{f"total_{label}": f"sum({label}_count)" for label in labels.SENTIMENTS},
        **{
            f"overall_{label}_percentage": _pooled_percentage(f"{label}_count")
            for label in labels.SENTIMENTS
        },
    },
)

time_trends = Dashboard(
    view="v_time_trends_dashboard",
    keys=(*BRAND_MONTH, "season"),
    columns={
        **_passthrough_columns(*BRAND_MONTH, "season"),
        **get_measure_sql(
            "total_reviews", "unique_products", "avg_rating", "avg_sentiment"
        ),
        **get_measure_sql("positive_reviews", "negative_reviews"),
        **get_measure_sql("positive_percentage", "negative_percentage"),
        **get_measure_sql(
            "avg_quality", "avg_helpfulness", "avg_volatility", "avg_emotionality"
        ),
        **get_measure_sql(
            "avg_product_price", "high_rated_reviews", "high_rating_percentage"
        ),
        **get_measure_sql("nps_score"),
    },
)


def _trends_by_period(
    view: str, period_col: str, period_rules: labels.LabelRules
) -> Dashboard:
    return Dashboard(
        view=view,
        over=time_trends,
        keys=("main_category", "brand", period_col),
        columns={
            **_passthrough_columns("main_category", "brand"),
            period_col: period_rules.sql("review_year"),
            **get_measure_sql("total_reviews"),
            **_avg_columns("avg_rating", "avg_sentiment", "avg_quality"),
            "total_positive": "sum(positive_reviews)",
            "total_negative": "sum(negative_reviews)",
            "positive_percentage": _pooled_percentage("positive_reviews"),
            "negative_percentage": _pooled_percentage("negative_reviews"),
            "avg_nps_score": "avg(nps_score)",
        },
    )


historical_recent = _trends_by_period(
    "v_historical_recent_dashboard", "time_period", labels.time_period
)
covid_impact = _trends_by_period(
    "v_covid_impact_dashboard", "covid_period", labels.covid_period
)

DASHBOARDS = (
    executive_dashboard,
    product_performance,
    sentiment_analysis,
    sentiment_intensity,
    time_trends,
    historical_recent,
    covid_impact,
)

GOLD_COLUMNS_USED = tuple(
    name
    for name in schemas.GOLD
    if any(
        re.search(rf"\b{name}\b", dashboard.sql("gold"))
        for dashboard in DASHBOARDS
        if not dashboard.over
    )
)


def latest_reviews(gold: DataFrame, limit: int = 5) -> DataFrame:
    """Return a few reviews, latest year first, to spot-check that Gold is fresh and readable."""
    reviews = gold.where(HAS_YEAR).select(
        "review_id",
        "asin_unified",
        "rating",
        "review_year",
        "final_sentiment",
        F.substring("product_title", 1, 100).alias("product_title_short"),
    )
    tiebreakers = [name for name in reviews.columns if name != "review_year"]
    return top_n_small(reviews, [F.desc("review_year"), *tiebreakers], limit).select(
        "rk", *reviews.columns
    )
