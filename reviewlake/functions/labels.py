"""Rules that bucket numeric values into labelled categories.

Reports filter on the label strings, so they are part of the tables' data contract.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENTS = ("positive", "negative", "neutral")


@dataclass(frozen=True)
class LabelRules:
    """Ordered mapping of SQL conditions on a value to labels. The first match applies.

    A null matches no comparison and falls through to ``otherwise``, unless a rule checks for null.
    """

    steps: Mapping[str, str]
    otherwise: str | None = None

    def sql(self, value: str) -> str:
        """Build the SQL ``CASE`` that labels a column or expression, for use in view definitions."""
        branches = [
            f"WHEN {value} {condition} THEN '{label}'"
            for condition, label in self.steps.items()
        ]
        if self.otherwise is not None:
            branches.append(f"ELSE '{self.otherwise}'")
        return f"CASE {' '.join(branches)} END"

    def __call__(self, value: str) -> Column:
        """Return the label for a column or SQL expression as a ``Column``."""
        return F.expr(self.sql(value))


price_band = LabelRules(
    {
        "IS NULL": "Unknown",
        "< 10": "<$10",
        "< 25": "$10–24.99",
        "< 50": "$25–49.99",
        "< 100": "$50–99.99",
    },
    otherwise=">= $100",
)

price_category = LabelRules(
    {
        "<= 50": "Budget (≤$50)",
        "<= 200": "Mid-Range ($51-$200)",
        "<= 500": "Premium ($201-$500)",
    },
    otherwise="Luxury (>$500)",
)

performance_category = LabelRules(
    {
        ">= 4.5": "Excellent (≥4.5)",
        ">= 4": "Good (4.0-4.4)",
        ">= 3": "Average (3.0-3.9)",
    },
    otherwise="Poor (<3.0)",
)

volume_category = LabelRules(
    {
        ">= 1000": "High Volume (≥1000)",
        ">= 100": "Medium Volume (100-999)",
        ">= 10": "Low Volume (10-99)",
    },
    otherwise="Very Low Volume (<10)",
)

# Expects the absolute value of a sentiment score.
intensity_category = LabelRules(
    {">= 0.6": "Strong", ">= 0.3": "Moderate"}, otherwise="Mild"
)

sentiment_label = LabelRules(
    {">= 0.05": "positive", "<= -0.05": "negative", "IS NOT NULL": "neutral"}
)

star_class = LabelRules(
    {
        "BETWEEN 4 AND 5": "positive",
        "BETWEEN 1 AND 2": "negative",
        "BETWEEN 2 AND 4": "neutral",
    }
)

time_period = LabelRules(
    {"< 2020": "Historical (1996-2019)", ">= 2020": "Recent (2020-2023)"}
)

covid_period = LabelRules(
    {"< 2020": "Pre-COVID", "<= 2021": "During-COVID", "> 2021": "Post-COVID"}
)

season = LabelRules(
    {"IN (12, 1, 2)": "Winter", "<= 5": "Spring", "<= 8": "Summer", "<= 11": "Fall"}
)
