"""Column expressions that clean and validate raw review and product fields."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps outside this year range are placeholders or were sent in the wrong unit.
FIRST_YEAR = 1996
LAST_YEAR = 2099

# Natural key of a review. Records that match on these columns (null-safe) are duplicates.
REVIEW_KEY_COLUMNS = ("timestamp", "user_id", "parent_asin", "text")

# Case-insensitive values that mean "verified". Any non-zero integer also counts.
VERIFIED_TRUE_VALUES = ("true", "t", "yes", "y")
VERIFIED_PATTERN = (
    rf"(?i)\A *(?:{'|'.join(VERIFIED_TRUE_VALUES)}|[+-]?0*[1-9][0-9]*) *\z"
)

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MILLIS_PER_DAY = 86_400_000


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(column) if isinstance(column, str) else column


def is_not_blank(column: Column | str) -> Column:
    """Return true unless the string is null, empty or only spaces. Never returns null."""
    return as_column(column).isNotNull() & (F.trim(column) != "")


def non_blank(column: Column | str) -> Column:
    """Return the string unchanged, or null if it is empty or only spaces."""
    return F.when(F.trim(column) != "", as_column(column))


def is_verified(column: Column | str = "verified_purchase") -> Column:
    """Check whether free-form text such as ``' YES '`` or ``'2'`` marks a verified purchase."""
    return F.coalesce(as_column(column).rlike(VERIFIED_PATTERN), F.lit(False))


def verified_flag(column: Column | str = "verified_purchase") -> Column:
    """Return ``is_verified`` as 1 or 0, so that its mean is the verified purchase rate."""
    return is_verified(column).cast("int")


def valid_rating(column: Column | str = "rating") -> Column:
    """Return the rating if it is between 1 and 5 stars, otherwise null."""
    rating = as_column(column)
    return F.when(rating.between(1, 5), rating)


def parse_price(column: Column | str = "price") -> Column:
    """Parse a plain decimal price string as a double.

    Ranges, signs, separators and currency symbols are ambiguous, so they return null.
    """
    price = as_column(column)
    return F.when(price.rlike(r"\A *[0-9]+(?:\.[0-9]+)? *\z"), price.try_cast("double"))


def valid_millis(column: Column | str = "timestamp") -> Column:
    """Return epoch milliseconds if within ``FIRST_YEAR`` to ``LAST_YEAR`` (UTC), otherwise null."""
    millis = as_column(column)
    return F.when(
        millis.between(
            _year_start_millis(FIRST_YEAR), _year_start_millis(LAST_YEAR + 1) - 1
        ),
        millis,
    )


def event_time(column: Column | str = "timestamp") -> Column:
    """Convert valid epoch milliseconds to a UTC ``TIMESTAMP_NTZ``, ignoring the session time zone."""
    return F.timestamp_add("MILLISECOND", valid_millis(column), F.expr(EPOCH_SQL))


def event_date(column: Column | str = "timestamp") -> Column:
    """Convert valid epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(valid_millis(column) / MILLIS_PER_DAY).cast("int")
    )


def product_key() -> Column:
    """Return the product join key: ``parent_asin``, falling back to the variant's ``asin``."""
    return F.coalesce(non_blank("parent_asin"), non_blank("asin"))


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256. Values are length-prefixed to keep the encoding unambiguous."""
    parts = []
    for column in columns:
        text = as_column(column).cast("string")
        parts += [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text]
    return F.sha2(F.concat_ws(":", *parts), 256)


def review_id() -> Column:
    """Return a deterministic review id that is stable across redeliveries and runs."""
    return fingerprint(*REVIEW_KEY_COLUMNS)


def _year_start_millis(year: int) -> int:
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000
