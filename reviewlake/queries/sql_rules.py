"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from __future__ import annotations

IS_VERIFIED = """coalesce(
    lower(trim(verified_purchase, ' ')) IN ('true', 't', 'yes', 'y')
    OR (regexp_full_match(trim(verified_purchase, ' '), '[+-]?[0-9]+')
        AND regexp_matches(verified_purchase, '[1-9]')), false)"""

EVENT_TS = """CASE WHEN timestamp >= epoch_ms(TIMESTAMP '1996-01-01')
    AND timestamp < epoch_ms(TIMESTAMP '2100-01-01') THEN epoch_ms(timestamp) END"""

VALID_RATING = "CASE WHEN rating BETWEEN 1 AND 5 THEN rating END"

STAR_CLASS = """CASE WHEN rating BETWEEN 4 AND 5 THEN 'positive'
    WHEN rating BETWEEN 1 AND 2 THEN 'negative' WHEN rating > 2 AND rating < 4 THEN 'neutral' END"""

TIME_PERIOD = (
    "['Historical (1996-2019)', 'Recent (2020-2023)'][1 + (review_year >= 2020)::INT]"
)

COVID_PERIOD = """['Pre-COVID', 'During-COVID', 'Post-COVID']
    [1 + (review_year >= 2020)::INT + (review_year >= 2022)::INT]"""

REVIEW_DEDUP_KEY = "user_id, parent_asin, timestamp, text"


def is_non_blank(column: str) -> str:
    """Return a SQL predicate checking that a string is not null, empty or only spaces."""
    return f"coalesce(trim({column}, ' ') <> '', false)"


def null_if_blank(column: str) -> str:
    """Return SQL that replaces blank strings with null."""
    return f"CASE WHEN {is_non_blank(column)} THEN {column} END"


def price_value(column: str) -> str:
    """Return SQL that parses a plain decimal price as a double, or null for other formats."""
    return rf"""CASE WHEN regexp_full_match(trim({column}, ' '), '[0-9]+(\.[0-9]+)?')
        THEN trim({column}, ' ')::DOUBLE END"""


def count_if(condition: str) -> str:
    """Return a SQL aggregate that counts rows matching the condition."""
    return f"count(*) FILTER ({condition})"


def labelled(label: str) -> str:
    """Return a SQL aggregate that counts rows with the given sentiment label."""
    return count_if(f"final_sentiment = '{label}'")


def percent(part: str, total: str = "count(*)") -> str:
    """Return SQL for a percentage to two decimal places, rounding half away from zero."""
    return f"(sign({part}) * ((abs({part}) * 100000 // nullif({total}, 0) + 5) // 10)) / 100"


def intensity(score: str) -> str:
    """Return SQL that classifies a sentiment score as Strong, Moderate or Mild."""
    return f"if(abs({score}) >= 0.6, 'Strong', if(abs({score}) >= 0.3, 'Moderate', 'Mild'))"


def words(column: str) -> str:
    """Return SQL that extracts a list of words from a text column."""
    return rf"regexp_extract_all({column}, '[\p{{L}}'']+')"


def tokens(column: str) -> str:
    """Return SQL that tokenizes a text column into lowercase words."""
    return f"list_transform({words(column)}, lambda w: lower(w))"


def scored_tokens(source: str, key: str, column: str) -> str:
    """Return a query with one row per token, its lexicon scores and negation-adjusted valence."""
    return f"""
    SELECT {key}, token, valence, polarity, subjectivity,
        coalesce(valence, 0) * if(
            bool_or(token IN ('not', 'no', 'never') OR token LIKE '%n''t') OVER (
                PARTITION BY {key} ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
            -1, 1) AS signed
    FROM (SELECT {key}, unnest(all_tokens) AS token, generate_subscripts(all_tokens, 1) AS place
          FROM (SELECT {key}, {tokens(column)} AS all_tokens FROM {source}))
    LEFT JOIN lexicon ON word = token"""


def json_object(column: str) -> str:
    """Return SQL that casts a string to JSON if it is a single valid object, otherwise null."""
    valid_json = f"CASE WHEN json_valid({column}) THEN {column} END"
    return f"(CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {column} END)::JSON"


def json_field(document: str, name: str, *types: str) -> str:
    """Return SQL that extracts a JSON field as text if it matches ``types`` (default: string)."""
    allowed_types = ", ".join(f"'{json_type}'" for json_type in types or ("VARCHAR",))
    return f"""CASE WHEN json_type({document}, '$.{name}') IN ({allowed_types})
        THEN json_extract_string({document}, '$.{name}') END"""


NPS = percent(f"({count_if('rating >= 4')} - {count_if('rating <= 2')})")

PRODUCT_KEY = f"coalesce({null_if_blank('parent_asin')}, {null_if_blank('asin')})"

LATEST_PRODUCTS = """(SELECT * FROM raw_products WHERE parent_asin IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY parent_asin))"""

DEDUPLICATED_REVIEWS = f"""(SELECT * FROM raw_reviews QUALIFY row_number() OVER (
    PARTITION BY {REVIEW_DEDUP_KEY} ORDER BY helpful_vote DESC NULLS LAST, row_id DESC) = 1)"""

REVIEWS_WITH_CATEGORY = f"""(SELECT r.*, p.main_category
    FROM raw_reviews r LEFT JOIN {LATEST_PRODUCTS} p USING (parent_asin))"""
