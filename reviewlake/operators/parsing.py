"""Parse landed JSON lines into typed Bronze rows.

A line is valid if it contains exactly one JSON object. A field that is missing or has the wrong
JSON type becomes null without affecting other fields. Values are cleaned later, in Silver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import json_values as json
from reviewlake.functions.reuse import evaluate_once
from reviewlake.operators.joins import union_all
from reviewlake.sources.scratch import materialize

# Maps each field of a feed to its parser. A field's legacy alias uses the same parser.
FieldParsers = Mapping[str, Callable[[Column], Column]]

REVIEW_PARSERS: FieldParsers = {
    "user_id": json.as_string,
    "asin": json.as_string,
    "parent_asin": json.as_string,
    "rating": json.as_number,
    "title": json.as_string,
    "text": json.as_string,
    "images": lambda value: json.as_struct_array(value, "url", "kind"),
    "timestamp": partial(json.as_integer, sql_type="bigint"),
    "helpful_vote": json.as_integer,
    "total_votes": json.as_integer,
    "verified_purchase": json.as_flag_text,
}

PRODUCT_PARSERS: FieldParsers = {
    "parent_asin": json.as_string,
    "main_category": json.as_string,
    "title": json.as_string,
    "rating_number": json.as_integer,
    "features": json.as_strings,
    "description": json.as_strings,
    "price": json.as_decimal_text,
    "images": lambda value: json.as_struct_array(value, "url", "kind"),
    "videos": lambda value: json.as_struct_array(value, "url", "title"),
    "store": json.as_string,
    "categories": json.as_strings,
    "details": json.as_object_text,
}

# Feeds with more distinct field names are assumed to use data values as keys and are rejected.
MAX_FIELD_NAMES = 2_000


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into review columns, keeping all input columns except ``line``.

    Legacy feeds use ``overall`` for ``rating`` and ``helpful_votes`` for ``helpful_vote``.
    """
    return (
        _parse_valid_lines(lines)
        .withColumns(_typed_columns(REVIEW_PARSERS))
        .drop("line", "_fields")
    )


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into product columns, keeping all input columns except ``line``.

    Legacy feeds use ``rating_count`` for ``rating_number``.
    """
    return (
        _parse_valid_lines(lines)
        .withColumns(_typed_columns(PRODUCT_PARSERS))
        .drop("line", "_fields")
    )


def parse_with_rejects(lines: DataFrame, parsers: FieldParsers) -> DataFrame:
    """Parse each line once. Valid rows get typed fields; only rejects keep the raw ``line``."""
    return _project_with_rejects(lines, _typed_columns(parsers))


def parse_all_fields(
    lines: DataFrame, parsers: FieldParsers, reserved_names: Iterable[str], suffix: str
) -> DataFrame:
    """Parse like ``parse_with_rejects``, with columns for legacy and unknown top-level fields too.

    Unknown fields become strings, with non-string values serialized as JSON. ``suffix`` is appended
    to their names until they are unique and not in ``reserved_names``, ignoring case.
    """
    distinct_fields = (
        _parse_valid_lines(lines).select(F.explode(F.map_keys("_fields"))).distinct()
    )
    field_names = sorted(row[0] for row in distinct_fields.take(MAX_FIELD_NAMES + 1))
    if len(field_names) > MAX_FIELD_NAMES:
        raise schemas.SchemaMismatchError(
            f"A feed has more than {MAX_FIELD_NAMES} different fields"
        )

    legacy_parsers = {
        schemas.COLUMN_ALIASES[name]: parsers[name]
        for name in parsers
        if name in schemas.COLUMN_ALIASES
    }
    all_parsers = {**parsers, **legacy_parsers}
    columns = {
        name: parse(F.col("_fields")[name]) for name, parse in all_parsers.items()
    }
    used_names = {
        "",
        *(name.lower() for name in [*reserved_names, *all_parsers, *lines.columns]),
    }
    for name in (name for name in field_names if name not in all_parsers):
        # Strip leading underscores (reserved for internal columns) and SQL- or CSV-unsafe characters.
        column_name = re.sub(r"^_+|[`\x00-\x1f]", "", name)
        while column_name.lower() in used_names:
            column_name += suffix
        used_names.add(column_name.lower())
        columns[column_name] = F.col("_fields")[name].cast("string")
    return _project_with_rejects(lines, columns)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that consist of exactly one JSON object."""
    json.allow_duplicate_keys(lines.sparkSession)
    return lines.where(json.parse_json_object(F.col("line")).isNotNull())


def profile_schemas(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report frequency and first/last seen times for each feed's top-level fields and JSON types.

    This reveals schema drift (added, removed or retyped fields) before it causes nulls in Bronze.
    """
    labelled_feeds = [
        lines.select(F.lit(source).alias("source"), "landed_at", "line")
        for source, lines in feeds.items()
    ]
    fields = _parse_valid_lines(union_all(labelled_feeds)).select(
        "source",
        "landed_at",
        F.posexplode_outer("_fields").alias("place", "field_name", "value"),
    )
    json_type = json.json_type(F.col("value")).alias("json_type")
    # Count each line at its first field, so the feeds are parsed only once.
    field_counts = fields.groupBy("source", "field_name", json_type).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("lines_begun"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
    field_counts = materialize(field_counts, "feed-fields")
    feed_totals = field_counts.groupBy("source").agg(
        F.sum("lines_begun").alias("source_lines")
    )
    return (
        field_counts.where(F.col("field_name").isNotNull())
        .join(F.broadcast(feed_totals), "source")
        .select(
            "source",
            "field_name",
            "json_type",
            "line_count",
            (F.col("line_count") / F.col("source_lines")).alias("line_share"),
            "first_seen",
            "last_seen",
        )
    )


def _typed_columns(parsers: FieldParsers) -> dict[str, Column]:
    """Build a typed column for each field, falling back to its legacy alias when null."""
    fields = F.col("_fields")
    columns = {name: parse(fields[name]) for name, parse in parsers.items()}
    for name in parsers.keys() & schemas.COLUMN_ALIASES:
        columns[name] = F.coalesce(
            columns[name], parsers[name](fields[schemas.COLUMN_ALIASES[name]])
        )
    return columns


def _project_with_rejects(lines: DataFrame, columns: dict[str, Column]) -> DataFrame:
    json.allow_duplicate_keys(lines.sparkSession)
    rejected_line = F.when(F.col("_fields").isNull(), F.ifnull("line", F.lit("")))
    parsed = lines.withColumn(
        "_fields", evaluate_once(json.parse_json_object(F.col("line")))
    )
    return parsed.withColumns(columns | {"line": rejected_line}).drop("_fields")


def _parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep valid lines and add their parsed fields as ``_fields``.

    A filter would be pushed below the projection and parse every line twice. Exploding an array
    of zero or one objects avoids that.
    """
    json.allow_duplicate_keys(lines.sparkSession)
    parsed = F.array_compact(F.array(json.parse_json_object(F.col("line"))))
    return lines.withColumn("_fields", F.explode(parsed))
