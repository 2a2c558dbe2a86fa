"""Test parsing of landed JSON lines. All inputs, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from reviewlake.operators import parsing
from tests.support import (
    collect_column,
    lines,
    get_physical_plan,
    records,
    collect_sorted_tuples,
)

VALID_JSON_LINES = [
    "{}",
    ' {"a": 1}\t',
    '{"a": 1, "a": 2}',
    '{"x": {"b": 1, "b": 2}}',
    '{"a": "}{"}',
]
MALFORMED_JSON_LINES = [
    *("", " ", "null", "5", '"{}"', "[]", "[{}]", "<html></html>"),
    *(
        '{"a": 1',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
    ),
    *("{}{}", "{} {}", "{},{}", "{} x", "{}]", "{},0]", "{}}", "{},"),
]


def test_accepts_only_lines_that_are_exactly_one_json_object(spark):
    lines_df = lines(spark, *VALID_JSON_LINES, *MALFORMED_JSON_LINES)

    assert (
        collect_column(parsing.filter_valid_lines(lines_df), "line") == VALID_JSON_LINES
    )
    assert (
        collect_column(
            parsing.parse_with_rejects(lines_df, {}).dropna(subset="line"), "line"
        )
        == MALFORMED_JSON_LINES
    )
    assert parsing.parse_review_lines(lines_df).count() == len(VALID_JSON_LINES)


def is_json_object(text: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_validation_matches_strict_parser_on_fuzzed_lines(spark):
    valid_line = '{"a": [1, -2.5e3, null], "b": {"c": "x\\n\\u00e9"}, "d": true}'
    fuzz_tokens = [
        *"{}[],:\"\\/ \t0+-.eE#'",
        "\0",
        "\x0c",
        "\xa0",
        "\ufeff",
        "NaN",
        "/**/",
        "é",
        "",
    ]
    rng = random.Random(8)
    fuzzed_lines = []
    for _ in range(5000):
        text = valid_line
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(fuzz_tokens) + text[pos + rng.randint(0, 2) :]
            )
        fuzzed_lines.append(text)

    accepted = collect_column(
        parsing.filter_valid_lines(lines(spark, *fuzzed_lines)), "line"
    )

    assert set(accepted) ^ set(filter(is_json_object, fuzzed_lines)) == set()
    assert 100 < len(accepted) < len(fuzzed_lines)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_fields = {
        "user_id": 5,
        "asin": ["A"],
        "parent_asin": {"code": "A"},
        "rating": "5",
        "title": True,
        "images": "[]",
        "timestamp": 1.5e12,
        "helpful_vote": 2**31,
        "total_votes": "3",
        "verified_purchase": 1,
    }
    line = json.dumps({**mistyped_fields, "text": "kept\n", "Title": "another case"})
    [row] = records(parsing.parse_review_lines(lines(spark, line)))

    assert row["text"] == "kept\n"
    assert {row[name] for name in mistyped_fields} == {None}


def test_invalid_fields_fall_back_to_legacy_field_names(spark):
    parsed = parsing.parse_review_lines(
        lines(
            spark,
            '{"rating": 1, "overall": 5, "helpful_vote": 0, "helpful_votes": 9}',
            '{"rating": "x", "overall": 25e-1, "helpful_vote": 1.0, "helpful_votes": -9}',
            '{"verified_purchase": false, "helpful_vote": 1e2}',
        )
    )

    assert collect_sorted_tuples(
        parsed, "rating", "helpful_vote", "verified_purchase"
    ) == [
        (None, None, "false"),
        (1.0, 0, None),
        (2.5, -9, None),
    ]


def test_arrays_preserve_order_and_enforce_element_types(spark):
    valid_record = {
        "features": ["b", None, "a"],
        "images": [{"kind": "side", "url": "2", "extra": 1}, {"url": 7}, None],
        "videos": [],
        "details": {"b": [1, {"c": None}], "a": "é"},
    }
    invalid_record = {
        "features": ["a", 1],
        "images": ["u"],
        "videos": {},
        "details": '{"a": 1}',
    }
    parsed = parsing.parse_product_lines(
        lines(spark, json.dumps(valid_record), json.dumps(invalid_record))
    )
    valid_row, invalid_row = records(parsed.select(*valid_record))

    assert valid_row["features"] == ["b", None, "a"]
    assert valid_row["images"] == [
        {"url": "2", "kind": "side"},
        {"url": None, "kind": None},
        None,
    ]
    assert valid_row["videos"] == []
    assert json.loads(valid_row["details"]) == valid_record["details"]
    assert set(invalid_row.values()) == {None}


def test_numeric_prices_become_decimal_strings_without_exponent(spark):
    numbers = ["19.99", "100.00", "12", "1e21", "1.5E-7", "0.00000001", "-3"]
    parsed = parsing.parse_product_lines(
        lines(spark, *(f'{{"price": {n}}}' for n in numbers))
    )
    prices = collect_column(parsed, "price")

    assert list(map(Decimal, prices)) == list(map(Decimal, numbers))
    assert not any("e" in price.lower() for price in prices)


def test_filter_on_parsed_fields_does_not_reparse_json(spark):
    filtered = parsing.parse_review_lines(lines(spark, "{}").repartition(2)).where(
        "rating > 3"
    )

    assert get_physical_plan(filtered).count("parseJson") == 1


def test_schema_profile_distinguishes_null_from_missing_and_counts_empty_objects(spark):
    feed = lines(
        spark, '{"a": 1, "A": null}', '{"a": 2.5}', '{"a": [1]}', "{}", "broken"
    )
    profile = parsing.profile_schemas({"feed": feed})

    assert collect_sorted_tuples(
        profile, "field_name", "json_type", "line_count", "line_share"
    ) == [
        ("A", "null", 1, 0.25),
        ("a", "array", 1, 0.25),
        ("a", "number", 2, 0.5),
    ]


def test_documented_json_parser_limits(spark):
    def make_nested_json(depth):
        return (
            '{"title": "deep", "extra": ' + "[" * (depth - 1) + "]" * (depth - 1) + "}"
        )

    prices = ["9" * 38, "1" + "0" * 38 + "1", "1e400"]
    price_lines = [
        f'{{"price": {price}, "details": {{"a": 1e400}}}}' for price in prices
    ]
    parsed = parsing.parse_product_lines(
        lines(spark, make_nested_json(999), make_nested_json(1000), *price_lines)
    )

    assert collect_sorted_tuples(parsed, "line_id", "title", "price", "details") == [
        (1000, "deep", None, None),
        (1002, None, "9" * 38, '{"a":"Infinity"}'),
        (1003, None, "1" + "0" * 39, '{"a":"Infinity"}'),
        (1004, None, None, '{"a":"Infinity"}'),
    ]
