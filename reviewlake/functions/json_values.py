"""Strict, type-aware JSON parsing.

``from_json`` coerces any value to a string if the schema asks for one, and ignores trailing
content. Feeds need stricter rules: the entire line must be valid, and a field of the wrong type
becomes null. Objects are therefore parsed as maps of variants, which preserve their JSON type.

Spark's parser has two limitations. JSON nested 1,000 or more levels deep is treated as invalid. A
number with an exponent or over 38 digits is parsed as a double, so it may lose precision, and beyond
1e308 it overflows to infinity: null as a price, and the string "Infinity" within an object.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.literals import typed_literal
from reviewlake.functions.reuse import let

_FIELD_MAP_TYPE = "map<string,variant>"

# Prefixes of variant SQL type names. Numbers with an exponent are doubles.
_STRING = "STR"
_BOOLEAN = "BOO"
_ARRAY = "ARR"
_OBJECT = "OBJ"
_NULL = "VOI"
_INTEGER, _DECIMAL, _DOUBLE = _NUMBERS = "BIG", "DEC", "DOU"
_JSON_TYPES = {
    _STRING: "string",
    _BOOLEAN: "boolean",
    _ARRAY: "array",
    _OBJECT: "object",
    _NULL: "null",
    **dict.fromkeys(_NUMBERS, "number"),
}

# Enough optional decimal places to format any double without scientific notation.
_PLAIN_DECIMAL = "0." + "#" * 340


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let ``parse_json_object`` accept duplicate keys, as JSON does, keeping the last value.

    Spark exposes this only as a session-level setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_object(text: Column) -> Column:
    """Return a map of the top-level fields, or null unless the text is exactly one JSON object.

    The parser stops after the first value. To detect trailing content, the input is wrapped in an
    array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(array: Column) -> Column:
        is_fully_parsed = F.try_variant_get(array, "$[1]", "string") == sentinel
        return F.when(
            is_fully_parsed, F.try_variant_get(array, "$[0]", _FIELD_MAP_TYPE)
        )

    return let(wrapped, unwrap)


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null'; null for a missing field."""
    return typed_literal(_JSON_TYPES, "map<string,string>")[_type_prefix(value)]


def as_string(value: Column) -> Column:
    """Return a JSON string with its escape sequences decoded."""
    return F.when(_type_prefix(value) == _STRING, value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast any JSON number to a double."""
    return F.when(_type_prefix(value).isin(*_NUMBERS), value.try_cast("double"))


def as_integer(value: Column, sql_type: str = "int") -> Column:
    """Cast a JSON integer literal to ``sql_type``, returning null on overflow."""
    return F.when(_type_prefix(value) == _INTEGER, value.try_cast(sql_type))


def as_flag_text(value: Column) -> Column:
    """Return a JSON string unchanged, or a boolean as 'true' or 'false'."""
    return F.when(_type_prefix(value).isin(_STRING, _BOOLEAN), value.cast("string"))


def as_decimal_text(value: Column) -> Column:
    """Return a JSON string unchanged, or a number as a decimal string without an exponent."""
    prefix = _type_prefix(value)
    number = value.try_cast("double")
    formatted = F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL))
    return F.when(prefix.isin(_STRING, _INTEGER, _DECIMAL), value.cast("string")).when(
        (prefix == _DOUBLE) & (F.abs(number) < math.inf), formatted
    )


def as_object_text(value: Column) -> Column:
    """Serialize a JSON object to a JSON string."""
    return F.when(_type_prefix(value) == _OBJECT, value.cast("string"))


def as_strings(value: Column) -> Column:
    """Convert a JSON array of strings, keeping nulls. Any other element type makes the result null."""
    return _convert_array(value, _STRING, lambda element: element.cast("string"))


def as_struct_array(value: Column, *field_names: str) -> Column:
    """Convert a JSON array of objects to an array of structs with the given string fields."""

    def to_struct(element: Column) -> Column:
        variants = [
            F.try_variant_get(element, f"$.{name}", "variant") for name in field_names
        ]
        fields = [
            as_string(variant).alias(name)
            for variant, name in zip(variants, field_names)
        ]
        return F.when(~F.is_variant_null(element), F.struct(*fields))

    return _convert_array(value, _OBJECT, to_struct)


def extract_scalar_text(json_text: Column, field_name: str) -> Column:
    """Extract a top-level string, boolean or number field from a JSON object as a string.

    Numbers keep their original formatting, so ``1.50`` is not normalized to ``1.5``.
    """
    quoted_json = F.regexp_replace(
        json_text, rf'("\Q{field_name}\E"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"'
    )

    def to_text(value: Column) -> Column:
        prefix = _type_prefix(value)
        return F.when(prefix.isin(_STRING, _BOOLEAN), value.cast("string")).when(
            prefix.isin(*_NUMBERS),
            parse_json_object(quoted_json)[field_name].cast("string"),
        )

    return let(parse_json_object(json_text)[field_name], to_text)


def _type_prefix(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 3)


def _convert_array(
    value: Column, element_prefix: str, convert: Callable[[Column], Column]
) -> Column:
    elements = F.try_variant_get(value, "$", "array<variant>")
    has_valid_types = F.forall(
        elements, lambda element: _type_prefix(element).isin(element_prefix, _NULL)
    )
    return F.when(has_valid_types, F.transform(elements, convert))
