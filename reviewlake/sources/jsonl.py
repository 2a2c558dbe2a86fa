"""Read and write JSON Lines files, with strict validation on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.sources.storage import GZIPPED

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unreadable"}


def read_jsonl(
    spark: SparkSession, path: str, schema: schemas.Schema | None = None
) -> DataFrame:
    """Read one row per line, failing unless each line is a single JSON object matching the schema.

    If no schema is given, an extra pass infers it from the union of all keys.

    Spark's JSON reader skips empty lines, explodes arrays and ignores trailing text. To reject
    these cases, each line is parsed inside a JSON envelope that ends with the line's hash.
    """
    if schema:
        record_ddl = schemas.to_ddl(schema)
    else:
        record_ddl = spark.read.json(path, mode="FAILFAST").schema.toDDL()
    line = F.col("value")
    line_hash = F.xxhash64(line)
    envelope = F.concat(
        F.lit('{"record":'),
        line,
        F.lit(',"end":'),
        line_hash.cast("string"),
        F.lit("}"),
    )
    envelope_ddl = f"record struct<{record_ddl}>, `end` bigint, unreadable string"
    parsed_df = spark.read.text(path).select(
        line,
        "_metadata.file_path",
        F.from_json(envelope, envelope_ddl, _OPTIONS).alias("parsed"),
    )
    is_valid = (
        F.col("parsed.unreadable").isNull()
        & F.col("parsed.record").isNotNull()
        & (F.col("parsed.end") == line_hash)
    )
    parse_error = F.raise_error(
        F.format_string("Malformed line in %s: %s", "file_path", line)
    )
    record = F.when(is_valid, F.col("parsed.record")).otherwise(parse_error)
    # The inline generator forces validation once per line, even if all columns are pruned later.
    return parsed_df.select(F.inline(F.array(record)))


def is_field_missing(spark: SparkSession, path: str, name: str) -> bool:
    """Return True if the input has lines but none has this top-level field. Stops at any match."""
    lines = spark.read.text(path)
    lines_with_field = lines.where(F.array_contains(F.json_object_keys("value"), name))
    return lines_with_field.isEmpty() and not lines.isEmpty()


def write_jsonl(df: DataFrame, path: str, *, compress: bool = False) -> None:
    """Write one JSON object per row to a new directory, including null fields."""
    df.write.options(**(GZIPPED if compress else {})).json(path, ignoreNullFields=False)
