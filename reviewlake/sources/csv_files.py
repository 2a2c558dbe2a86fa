"""Read and write RFC 4180 CSV, preserving review text and encoding nested columns as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from reviewlake.sources.storage import GZIPPED, writing_to

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator stops the parser from rewriting CRLF inside quoted text.
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so keep files small.
ROWS_PER_FILE = 100_000


def write_csv(
    df: DataFrame, path: str, *, replace: bool = False, compress: bool = False
) -> None:
    """Write CSV files with headers to a directory. Nulls and empty strings become empty fields."""
    serialized_df = df.withColumns(
        {field.name: F.to_json(field.name) for field in df.schema if _is_nested(field)}
    )
    writer = serialized_df.write.mode("append").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    with writing_to(path, df, replace) as output_dir:
        writer.options(**_CSV_OPTIONS, **(GZIPPED if compress else {})).csv(
            output_dir, emptyValue=""
        )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with its original types. An invalid header or row fails the job."""
    nested_types = {field.name: field.dataType for field in schema if _is_nested(field)}
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_types else f.dataType)
            for f in schema
        ]
    )
    serialized_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, csv_schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return serialized_df.withColumns(
        {
            name: F.from_json(name, dtype, {"mode": "FAILFAST"})
            for name, dtype in nested_types.items()
        }
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))
