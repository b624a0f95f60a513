"""Headed CSV files of raw trips.

The options make a write and a read inverse to each other: quotes are
escaped by doubling, leading and trailing spaces are kept, NULL is an
unquoted empty field and an empty string a quoted one, doubles are written
in a form that reads back to the same value, and NaN is `NaN`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelens.schema import RAW_SCHEMA

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    "encoding": "UTF-8",
}


def write_trips_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write trips as headed CSV part files under `path`."""
    (
        df.write.mode(mode)
        .options(**_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_trips_csv(
    spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA, infer: bool = False
) -> DataFrame:
    """Read headed trip CSV with a declared schema (or, on request, inferred
    types, which costs an extra pass over the files)."""
    reader = (
        spark.read.options(**_OPTIONS)
        # The parser gives an unquoted empty field the null marker and a
        # quoted one the empty value; a marker that text never holds keeps
        # NULL and empty text apart.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
    )
    reader = reader.option("inferSchema", "true") if infer else reader.schema(schema)
    return reader.csv(path)


def export_raw_trips_csv(df: DataFrame, path: str) -> DataFrame:
    """Write raw trips as CSV to `path`, replacing earlier output, and
    return them as read back with the declared schema."""
    write_trips_csv(df, path)
    return read_trips_csv(df.sparkSession, path)
