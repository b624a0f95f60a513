"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.schema import RAW_FIELDS


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def read_raw_trips(spark: SparkSession, root: str, name: str = "trip_records") -> DataFrame:
    """Raw trips in their declared column order and types."""
    df = read_table(spark, root, name)
    return conform_raw(df)


def conform_raw(df: DataFrame) -> DataFrame:
    """Project a trips table onto the 20 raw columns with declared types;
    time columns keep their type (text or timestamp)."""
    types = dict(df.dtypes)
    cols = []
    for name, dtype in RAW_FIELDS:
        if name in ("pickup_time", "drop_time") and types.get(name, "string") != "string":
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)
