"""SQL over curated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_trips(trips: DataFrame, sql: str, view: str = "trips") -> DataFrame:
    """Answer `sql`, any query over `trips` as a table named `view`. Unknown
    tables and columns are errors. A view of that name that the session already has
    is as before afterwards."""
    spark = trips.sparkSession
    known = spark.catalog.tableExists(view) and spark.catalog.getTable(view).isTemporary
    before = spark.table(view) if known else None
    trips.createOrReplaceTempView(view)
    try:
        # The answer's plan holds the trips themselves, not the view's name.
        return spark.sql(sql)
    finally:
        if before is None:
            spark.catalog.dropTempView(view)
        else:
            before.createOrReplaceTempView(view)
