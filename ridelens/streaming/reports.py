"""Running versions of four reports, fed by a stream of raw trips.

`start_running_report` curates the incoming raw trips row by row and keeps the
report's totals. Each `read_*` function turns the totals so far into the report,
with the batch report's columns, rounding and order. Missing ratings are filled
with a given value (None leaves them NULL), since the mean of all ratings
is not known while trips are still arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.operators.curate import curate_with_rating, hour_band
from ridelens.operators.ordering import top_k
from ridelens.streaming.totals import running_measures, start_running_totals

# Group columns and distinct-counted columns of each running report.
RUNNING_REPORTS = {
    "city_revenue": (["city"], []),
    "hourly_demand": (["pickup_hour"], []),
    "monthly_trends": (["pickup_month"], ["driver_id", "rider_id"]),
    "business_summary": ([], ["city", "driver_id", "rider_id"]),
}


def start_running_report(
    raw_stream: DataFrame,
    report: str,
    sink: str,
    checkpoint: str,
    fallback_rating: float | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the totals of `report` over a stream of raw trips."""
    keys, distinct = RUNNING_REPORTS[report]
    curated = curate_with_rating(raw_stream, fallback_rating)
    return start_running_totals(curated, keys, distinct, sink, checkpoint, available_now, processing_time)


def read_city_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """City revenue report from the running totals."""
    m = running_measures(spark, sink, ["city"])
    report = m.select(
        "city",
        "trip_count",
        F.col("revenue").alias("total_revenue"),
        F.col("mean_total").alias("avg_revenue_per_trip"),
        F.col("mean_km").alias("avg_distance_km"),
        F.col("total_km").alias("total_distance_km"),
    )
    return top_k(report, "total_revenue", tie_break=["city"])


def read_hourly_demand(spark: SparkSession, sink: str) -> DataFrame:
    """Peak-hours report from the running totals."""
    m = running_measures(spark, sink, ["pickup_hour"])
    return m.select(
        F.col("pickup_hour").alias("hour"),
        "trip_count",
        F.col("revenue").alias("hourly_revenue"),
        F.col("mean_total").alias("avg_fare"),
        hour_band("pickup_hour").alias("time_of_day"),
    ).orderBy(F.asc_nulls_last("hour"))


def read_monthly_trends(spark: SparkSession, sink: str) -> DataFrame:
    """Monthly trends report, with exact distinct counts, from the totals."""
    keys, distinct = RUNNING_REPORTS["monthly_trends"]
    m = running_measures(spark, sink, keys, distinct)
    return m.select(
        F.col("pickup_month").alias("month"),
        "trip_count",
        F.col("revenue").alias("monthly_revenue"),
        F.col("mean_total").alias("avg_fare"),
        F.col("distinct_driver_id").alias("active_drivers"),
        F.col("distinct_rider_id").alias("active_riders"),
    ).orderBy(F.asc_nulls_last("month"))


def read_business_summary(spark: SparkSession, sink: str) -> DataFrame:
    """One-row business summary from the running totals."""
    keys, distinct = RUNNING_REPORTS["business_summary"]
    m = running_measures(spark, sink, keys, distinct)
    return m.select(
        F.col("trip_count").alias("total_trips"),
        F.col("distinct_city").alias("cities_covered"),
        F.col("distinct_driver_id").alias("total_drivers"),
        F.col("distinct_rider_id").alias("total_riders"),
        F.col("revenue").alias("total_revenue"),
        F.col("mean_total").alias("avg_fare"),
        F.col("mean_km").alias("avg_distance"),
        F.col("mean_minutes").alias("avg_duration_min"),
        F.col("mean_rating").alias("avg_rating"),
    )


READERS = {
    "city_revenue": read_city_revenue,
    "hourly_demand": read_hourly_demand,
    "monthly_trends": read_monthly_trends,
    "business_summary": read_business_summary,
}
