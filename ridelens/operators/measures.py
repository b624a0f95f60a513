"""Headline measures computed over report rows, as dashboards show them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.exact import plain_mean, plain_sum
from ridelens.schema import TIME_OF_DAY_BANDS

# Headline cards: summary column and the decimal places of its display text.
KPI_CARDS = (
    ("total_revenue", 0),
    ("total_trips", 0),
    ("avg_fare", 2),
    ("avg_rating", 1),
    ("avg_distance", 2),
    ("total_drivers", 0),
    ("total_riders", 0),
    ("avg_duration_min", 1),
)


def kpi_table(summary: DataFrame, cards: Sequence[tuple[str, int]] = KPI_CARDS) -> DataFrame:
    """Business summary as rows of metric, value (double) and display text:
    the value rounded half-to-even with thousands separators."""
    entries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).cast("double").alias("value"),
            F.format_number(F.col(name).cast("double"), places).alias("text"),
        )
        for name, places in cards
    ]
    return summary.select(F.inline(F.array(*entries)))


def leaderboard_summary(top: DataFrame) -> DataFrame:
    """Over the leaderboard's rows: unweighted mean driver rating, number of
    drivers and mean revenue per driver, unrounded."""
    return top.agg(
        F.avg("avg_rating").alias("avg_driver_rating"),
        F.count(F.lit(1)).alias("driver_count"),
        F.avg("total_revenue").alias("avg_revenue_per_driver"),
    )


def revenue_measures(city_report: DataFrame) -> DataFrame:
    """Total revenue, mean of the per-city mean revenue (a mean of means),
    total trips and revenue per trip (0 without trips), unrounded. Sums of
    the report's values are exact, then converted to double once."""
    r = city_report.agg(
        plain_sum("total_revenue").alias("total_revenue"),
        plain_mean("avg_revenue_per_trip").alias("avg_fare"),
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("total_trips"),
    )
    per_trip = F.try_divide("total_revenue", F.col("total_trips").cast("double"))
    return r.withColumn("revenue_per_trip", F.coalesce(per_trip, F.lit(0.0)))


def flag_peak_hours(hour_report: DataFrame, threshold: int = 500) -> DataFrame:
    """Peak when an hour's trip count is strictly above the threshold."""
    return hour_report.select(
        "hour",
        "trip_count",
        F.when(F.col("trip_count") > F.lit(threshold), F.lit("Peak")).otherwise(F.lit("Off-Peak")).alias("peak_flag"),
    ).orderBy("hour")


def demand_matrix(hour_report: DataFrame, bands: Sequence[str] = TIME_OF_DAY_BANDS) -> DataFrame:
    """Trip counts with a row per hour and a column per time-of-day band;
    cells of other bands are NULL."""
    return (
        hour_report.groupBy("hour")
        .pivot("time_of_day", list(bands))
        .agg(F.sum("trip_count"))
        .select("hour", *[F.col(b).cast("long").alias(b) for b in bands])
        .orderBy("hour")
    )


def revenue_trend(month_report: DataFrame, x: str = "month", y: str = "monthly_revenue") -> DataFrame:
    """Ordinary least-squares line of y on x over the report rows; every row
    gets the slope, intercept and fitted value (NULL below two distinct x)."""
    w = Window.partitionBy()
    slope = F.regr_slope(F.col(y), F.col(x).cast("double")).over(w)
    intercept = F.regr_intercept(F.col(y), F.col(x).cast("double")).over(w)
    return (
        month_report.select(x, y, slope.alias("slope"), intercept.alias("intercept"))
        .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x))
        .orderBy(x)
    )

