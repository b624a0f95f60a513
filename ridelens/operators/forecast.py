"""Demand of the coming week, from the hours of the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.times import seconds_between

WEEK = 168
#: What each week counts against the one after it: half after four weeks.
FADING = 0.5 ** (1 / 4)
#: Trips that the average over the days of the week counts for, beside those of the hour itself.
PRIOR_TRIPS = 2.0
#: Trips that hold the latest week's level near the usual one.
LEVEL_TRIPS = 50.0


def demand_forecast(trips: DataFrame, start: str) -> DataFrame:
    """Expected trips of every city in each hour of the seven days from `start`
    (a date), learnt from trips picked up before it.

    An hour's forecast is the mean of the same weekday and hour in earlier
    weeks, recent ones counting more. Where trips are few it leans on the same
    hour of all weekdays. It then follows the level of the latest week. Trips
    without a city are left out; without any history there are no rows.
    """
    begin = F.lit(start).cast("date").cast("timestamp_ntz")
    past = trips.where((F.col("pickup_time") < begin) & F.col("city").isNotNull())
    hours = F.floor(seconds_between(begin, "pickup_time") / 3600)
    counts = past.groupBy("city", F.pmod(hours, F.lit(WEEK)).cast("int").alias("hour"), (-F.floor(hours / WEEK)).alias("ago")).agg(F.count(F.lit(1)).alias("n"))
    # From here on there are at most a week's hours for each city and week.
    weighted = counts.groupBy("city", "hour").agg(
        F.sum(F.col("n") * F.pow(F.lit(FADING), F.col("ago") - 1)).alias("n"),
        F.sum(F.when(F.col("ago") == 1, F.col("n"))).alias("latest"),
        F.max("ago").alias("weeks"),
    )
    cities = weighted.groupBy("city").agg(F.sum("n").alias("all"), F.coalesce(F.sum("latest"), F.lit(0)).alias("latest"), F.max("weeks").alias("weeks"))
    every_hour = cities.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))))
    known = every_hour.join(weighted.select("city", "hour", "n"), ["city", "hour"], "left").fillna(0.0, ["n"])
    weight = (1 - F.pow(F.lit(FADING), "weeks")) / (1 - FADING)
    usual = F.avg("n").over(Window.partitionBy("city", F.col("hour") % 24)) / weight
    mean = F.when(usual > 0, (F.col("n") + PRIOR_TRIPS) / (weight + PRIOR_TRIPS / usual)).otherwise(0.0)
    level = (F.col("latest") + LEVEL_TRIPS) / (F.col("all") / weight + LEVEL_TRIPS)
    hour = begin + F.make_dt_interval(F.lit(0), F.col("hour"))
    return known.select("city", hour.alias("forecast_hour"), (mean * level).alias("predicted_trips"))
