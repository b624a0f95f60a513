"""Fares that a trip should cost, learnt from earlier trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stretches of distance, each with the same number of earlier trips.
STRETCHES = 32


def _stretch(bounds: Column, km: str = "distance_km") -> Column:
    """How many of `bounds` a distance reaches."""
    return F.size(F.filter(bounds, lambda bound: bound <= F.col(km)))


def fare_curve(trips: DataFrame) -> DataFrame:
    """One row, `knots`: an array of (km, fare) in order of distance, the median
    distance and fare of the trips in each stretch of distance. Medians keep absurd
    distances and fares from bending the curve. Without trips it is empty."""
    finite = trips.where((F.col("distance_km") < float("inf")) & (F.col("fare_amount") < float("inf")))
    shares = [i / STRETCHES for i in range(1, STRETCHES)]
    bounds = finite.agg(F.percentile_approx("distance_km", shares).alias("bounds")).scalar()
    placed = finite.select("distance_km", "fare_amount", bounds.alias("bounds"))
    medians = placed.groupBy(_stretch(F.col("bounds")).alias("stretch")).agg(
        F.percentile_approx("distance_km", 0.5).alias("km"), F.percentile_approx("fare_amount", 0.5).alias("fare")
    )
    return medians.agg(F.array_sort(F.collect_list(F.struct("km", "fare"))).alias("knots"))


def fare_check(trips: DataFrame, start: str) -> DataFrame:
    """Each trip picked up at or after `start` (a date) with its fare and the fare
    to expect for its distance, learnt from the trips before.

    `trips` are curated trips with an arrival_no. Between two knots of the
    `fare_curve` the expected fare lies on the line through them. A shorter trip
    than any knot has the fare of the first, and a longer one the last knot's fare
    per km. What a trip was charged has no influence on what is expected of it.
    Without earlier trips there are no rows.
    """
    begin = F.lit(start).cast("date").cast("timestamp_ntz")
    curve = fare_curve(trips.where(F.col("pickup_time") < begin))
    new = trips.where(F.col("pickup_time") >= begin).select("arrival_no", "trip_id", "distance_km", "fare_amount", curve.scalar().alias("knots"))
    reached = new.where(F.size("knots") > 0).withColumn("reached", _stretch(F.transform("knots", lambda knot: knot["km"])))
    ends = reached.withColumns({"low": F.get("knots", F.col("reached") - 1), "high": F.get("knots", "reached")})
    km = F.col("distance_km")
    along = (km - F.col("low.km")) / (F.col("high.km") - F.col("low.km"))
    expected = (
        F.when(F.col("low").isNull(), F.col("high.fare"))
        .when(F.col("high").isNull(), F.col("low.fare") * (km / F.col("low.km")))
        .otherwise(F.col("low.fare") + along * (F.col("high.fare") - F.col("low.fare")))
    )
    return ends.select("arrival_no", "trip_id", "distance_km", "fare_amount", expected.alias("expected_fare"))
