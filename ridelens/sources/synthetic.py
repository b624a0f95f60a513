"""Reproducible synthetic raw trips, generated in parallel.

Every value is drawn from a uniform number derived by hashing (seed, column,
row id), so a row's values depend only on its id: any partitioning, any
number of tasks and any rerun give the same rows. Distributions follow the
service's trip profile: exponential distances, fares linear in distance,
weighted passenger counts and tariffs, optional tips and tolls, and 10% of
ratings missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.schema import RAW_COLUMNS

# Cities of the generated service area.
GENERATED_CITIES = ("Mumbai", "Delhi", "Bangalore", "Hyderabad", "Chennai", "Kolkata", "Pune", "Ahmedabad")
# Payment types offered.
PAYMENT_TYPES = ("Credit Card", "Cash", "UPI", "Wallet", "Free Ride")
# Relative weights of 1..6 passengers and of rate codes 1..6.
PASSENGER_WEIGHTS = (50, 25, 15, 7, 2, 1)
RATE_CODE_WEIGHTS = (60, 15, 10, 8, 5, 2)

_TWO_POW_53 = float(2**53)


def uniform(seed: int, name: str, row_id: Column) -> Column:
    """A uniform number in [0, 1) determined by (seed, name, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), row_id)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def _int_between(u: Column, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def _weighted(u: Column, weights: Sequence[int]) -> Column:
    total = float(sum(weights))
    expr, acc = None, 0
    for value, w in enumerate(weights[:-1], start=1):
        acc += w
        cond = u < F.lit(acc / total)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(len(weights))).cast("int")


def _pick(u: Column, values: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _int_between(u, 1, len(values)))


def generate_trips(spark: SparkSession, n: int = 10000, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """n raw trips with ids TRP00000001 upward, times as text."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    i = F.col("id")

    def u(name: str) -> Column:
        return uniform(seed, name, i)

    distance = F.round(F.lit(1.0) - F.lit(8.0) * F.log1p(-u("distance")), 2)
    pickup = F.timestamp_add(
        "MINUTE",
        _int_between(u("minute"), 0, 59),
        F.timestamp_add(
            "HOUR",
            _int_between(u("hour"), 0, 23),
            F.timestamp_add("DAY", _int_between(u("day"), 0, 365), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")),
        ),
    )
    fare = F.round(F.lit(40.0) + F.lit(12.0) * F.col("distance_km") + (u("fare") * F.lit(50.0) - F.lit(20.0)), 2)
    tip = F.when(u("has_tip") < F.lit(0.7), F.round(u("tip") * F.lit(0.15) * F.col("fare_amount"), 2)).otherwise(F.lit(0.0))
    toll = F.when(u("has_toll") < F.lit(0.3), F.round(F.lit(10.0) + u("toll") * F.lit(40.0), 2)).otherwise(F.lit(0.0))
    minutes = F.floor(F.lit(3.0) * F.col("distance_km") + F.lit(5.0) + u("ride") * F.lit(10.0)).cast("int")
    trips = (
        ids.select(
            i,
            F.format_string("TRP%08d", i + F.lit(1)).alias("trip_id"),
            F.format_string("DRV%06d", _int_between(u("driver"), 1, 2000)).alias("driver_id"),
            F.format_string("RDR%06d", _int_between(u("rider"), 1, 5000)).alias("rider_id"),
            _int_between(u("vendor"), 1, 2).alias("vendor_id"),
            _pick(u("city"), GENERATED_CITIES).alias("city"),
            _int_between(u("pickup_loc"), 1, 100).alias("pickup_loc"),
            _int_between(u("drop_loc"), 1, 100).alias("drop_loc"),
            distance.alias("distance_km"),
            pickup.alias("pickup_ts"),
            _weighted(u("passengers"), PASSENGER_WEIGHTS).alias("num_passengers"),
            _weighted(u("rate_code"), RATE_CODE_WEIGHTS).alias("rate_code"),
            _pick(u("payment"), PAYMENT_TYPES).alias("payment_type"),
            F.when(u("has_rating") < F.lit(0.9), F.round(F.lit(3.0) + u("rating") * F.lit(2.0), 1)).alias("rating"),
            F.when(u("stored") < F.lit(0.95), F.lit("Y")).otherwise(F.lit("N")).alias("stored_flag"),
        )
        .withColumn("drop_ts", F.timestamp_add("MINUTE", minutes, F.col("pickup_ts")))
        .withColumn("fare_amount", fare)
        .withColumn("driver_tip", tip)
        .withColumn("toll_amt", toll)
        .withColumn("mta_tax", F.round(F.lit(0.05) * F.col("fare_amount"), 2))
        .withColumn(
            "total_amount",
            F.round(F.col("fare_amount") + F.col("driver_tip") + F.col("toll_amt") + F.col("mta_tax"), 2),
        )
        # A zone-less timestamp cast to text is yyyy-MM-dd HH:mm:ss as
        # written; formatting functions would pass it through the session
        # time zone and move times inside a daylight-saving gap.
        .withColumn("pickup_time", F.col("pickup_ts").cast("string"))
        .withColumn("drop_time", F.col("drop_ts").cast("string"))
    )
    return trips.select(*RAW_COLUMNS)
