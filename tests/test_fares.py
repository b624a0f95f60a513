"""Expected fares, against the plain estimate from each distance band's fare per km."""

import math
from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from ridelens.operators.curate import curate_trips
from ridelens.operators.fares import fare_check, fare_curve
from tests.helpers import trips


def numbered(spark, *changes):
    return curate_trips(trips(spark, *changes)).withColumn("arrival_no", F.substring("trip_id", 4, 20).cast("long"))


def test_line_between_knots(spark):
    past = [{"distance_km": float(km), "fare_amount": 50.0 + 10 * km} for km in range(1, 101)]
    odd = [{"distance_km": 50.0, "fare_amount": float("inf")}, {"distance_km": float("inf")}]
    new = [{"distance_km": km, "fare_amount": 1.0, "pickup_time": "2024-12-01 00:00:00", "drop_time": "2024-12-01 00:10:00"} for km in (0.1, 42.5, 1000.0)]
    df = numbered(spark, *past, *odd, *new)
    knots = fare_curve(df.where("pickup_time < '2024-12-01'")).first().knots
    assert [tuple(k) for k in knots] == sorted((k.km, 50 + 10 * k.km) for k in knots)
    short, between, long = [r.expected_fare for r in fare_check(df, "2024-12-01").orderBy("distance_km").collect()]
    assert short == knots[0].fare
    assert between == pytest.approx(475.0)
    assert long == pytest.approx(1000 * knots[-1].fare / knots[-1].km)


def test_own_charge_has_no_influence_and_no_past_gives_no_rows(spark):
    late = {"pickup_time": "2024-12-05 10:00:00", "drop_time": "2024-12-05 10:30:00"}
    cheap, dear = [numbered(spark, {}, {**late, "fare_amount": fare, "total_amount": fare}) for fare in (1.0, 9999.0)]
    assert fare_check(cheap, "2024-12-01").first().expected_fare == fare_check(dear, "2024-12-01").first().expected_fare == 100.0
    assert fare_check(numbered(spark, late), "2024-12-01").count() == 0
