"""The trip generator's properties, SQL views and the raw-trips pipeline."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from ridelens.operators import curate as C
from ridelens.sources.synthetic import GENERATED_CITIES, PAYMENT_TYPES, generate_trips
from ridelens.sources.views import query_trips
from tests.helpers import multiset, rows_of


def test_generator_is_deterministic_under_any_partitioning(spark):
    a = generate_trips(spark, 3000, seed=7, partitions=1)
    b = generate_trips(spark, 3000, seed=7, partitions=13)
    assert multiset(rows_of(a)) == multiset(rows_of(b))
    c = generate_trips(spark, 3000, seed=8, partitions=3)
    assert multiset(rows_of(a)) != multiset(rows_of(c))


def test_generator_ranges_and_identities(spark):
    pdf = generate_trips(spark, 20000, seed=42).toPandas()
    assert pdf["trip_id"].iloc[0] == "TRP00000001" and pdf["trip_id"].is_unique
    assert set(pdf["city"]) <= set(GENERATED_CITIES) and set(pdf["payment_type"]) <= set(PAYMENT_TYPES)
    assert pdf["distance_km"].min() >= 1.0
    assert pdf["num_passengers"].between(1, 6).all() and pdf["rate_code"].between(1, 6).all()
    assert abs((pdf["num_passengers"] == 1).mean() - 0.5) < 0.02
    assert abs((pdf["rate_code"] == 1).mean() - 0.6) < 0.02
    assert abs(pdf["rating"].isna().mean() - 0.1) < 0.01
    assert abs((pdf["driver_tip"] > 0).mean() - 0.7) < 0.02
    total = (pdf["fare_amount"] + pdf["driver_tip"] + pdf["toll_amt"] + pdf["mta_tax"]).round(2)
    assert (abs(total - pdf["total_amount"]) < 0.011).all()
    pick = [dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") for t in pdf["pickup_time"]]
    drop = [dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") for t in pdf["drop_time"]]
    assert min(pick).year == 2024 and max(pick) < dt.datetime(2025, 1, 1)
    assert all((d - p).total_seconds() >= 8 * 60 for p, d in zip(pick, drop))


def test_generated_trips_are_all_valid(spark):
    raw = generate_trips(spark, 5000)
    assert C.curate_trips(raw).count() == 5000


def test_query_trips(spark):
    trips = C.curate_trips(generate_trips(spark, 1000))
    got = query_trips(trips, "SELECT city, count(*) AS n FROM trips GROUP BY city").collect()
    assert sum(r.n for r in got) == 1000
    assert not spark.catalog.tableExists("trips")


def test_query_trips_leaves_the_session_s_views(spark):
    spark.range(3).createOrReplaceTempView("trips")
    answer = query_trips(C.curate_trips(generate_trips(spark, 10)), "SELECT * FROM trips")
    assert spark.table("trips").count() == 3
    with pytest.raises(AnalysisException):
        query_trips(spark.range(1), "SELECT nothing FROM trips")
    assert spark.table("trips").count() == 3
    spark.catalog.dropTempView("trips")
    assert answer.count() == 10
