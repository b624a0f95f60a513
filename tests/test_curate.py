import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridelens.operators import curate as C
from tests.helpers import trips


def test_parse_times_strict(spark):
    texts = [
        "2024-05-10 10:15:00",
        "2024-05-10 10:15:37",
        "not a time",
        "2024-02-30 10:15:00",
        "2024-13-01 00:00:00",
        "",
        "NULL",
        "05-06-2024 17:20:00",
        "2024/03/05 08:40",
        "24:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        " 2024-01-01 10:00:00",
        None,
        "2024-02-29 23:59:59",
    ]
    df = trips(spark, *[{"pickup_time": t} for t in texts])
    got = [r.pickup_time for r in C.parse_times(df).orderBy("trip_id").collect()]
    assert got == [
        dt.datetime(2024, 5, 10, 10, 15),
        dt.datetime(2024, 5, 10, 10, 15, 37),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2024, 2, 29, 23, 59, 59),
    ]
    assert dict(C.parse_times(df).dtypes)["pickup_time"] == "timestamp_ntz"


def test_parse_times_passes_timestamps_through(spark):
    df = C.parse_times(trips(spark, {}))
    assert C.parse_times(df).collect() == df.collect()


def test_calendar_parts(spark):
    df = trips(spark, {"pickup_time": "2024-01-07 05:00:00"}, {"pickup_time": "2024-02-29 23:10:00"}, {"pickup_time": "x"})
    rows = C.add_calendar_parts(C.parse_times(df)).orderBy("trip_id").collect()
    assert rows[0].pickup_dayofweek == 1 and rows[0].pickup_hour == 5
    assert (rows[1].pickup_year, rows[1].pickup_month, rows[1].pickup_day, rows[1].pickup_dayofweek) == (2024, 2, 29, 5)
    assert rows[2].pickup_year is None and rows[2].pickup_dayofweek is None


def test_duration_minutes(spark):
    df = trips(
        spark,
        {"pickup_time": "2024-05-10 23:50:00", "drop_time": "2024-05-11 00:10:30"},
        {"pickup_time": "2024-05-10 10:00:00", "drop_time": "2024-05-10 09:30:00"},
        # Across the daylight-saving change of the session zone.
        {"pickup_time": "2024-03-10 01:50:00", "drop_time": "2024-03-10 03:10:00"},
        {"drop_time": None},
    )
    got = [r.trip_duration_minutes for r in C.add_duration(C.parse_times(df)).orderBy("trip_id").collect()]
    assert got == [20.5, -30.0, 80.0, None]


def test_fare_per_km(spark):
    df = trips(
        spark,
        {"fare_amount": 100.0, "distance_km": 3.0},
        {"fare_amount": 100.0, "distance_km": 0.0},
        {"fare_amount": 100.0, "distance_km": None},
        {"fare_amount": 2.01, "distance_km": 2.0},
        {"fare_amount": 100.0, "distance_km": -4.0},
        {"fare_amount": None, "distance_km": 4.0},
        {"fare_amount": -2.01, "distance_km": 2.0},
        {"fare_amount": 0.01, "distance_km": 10.0},
    )
    got = [r.fare_per_km for r in C.add_fare_per_km(df).orderBy("trip_id").collect()]
    assert got == [33.33, 0.0, 0.0, 1.01, 0.0, None, -1.01, 0.0]


def test_distance_bands(spark):
    values = [5.0, 5.01, 15.0, 15.01, 30.0, 30.01, None, float("nan"), 0.0, -3.0]
    df = trips(spark, *[{"distance_km": v} for v in values])
    got = [r.distance_category for r in C.add_distance_category(df).orderBy("trip_id").collect()]
    assert got == ["Short", "Medium", "Medium", "Long", "Long", "Very Long", "Very Long", "Very Long", "Short", "Short"]


def test_time_of_day_bands(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21, 0]
    df = trips(spark, *[{"pickup_time": f"2024-05-10 {h:02d}:00:00"} for h in hours], {"pickup_time": None})
    got = [r.time_of_day for r in C.add_time_of_day(C.parse_times(df)).orderBy("trip_id").collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night", "Night"]


def test_impute_rating_half_up(spark):
    df = trips(spark, {"rating": 4.0}, {"rating": 4.5}, {"rating": None})
    got = [r.rating_filled for r in C.impute_rating(df).orderBy("trip_id").collect()]
    assert got == [4.0, 4.5, 4.3]


def test_impute_rating_all_null(spark):
    df = trips(spark, {"rating": None}, {"rating": None})
    assert [r.rating_filled for r in C.impute_rating(df).collect()] == [None, None]


def test_curate_mean_taken_before_filter(spark):
    df = trips(spark, {"rating": 5.0}, {"rating": None}, {"rating": 3.0, "fare_amount": 0.0})
    rows = C.curate_trips(df).orderBy("trip_id").collect()
    assert [r.rating_filled for r in rows] == [5.0, 4.0]
    assert len(rows[0]) == 30


@pytest.mark.parametrize(
    "change",
    [
        {"fare_amount": 0.0},
        {"fare_amount": -1.0},
        {"fare_amount": None},
        {"fare_amount": float("nan")},
        {"distance_km": 0.0},
        {"distance_km": float("nan")},
        {"total_amount": None},
        {"total_amount": -5.0},
        {"drop_time": "2024-05-10 10:00:00"},
        {"pickup_time": "not a time"},
    ],
)
def test_invalid_rows_dropped_and_rejected(spark, change):
    df = C.add_duration(C.parse_times(trips(spark, change)))
    assert C.keep_valid_trips(df).count() == 0
    rejected = C.rejected_trips(df).collect()
    assert len(rejected) == 1 and len(rejected[0].failed_checks) >= 1


def test_rejected_lists_checks_in_order(spark):
    df = C.add_duration(
        C.parse_times(trips(spark, {"fare_amount": float("nan"), "total_amount": 0.0, "drop_time": None}))
    )
    assert C.rejected_trips(df).collect()[0].failed_checks == ["fare_amount", "total_amount", "trip_duration_minutes"]


def test_keep_and_reject_partition_the_input(spark, odd_dir):
    from ridelens.sources.tables import read_raw_trips

    df = C.add_duration(C.parse_times(read_raw_trips(spark, odd_dir)))
    assert C.keep_valid_trips(df).count() + C.rejected_trips(df).count() == df.count()


def test_duplicates_kept(spark):
    df = trips(spark, {}, {})
    df = df.withColumn("trip_id", F.lit("TRP1"))
    assert C.curate_trips(df).count() == 2


def test_labels(spark):
    df = trips(spark, {"rate_code": 1, "vendor_id": 2}, {"rate_code": 7, "vendor_id": 3}, {"rate_code": None, "vendor_id": None})
    rows = C.label_vendors(C.label_rate_codes(df)).orderBy("trip_id").collect()
    assert [(r.rate_type, r.vendor_name) for r in rows] == [
        ("Standard", "DataCollectors Inc."),
        (None, None),
        (None, None),
    ]


def test_non_ascii_and_spaces_unchanged(spark):
    df = trips(spark, {"city": " Lumière Ridge "}, {"city": "KESTREL BAY"})
    assert sorted(r.city for r in C.curate_trips(df).collect()) == [" Lumière Ridge ", "KESTREL BAY"]


def test_nan_rating_is_not_averaged(spark):
    df = trips(spark, {"rating": 4.0}, {"rating": None})
    got = C.impute_rating(df).orderBy("trip_id").collect()
    assert not math.isnan(got[1].rating_filled)
