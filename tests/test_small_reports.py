"""Answers and report variants over six made-up trips, worked out by hand."""

import pytest

from ridelens.plans import jobs
from tests.helpers import rows_of, trips


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))

    def trip(city, day, hour, total, km=8.0, pay="Cash", driver="D1"):
        return {
            "city": city, "total_amount": total, "distance_km": km, "payment_type": pay, "driver_id": driver,
            "pickup_time": f"2024-{day} {hour}:00:00", "drop_time": f"2024-{day} {hour}:30:00",
        }

    trips(
        spark,
        trip("Oakhollow", "03-01", "08", 100.0),
        trip("Oakhollow", "03-31", "08", 50.5, pay="UPI", driver="D2"),
        trip("Oakhollow", "04-01", "09", 10.0),
        trip("Kestrel Bay", "03-15", "08", 300.0),
        trip("Kestrel Bay", "03-15", "20", 40.0, km=2.0),
        trip(None, "03-15", "20", 1.0, pay="Card"),
    ).write.parquet(f"{folder}/trip_records.parquet")
    return folder


def test_best_of(spark, root):
    assert rows_of(jobs.best_city(spark, root)) == [("Kestrel Bay", 340.0)]
    assert rows_of(jobs.best_hour(spark, root)) == [(8, 3, 450.5)]
    assert rows_of(jobs.best_payment_type(spark, root)) == [("Cash", 4, 66.67)]


def test_shares(spark, root):
    assert rows_of(jobs.city_trip_share(spark, root)) == [("Kestrel Bay", 2, 33.33), ("Oakhollow", 3, 50.0), (None, 1, 16.67)]
    assert rows_of(jobs.distance_band_share(spark, root)) == [("Short", 1, 16.67), ("Medium", 5, 83.33)]


def test_hours_of_each_city(spark, root):
    assert rows_of(jobs.per_city_peak_hours(spark, root)) == [
        ("Kestrel Bay", 8, 1, 300.0, 300.0, "Morning"),
        ("Kestrel Bay", 20, 1, 40.0, 40.0, "Evening"),
        ("Oakhollow", 8, 2, 150.5, 75.25, "Morning"),
        ("Oakhollow", 9, 1, 10.0, 10.0, "Morning"),
        (None, 20, 1, 1.0, 1.0, "Evening"),
    ]


def test_slice_of_march(spark, root):
    assert rows_of(jobs.sliced_city_revenue(spark, root)) == [
        ("Kestrel Bay", 1, 300.0, 300.0, 8.0, 8.0), ("Oakhollow", 2, 150.5, 75.25, 8.0, 16.0)
    ]
    assert rows_of(jobs.sliced_business_summary(spark, root)) == [(3, 2, 2, 1, 450.5, 150.17, 8.0, 30.0, 4.0)]
