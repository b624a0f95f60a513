"""Invariants that tie the reports together, and report edge cases."""

import pytest
from pyspark.sql import functions as F

from ridelens.operators import curate as C
from ridelens.operators import reports as R
from ridelens.plans import jobs
from tests.helpers import trips


@pytest.fixture(scope="module")
def curated(spark, odd_dir):
    return C.curate_trips(jobs.raw_trips(spark, odd_dir)).cache()


BREAKDOWNS = {
    "city_revenue_analysis": ("trip_count", "total_revenue"),
    "peak_hours_analysis": ("trip_count", "hourly_revenue"),
    "payment_type_analysis": ("trip_count", "total_revenue"),
    "distance_category_analysis": ("trip_count", "total_revenue"),
    "time_of_day_analysis": ("trip_count", "total_revenue"),
    "rate_code_analysis": ("trip_count", "total_revenue"),
    "monthly_trends": ("trip_count", "monthly_revenue"),
    "vendor_comparison": ("trip_count", "total_revenue"),
}


@pytest.mark.parametrize("name", sorted(BREAKDOWNS))
def test_breakdowns_add_up_to_summary(curated, name):
    summary = R.business_summary(curated).collect()[0]
    trips_col, revenue_col = BREAKDOWNS[name]
    rows = R.REPORTS[name](curated).collect()
    assert sum(r[trips_col] for r in rows) == summary.total_trips
    assert round(sum(r[revenue_col] for r in rows), 2) == summary.total_revenue


def test_percentages_sum_near_100(curated):
    rows = R.payment_type_analysis(curated).collect()
    assert abs(sum(r.percentage for r in rows) - 100) < 0.01 * len(rows)


def test_empty_input(spark):
    empty = C.curate_trips(trips(spark, {"fare_amount": 0.0}))
    assert R.city_revenue_analysis(empty).count() == 0
    row = R.business_summary(empty).collect()[0]
    assert (row.total_trips, row.cities_covered, row.total_drivers, row.total_riders) == (0, 0, 0, 0)
    assert row.total_revenue is None and row.avg_fare is None and row.avg_rating is None


def test_top_drivers_ties_by_id(spark):
    rows = [{"driver_id": f"DRV{i:08d}", "total_amount": 50.0} for i in range(21, 0, -1)]
    top = R.top_drivers(C.curate_trips(trips(spark, *rows))).collect()
    assert [r.driver_id for r in top] == [f"DRV{i:08d}" for i in range(1, 21)]


def test_null_driver_sorts_last_among_ties(spark):
    top = R.top_drivers(C.curate_trips(trips(spark, {"driver_id": None}, {"driver_id": "DRV1"}))).collect()
    assert [r.driver_id for r in top] == ["DRV1", None]


def test_month_merges_years(spark):
    df = trips(
        spark,
        {"pickup_time": "2023-01-05 10:00:00", "drop_time": "2023-01-05 10:20:00"},
        {"pickup_time": "2024-01-05 10:00:00", "drop_time": "2024-01-05 10:20:00"},
    )
    rows = R.monthly_trends(C.curate_trips(df)).collect()
    assert [(r.month, r.trip_count, r.active_drivers) for r in rows] == [(1, 2, 1)]


def test_avg_fare_differs_by_report(spark):
    df = C.curate_trips(trips(spark, {"fare_amount": 100.0, "total_amount": 130.0}))
    assert R.distance_category_analysis(df).collect()[0].avg_fare == 100.0
    assert R.time_of_day_analysis(df).collect()[0].avg_fare == 130.0


def test_fare_per_km_report_skips_zero_ratio(spark):
    df = C.curate_trips(trips(spark, {"fare_amount": 0.01, "distance_km": 10.0, "total_amount": 1.0}, {}))
    assert R.fare_per_km_analysis(df).collect()[0].trip_count == 1
    assert R.city_revenue_analysis(df).collect()[0].trip_count == 2


def test_null_city_is_its_own_group(spark):
    df = C.curate_trips(trips(spark, {"city": None}, {"city": "A"}))
    assert sorted((r.city or "", r.trip_count) for r in R.city_revenue_analysis(df).collect()) == [("", 1), ("A", 1)]
    assert R.business_summary(df).collect()[0].cities_covered == 1


def test_half_up_mean_of_large_group(spark):
    # 0.01 and 0.00 average to exactly 0.005, which rounds up to 0.01.
    df = spark.createDataFrame([(0.01,), (0.0,)] * 20000, "x double")
    from ridelens.functions.exact import money_mean

    assert df.agg(money_mean("x")).collect()[0][0] == 0.01


def test_approx_counts_within_five_percent(curated):
    exact = {r.month: r for r in R.monthly_trends(curated).collect()}
    for r in R.approx_monthly_trends(curated).collect():
        e = exact[r.month]
        assert (r.trip_count, r.monthly_revenue, r.avg_fare) == (e.trip_count, e.monthly_revenue, e.avg_fare)
        assert abs(r.active_drivers - e.active_drivers) <= 0.05 * e.active_drivers
        assert abs(r.active_riders - e.active_riders) <= 0.05 * e.active_riders
    a = R.approx_business_summary(curated).collect()[0]
    b = R.business_summary(curated).collect()[0]
    assert a.total_revenue == b.total_revenue and a.total_trips == b.total_trips
    for c in ("cities_covered", "total_drivers", "total_riders"):
        assert abs(a[c] - b[c]) <= 0.05 * b[c]


def test_per_city_summary_matches_slicing_each_city(curated):
    per_city = {r.city: r for r in R.per_city_business_summary(curated).collect()}
    for city in list(per_city)[:3]:
        one = R.business_summary(curated.filter(F.col("city") == city)).collect()[0]
        assert per_city[city].total_riders == one.total_riders
        assert per_city[city].avg_duration_min == one.avg_duration_min


@pytest.mark.parametrize("name", sorted(R.TOTALS_REPORTS))
def test_cube_rollup_equals_direct_report(curated, name):
    cube = R.trip_cube(curated)
    assert R.report_from_cube(cube, name).collect() == R.REPORTS[name](curated).collect()


def test_approx_counts_within_five_percent_at_larger_scale(spark, data_dir):
    import os

    path = os.path.join(data_dir, "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("sf0.1 not present")
    trips = jobs.curated_trips(spark, path).cache()
    exact = {r.month: r for r in R.monthly_trends(trips).collect()}
    for r in R.approx_monthly_trends(trips).collect():
        assert abs(r.active_drivers - exact[r.month].active_drivers) <= 0.05 * exact[r.month].active_drivers
        assert abs(r.active_riders - exact[r.month].active_riders) <= 0.05 * exact[r.month].active_riders
    trips.unpersist()


def test_slice_edges(spark):
    from ridelens.operators.slicing import slice_trips

    df = C.curate_trips(
        trips(
            spark,
            {"pickup_time": "2024-03-01 00:00:00", "drop_time": "2024-03-01 00:30:00"},
            {"pickup_time": "2024-03-31 23:59:59", "drop_time": "2024-04-01 00:20:00"},
            {"pickup_time": "2024-04-01 00:00:00", "drop_time": "2024-04-01 00:20:00"},
            {"pickup_time": "2024-02-29 23:59:59", "drop_time": "2024-03-01 00:20:00"},
            {"city": None},
            {"payment_type": None},
            {"payment_type": "cash"},
        )
    )
    assert slice_trips(df).count() == df.count()
    march = slice_trips(df, start="2024-03-01", end="2024-03-31")
    assert sorted(r.trip_id for r in march.collect()) == ["TRP00000000000", "TRP00000000001"]
    cities = slice_trips(df, cities=["Oakhollow"])
    assert cities.count() == df.count() - 1
    cash = slice_trips(df, payment_types=["Cash"])
    assert cash.count() == df.count() - 2
