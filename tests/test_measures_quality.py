"""Measures over reports and quality profiles, against plain Python."""

import datetime as dt
import math

import numpy as np
import pytest

from ridelens.operators import measures as M
from ridelens.operators import quality as Q
from ridelens.operators import windows as W
from ridelens.plans import jobs


def test_kpi_text(spark):
    # Made-up summary values.
    summary = spark.createDataFrame(
        [(10000, 8, 1987, 4324, 2345678.91, 175.25, 4.0, 36.45, 3.99)],
        "total_trips bigint, cities_covered bigint, total_drivers bigint, total_riders bigint, total_revenue double, "
        "avg_fare double, avg_distance double, avg_duration_min double, avg_rating double",
    )
    got = {r.metric: (r.value, r.text) for r in M.kpi_table(summary).collect()}
    assert got["total_revenue"] == (2345678.91, "2,345,679")
    assert got["avg_fare"] == (175.25, "175.25")
    assert got["avg_rating"] == (3.99, "4.0")
    assert got["total_trips"] == (10000.0, "10,000")
    assert got["avg_duration_min"][1] == "36.5" or got["avg_duration_min"][1] == "36.4"
    assert len(got) == 8


def test_peak_flag_threshold(spark):
    rep = spark.createDataFrame([(1, 500), (2, 501)], "hour int, trip_count bigint")
    assert [r.peak_flag for r in M.flag_peak_hours(rep).collect()] == ["Off-Peak", "Peak"]


def test_rank_ties(spark):
    rep = spark.createDataFrame([("a", 9), ("b", 9), ("c", 4)], "distance_category string, trip_count bigint")
    assert sorted((r.distance_category, r.rank) for r in W.rank_by(rep).collect()) == [("a", 1), ("b", 1), ("c", 3)]


def test_demand_matrix_cells(spark):
    rep = spark.createDataFrame([(4, 10, "Night"), (5, 7, "Morning")], "hour int, trip_count bigint, time_of_day string")
    rows = M.demand_matrix(rep).collect()
    assert [tuple(r) for r in rows] == [(4, None, None, None, 10), (5, 7, None, None, None)]


def test_revenue_trend_least_squares(spark, sf0001):
    months = jobs.monthly_trends(spark, sf0001).collect()
    x = np.array([r.month for r in months], dtype=float)
    y = np.array([r.monthly_revenue for r in months])
    slope, intercept = np.polyfit(x, y, 1)
    rows = jobs.revenue_trend(spark, sf0001).collect()
    assert rows[0].slope == pytest.approx(slope) and rows[0].intercept == pytest.approx(intercept)
    assert rows[3].fitted == pytest.approx(intercept + slope * rows[3].month)


def test_revenue_trend_single_month(spark):
    rep = spark.createDataFrame([(3, 10.0)], "month int, monthly_revenue double")
    r = M.revenue_trend(rep).collect()[0]
    assert r.slope is None and r.intercept is None and r.fitted is None


def test_revenue_measures(spark):
    rep = spark.createDataFrame([("A", 2, 10.1, 5.05), ("B", 1, 0.2, 0.2)], "city string, trip_count bigint, total_revenue double, avg_revenue_per_trip double")
    r = M.revenue_measures(rep).collect()[0]
    assert (r.total_revenue, r.total_trips) == (10.3, 3)
    assert r.avg_fare == pytest.approx(2.625)
    assert r.revenue_per_trip == pytest.approx(10.3 / 3)
    empty = M.revenue_measures(rep.limit(0)).collect()[0]
    assert empty.total_trips == 0 and empty.revenue_per_trip == 0.0


def test_leaderboard_summary(spark, sf0001):
    top = jobs.top_drivers(spark, sf0001).collect()
    r = jobs.leaderboard_summary(spark, sf0001).collect()[0]
    assert r.driver_count == len(top)
    assert r.avg_revenue_per_driver == pytest.approx(np.mean([t.total_revenue for t in top]))
    assert r.avg_driver_rating == pytest.approx(np.mean([t.avg_rating for t in top]))


@pytest.fixture(scope="module")
def curated_pd(spark, odd_dir):
    df = jobs.curated_trips(spark, odd_dir)
    return df, df.toPandas()


def test_null_counts_against_pandas(curated_pd):
    df, pdf = curated_pd
    got = [(r.column_name, r.null_count) for r in Q.null_counts(df).collect()]
    want = [(c, int(pdf[c].isna().sum() - (pdf[c].apply(lambda v: isinstance(v, float) and math.isnan(v)).sum() if pdf[c].dtype == float else 0))) for c in pdf.columns]
    assert [g[0] for g in got] == [w[0] for w in want]
    nulls = {c: int(df.filter(df[c].isNull()).count()) for c in ("trip_id", "rating", "city", "driver_tip")}
    for name, n in got:
        if name in nulls:
            assert n == nulls[name]


def test_numeric_summary_against_numpy(curated_pd):
    df, pdf = curated_pd
    for r in Q.numeric_summary(df).collect():
        col = pdf[r.column_name].dropna().astype(float)
        assert r.value_count == len(col)
        assert r.mean == pytest.approx(col.mean())
        assert r.min_value == col.min() and r.max_value == col.max()
        assert r.stddev == pytest.approx(col.std(ddof=1))


def test_describe_table(spark, curated_pd):
    df, pdf = curated_pd
    rows = {r.column_name: r for r in Q.describe_table(df).collect()}
    assert "pickup_time" not in rows and "drop_time" not in rows
    assert list(rows)[0] == "trip_id"
    assert rows["trip_id"].mean is None and rows["trip_id"].min_value == min(pdf["trip_id"].dropna())
    assert rows["vendor_id"].min_value == str(int(pdf["vendor_id"].min()))
    fare = pdf["fare_amount"].dropna()
    assert rows["fare_amount"].max_value == repr(float(fare.max())).removesuffix(".0")
    assert rows["fare_amount"].stddev == pytest.approx(fare.std(ddof=1))
    one = spark.createDataFrame([(5.0, "b"), (float("nan"), "a")], "x double, s string")
    d = {r.column_name: r for r in Q.describe_table(one).collect()}
    assert (d["x"].min_value, d["x"].max_value) == ("5", "NaN")
    assert (d["s"].min_value, d["s"].max_value, d["s"].mean) == ("a", "b", None)


def test_dataset_profile(spark, odd_dir):
    raw = jobs.raw_trips(spark, odd_dir).toPandas()
    r = jobs.dataset_profile(spark, odd_dir).collect()[0]
    assert r.total_trips == len(raw)
    assert r.cities == raw["city"].nunique()
    assert r.drivers == raw["driver_id"].nunique()
    assert isinstance(r.first_pickup, dt.datetime) and r.first_pickup <= r.last_pickup


def test_table_shape(spark, sf0001):
    rows = jobs.table_shape(spark, sf0001).collect()
    assert [r.position for r in rows] == list(range(1, 31))
    assert rows[8].data_type == "timestamp_ntz" and rows[3].data_type == "int"
    assert {r.row_count for r in rows} == {jobs.curated_trips(spark, sf0001).count()}


def test_value_counts_order(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), ("c",)], "city string")
    assert [tuple(r) for r in Q.value_counts(df, "city").collect()] == [("a", 2), ("b", 2), ("c", 1), (None, 1)]


def test_row_audit(spark, sf0001):
    r = jobs.row_audit(spark, sf0001).collect()[0]
    assert r.input_rows == jobs.raw_trips(spark, sf0001).count()
    assert r.kept_rows == r.stored_rows == jobs.curated_trips(spark, sf0001).count()
    assert r.removed_rows == r.input_rows - r.kept_rows


def test_slice_filters(spark, sf001):
    rows = jobs.slice_trips(spark, sf001).collect()
    assert rows
    for r in rows:
        assert dt.datetime(2024, 3, 1) <= r.pickup_time < dt.datetime(2024, 4, 1)
        assert r.city in ("Kestrel Bay", "Oakhollow") and r.payment_type in ("Cash", "UPI")
        assert r.distance_category == "Medium"


def test_preview(spark, sf0001):
    rows = jobs.preview_trips(spark, sf0001).collect()
    ids = [r.trip_id for r in jobs.curated_trips(spark, sf0001).collect() if r.trip_id is not None]
    assert [r.trip_id for r in rows] == sorted(ids)[:10]
    assert len(rows[0]) == 7


def test_duplicate_trip_audit_against_pandas(spark, odd_dir):
    raw = jobs.raw_trips(spark, odd_dir)
    pdf = raw.toPandas()
    got = {r.trip_id: (r.rows, r.versions, r.exact_copies) for r in jobs.duplicate_trip_audit(spark, odd_dir).collect()}
    ids = pdf[pdf["trip_id"].notna()]
    counts = ids.groupby("trip_id").size()
    repeated = counts[counts > 1]
    assert set(got) == set(repeated.index)
    for tid, n in list(repeated.items())[:50]:
        versions = len({tuple("NaN" if isinstance(v, float) and v != v else v for v in row) for row in ids[ids["trip_id"] == tid].itertuples(index=False)})
        assert got[tid] == (n, versions, n - versions)


def test_quarantined_feed_lines(spark, sf001):
    rows = jobs.quarantined_feed_lines(spark, sf001).collect()
    audit = jobs.feed_file_audit(spark, sf001).collect()
    assert len(rows) == sum(r.rejected_lines for r in audit)
    assert all(r.field_count != 20 for r in rows)


def test_profiles_with_awkward_column_names(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b")], "`it's x` double, `back\\\\slash` string")
    quoted, slashed = df.columns
    assert [tuple(r) for r in Q.null_counts(df).collect()] == [(quoted, 1), (slashed, 0)]
    d = {r.column_name: r for r in Q.describe_table(df).collect()}
    assert d[quoted].min_value == "1" and d[slashed].max_value == "b"


def test_revenue_measures_from_city_report(spark, sf0001):
    from decimal import Decimal

    rows = jobs.city_revenue_analysis(spark, sf0001).collect()
    r = jobs.revenue_measures(spark, sf0001).collect()[0]
    total = sum(Decimal(repr(x.total_revenue)) for x in rows)
    assert r.total_revenue == float(total)
    assert r.total_trips == sum(x.trip_count for x in rows)
    assert r.avg_fare == pytest.approx(float(sum(Decimal(repr(x.avg_revenue_per_trip)) for x in rows) / len(rows)))
    assert r.revenue_per_trip == pytest.approx(float(total) / r.total_trips)


def test_kpi_text_rounds_half_to_even(spark):
    # Made-up summary values; 0.125 and 2.5 are exact in binary.
    summary = spark.createDataFrame(
        [(3, 1, 2, 2, 2.5, 0.125, 0.125, 0.25, 0.25)],
        "total_trips bigint, cities_covered bigint, total_drivers bigint, total_riders bigint, total_revenue double, "
        "avg_fare double, avg_distance double, avg_duration_min double, avg_rating double",
    )
    got = {r.metric: r.text for r in M.kpi_table(summary).collect()}
    assert (got["total_revenue"], got["avg_fare"], got["avg_rating"], got["avg_duration_min"]) == ("2", "0.12", "0.2", "0.2")


def test_dataset_profile_money_against_decimal(spark, odd_dir):
    from decimal import ROUND_HALF_UP, Decimal

    raw = jobs.raw_trips(spark, odd_dir).select("total_amount", "fare_amount", "distance_km").collect()

    def exact(col):
        return [Decimal(repr(getattr(r, col))) for r in raw if getattr(r, col) is not None and not math.isnan(getattr(r, col))]

    def q(d):
        return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    r = jobs.dataset_profile(spark, odd_dir).collect()[0]
    totals, fares, kms = exact("total_amount"), exact("fare_amount"), exact("distance_km")
    assert r.total_revenue == q(sum(totals))
    assert r.avg_fare == q(sum(fares) / len(fares))
    assert r.avg_distance == q(sum(kms) / len(kms))
