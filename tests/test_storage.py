"""Round trips through the trip store, CSV files and report files."""

import math
import os

import pytest
from ridelens.operators.reports import REPORTS, member_cube
from ridelens.plans import jobs
from ridelens.sources import csv_files, feed, report_files
from ridelens.sources.tables import read_table
from tests.helpers import multiset, rows_of, trips


def _key_rows(df):
    return multiset(rows_of(df, places=12))


def test_csv_round_trip_loses_nothing(spark, odd_dir, tmp_path):
    raw = jobs.raw_trips(spark, odd_dir)
    # Made-up values that stress quoting, spacing and number formats.
    extra = trips(
        spark,
        {"city": "", "payment_type": 'say "hi", ok', "driver_id": "  DRV  "},
        {"city": None, "fare_amount": float("nan"), "distance_km": 0.1 + 0.2},
        {"city": "Lumière\tRidge", "total_amount": 1e-7, "rating": 123456789.123},
    )
    df = raw.unionByName(extra)
    back = csv_files.export_raw_trips_csv(df, str(tmp_path / "csv"))
    assert back.dtypes == df.dtypes

    def exact(rows):
        return sorted(
            (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
            key=lambda r: tuple((v is None, str(v)) for v in r),
        )

    assert exact(back.collect()) == exact(df.collect())


def test_riders_are_gathered_without_totals(spark, sf0001):
    plan = member_cube(jobs.curated_trips(spark, sf0001))._jdf.queryExecution().sparkPlan().toString()
    _, _, riders = plan.partition("functions=[]")
    assert "rider_id" in riders and "sum(" not in riders


def test_missing_report_is_an_error(spark, tmp_path):
    with pytest.raises(report_files.ReportNotFound):
        report_files.read_report(spark, str(tmp_path), "city_revenue_analysis").collect()


def test_staged_lines_equal_separate_reads(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "trip_feed_lines")
    trips_read, bad = feed.stage_lines(lines, str(tmp_path / "landed"))
    assert _key_rows(trips_read) == _key_rows(feed.ingest_trip_files(lines))
    assert _key_rows(bad) == _key_rows(feed.quarantined_lines(lines))
