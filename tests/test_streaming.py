"""Running reports: equal to the batch reports, and safe across restarts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ridelens.operators import curate as C
from ridelens.operators import reports as R
from ridelens.plans import jobs
from ridelens.schema import RAW_SCHEMA
from ridelens.streaming.reports import READERS, start_running_report
from ridelens.streaming.totals import folders_up_to, start_running_totals
from tests.helpers import rows_of

BATCH = {
    "city_revenue": R.city_revenue_analysis,
    "hourly_demand": R.peak_hours_analysis,
    "monthly_trends": R.monthly_trends,
    "business_summary": R.business_summary,
}


def _without_rating(rows, report):
    # Ratings are filled differently while streaming; compare the rest.
    if report == "business_summary":
        return [r[:-1] for r in rows]
    return rows


@pytest.mark.parametrize("report", sorted(BATCH))
def test_restart_and_late_rows(spark, odd_dir, tmp_path, report):
    raw = jobs.raw_trips(spark, odd_dir)
    source = str(tmp_path / "source")
    # The stream first sees the 2024 trips; the late December 2023 trips
    # land only after a stop and restart.
    early = raw.filter("pickup_time is null or pickup_time >= '2024'")
    late = raw.filter("pickup_time < '2024'")
    early.repartition(3).write.parquet(f"{source}/part=1")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
        q = start_running_report(stream, report, sink, checkpoint)
        q.awaitTermination()

    run()
    late.repartition(2).write.parquet(f"{source}/part=2")
    run()
    run()  # nothing new: must not count anything twice
    got = rows_of(READERS[report](spark, sink))
    want = rows_of(BATCH[report](C.curate_with_rating(raw, None)))
    assert _without_rating(got, report) == _without_rating(want, report)
    assert len(os.listdir(f"{sink}/totals")) >= 3


def test_stream_jobs_match_batch(spark, sf0001):
    assert rows_of(jobs.stream_city_revenue(spark, sf0001)) == rows_of(jobs.city_revenue_analysis(spark, sf0001))
    assert rows_of(jobs.stream_monthly_trends(spark, sf0001)) == rows_of(jobs.monthly_trends(spark, sf0001))


def test_folders_merge_as_batches_come(spark, sf0001, tmp_path):
    raw = jobs.raw_trips(spark, sf0001).limit(400)
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    raw.repartition(11).write.parquet(source)
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    start_running_report(stream, "monthly_trends", sink, str(tmp_path / "checkpoint")).awaitTermination()
    want = rows_of(R.monthly_trends(C.curate_with_rating(raw, None)))
    assert rows_of(READERS["monthly_trends"](spark, sink)) == want
    for kind in ("totals", "members"):
        folders = sorted(int(f.partition("=")[2]) for f in os.listdir(f"{sink}/{kind}") if "=" in f)
        assert folders == list(range(-1, 11))
        for batch in set(folders[1:]) - {10, 9, 7}:
            shutil.rmtree(f"{sink}/{kind}/batch_id={batch}")
    assert rows_of(READERS["monthly_trends"](spark, sink)) == want


def test_batches_hold_only_the_columns_that_totals_need(spark, sf0001, tmp_path):
    source = str(tmp_path / "source")
    raw = jobs.raw_trips(spark, sf0001).limit(50)
    raw.write.parquet(source)
    read = {c: spark.sparkContext.accumulator(0) for c in ("total_amount", "driver_tip")}

    def counted(column):
        def count(amount, seen=read[column]):
            seen.add(1)
            return amount

        return F.udf(count, "double")(column)

    curated = C.curate_with_rating(spark.readStream.schema(RAW_SCHEMA).parquet(source), None)
    trips = curated.withColumns({c: counted(c) for c in read})
    start_running_totals(trips, ["pickup_month"], ["rider_id"], str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()
    assert read["total_amount"].value == C.curate_with_rating(spark.read.schema(RAW_SCHEMA).parquet(source), None).count()
    assert read["driver_tip"].value == 0


def test_ids_are_compared_only_across_folders(spark, sf0001, tmp_path):
    raw = jobs.raw_trips(spark, sf0001).limit(200)
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    # The same trips again in the second and third batch: no new ids.
    for batch, folders in enumerate([1, 1, 2], 1):
        raw.write.mode("append").parquet(source)
        stream = spark.readStream.schema(RAW_SCHEMA).parquet(source)
        start_running_report(stream, "business_summary", sink, str(tmp_path / "checkpoint")).awaitTermination()
        report = READERS["business_summary"](spark, sink)
        assert ("keys=[kind" in report._jdf.queryExecution().sparkPlan().toString()) == (folders > 1)
        want = R.business_summary(C.curate_with_rating(spark.read.schema(RAW_SCHEMA).parquet(source), None))
        assert rows_of(report) == rows_of(want), batch


def test_folders_cover_every_batch_once():
    covers = {}
    for batch in range(100):
        number = batch + 1
        earlier = folders_up_to(batch - 1, after=batch - (number & -number))
        covers[batch] = sorted([batch, *(b for folder in earlier for b in covers[folder])])
        found = folders_up_to(batch)
        assert sorted(b for folder in found for b in covers[folder]) == list(range(number))
        assert len(found) <= number.bit_length()


def test_a_stream_without_trips_has_an_empty_report(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(source)
    for report in ("city_revenue", "business_summary"):
        sink = str(tmp_path / report)
        start_running_report(spark.readStream.schema(RAW_SCHEMA).parquet(source), report, sink, f"{sink}-checkpoint").awaitTermination()
        assert [r[0] for r in READERS[report](spark, sink).collect()] == ([0] if report == "business_summary" else [])
