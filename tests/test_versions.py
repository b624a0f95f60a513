"""Latest versions of trips, against plain Python over the same uploads."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridelens.operators.curate import curate_trips, curate_with_rating
from ridelens.plans import jobs
from ridelens.schema import CURATED_COLUMNS, RAW_COLUMNS
from ridelens.sources.tables import read_table
from ridelens.streaming import current
from ridelens.streaming.current import read_current_trips, start_current_trips, update_current_trips
from tests.helpers import multiset, rows_of, trips
from tests.test_activity import cents


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def versions(spark, root):
    """Uploads of each trip, oldest first."""
    found = defaultdict(list)
    for r in read_table(spark, root, "trip_arrivals").collect():
        found[("unnamed", r.arrival_no) if r.trip_id is None else r.trip_id].append(r)
    return [sorted(v, key=lambda r: (r.arrived_at, r.arrival_no)) for v in found.values()]


def test_reports_are_published_over_latest_versions(spark, root, versions, tmp_path):
    for _ in range(2):  # the second run replaces what the first one left
        assert jobs.deduplicated_trips(spark, root, str(tmp_path)).count() == len(versions)
    latest = spark.createDataFrame([v[-1] for v in versions], read_table(spark, root, "trip_arrivals").schema)
    summary = jobs.report_files.read_report(spark, f"{tmp_path}/reports", "business_summary").first()
    assert summary.total_trips == curate_trips(latest).count()
    assert len(list((tmp_path / "reports").iterdir())) == 11


def test_restatement_compares_first_and_latest(spark, root, versions):
    valid = {r.arrival_no: r for r in curate_with_rating(read_table(spark, root, "trip_arrivals"), None, keep=["arrival_no"]).collect()}
    months = defaultdict(lambda: ([], []))
    for v in versions:
        for end, upload in enumerate((v[0], v[-1])):
            if trip := valid.get(upload.arrival_no):
                months[trip.pickup_year, trip.pickup_month][end].append(trip.total_amount)
    want = [(*m, len(a), len(b), cents(a), cents(b), cents([cents(b) - cents(a)])) for m, (a, b) in sorted(months.items())]
    assert rows_of(jobs.revenue_restatement(spark, root)) == rows_of(want)


def delays(versions, valid, columns):
    """Per day, (arrived, settled) delays in minutes of each trip."""
    days = defaultdict(list)
    for v in versions:
        arrival = next((i for i, upload in enumerate(v) if upload.arrival_no in valid), None)
        if arrival is None:
            continue
        changes = [i for i in range(arrival + 1, len(v)) if any(repr(v[i][c]) != repr(v[i - 1][c]) for c in columns)]
        trip = valid[v[arrival].arrival_no]
        moments = (v[arrival].arrived_at, v[max(changes, default=arrival)].arrived_at)
        days[trip.pickup_time.date()].append([math.ceil((m - trip.drop_time).total_seconds() / 60) for m in moments])
    return days


def test_late_uploads_per_day(spark, root, versions):
    valid = {r.arrival_no: r for r in curate_with_rating(read_table(spark, root, "trip_arrivals"), None, keep=["arrival_no"]).collect()}
    want = []
    for day, found in sorted(delays(versions, valid, RAW_COLUMNS).items()):
        columns = [sorted(minutes) for minutes in zip(*found, strict=True)]
        want.append((day, len(found), *[c[-(-len(c) * p // 100) - 1] for c in columns for p in (50, 90, 99)]))
    assert rows_of(jobs.late_upload_audit(spark, root)) == want


def test_history_keeps_every_version(spark, root, versions, tmp_path):
    def content(upload):
        return repr([upload[c] for c in RAW_COLUMNS])

    want, moment, then = [], dt.datetime(2024, 7, 1), []
    for v in versions:
        counting = list({r.arrived_at: r for r in v}.values())
        begun = [r for i, r in enumerate(counting) if i == 0 or content(r) != content(counting[i - 1])]
        ends = [*(r.arrived_at for r in begun[1:]), None]
        want += [(r.arrival_no, r.arrived_at, end, *[r[c] for c in RAW_COLUMNS]) for r, end in zip(begun, ends, strict=True)]
        then += [r for r in v if r.arrived_at <= moment][-1:]
    assert multiset(rows_of(jobs.trip_history(spark, root, str(tmp_path)))) == multiset(rows_of(want))
    summary = jobs.report_files.read_report(spark, f"{tmp_path}/reports", "business_summary").first()
    known = spark.createDataFrame(then, read_table(spark, root, "trip_arrivals").schema)
    assert summary.total_trips == curate_trips(known).count()


def test_current_trips_are_right_after_every_batch(spark, root, versions, tmp_path):
    arrivals, landing, base = read_table(spark, root, "trip_arrivals"), str(tmp_path / "in"), str(tmp_path / "out")
    rows = {r.arrival_no: r for v in versions for r in v}
    so_far = []
    # The latest uploads of some trips come in before their first ones, and the
    # last part touches few buckets.
    few = sorted(rows)[:3]
    parts = [(F.col("arrival_no") % 3 == part) & ~F.col("arrival_no").isin(few) for part in (2, 0, 1)] + [F.col("arrival_no").isin(few)]
    for part in parts:
        arrivals.where(part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(arrivals.schema).parquet(landing)
        start_current_trips(stream, base, buckets=8).awaitTermination()
        so_far += [rows[r.arrival_no] for r in arrivals.where(part).select("arrival_no").collect()]
        latest = {}
        for r in sorted(so_far, key=lambda r: (r.arrived_at, r.arrival_no)):
            latest[r.trip_id or ("unnamed", r.arrival_no)] = r
        want = curate_with_rating(spark.createDataFrame(list(latest.values()), arrivals.schema), None, keep=["arrival_no"])
        found = read_current_trips(spark, base)
        assert found.columns == ["arrival_no", *CURATED_COLUMNS]
        assert multiset(rows_of(found)) == multiset(rows_of(want.select("arrival_no", *CURATED_COLUMNS)))
    # A batch that runs again changes nothing, nor does a stream without news.
    update_current_trips(arrivals.where(parts[0]), base)
    start_current_trips(spark.readStream.schema(arrivals.schema).parquet(landing), base).awaitTermination()
    assert multiset(rows_of(read_current_trips(spark, base))) == multiset(rows_of(found))


def test_a_failed_update_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    uploads = trips(spark, {}, {"city": "Kestrel Bay"}).withColumns({"arrival_no": F.monotonically_increasing_id(), "arrived_at": F.lit(dt.datetime(2024, 5, 11)).cast("timestamp_ntz")})
    current.create_current_trips(spark, base, 2)
    assert read_current_trips(spark, base).count() == 0
    update_current_trips(uploads, base)
    before = rows_of(read_current_trips(spark, base))
    assert len(before) == 2

    def fail(*args):
        raise RuntimeError("stopped")

    cancelled = uploads.withColumns({"total_amount": F.lit(0.0), "arrival_no": F.col("arrival_no") + 10**12})
    with monkeypatch.context() as patched:
        patched.setattr(current, "_record", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            update_current_trips(cancelled, base)
    assert rows_of(read_current_trips(spark, base)) == before
    update_current_trips(cancelled, base)
    assert read_current_trips(spark, base).count() == 0
