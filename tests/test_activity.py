"""Shifts, retention, zones and forecasts against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ridelens.operators.activity import driver_shifts, rider_retention
from ridelens.operators.curate import curate_trips
from ridelens.operators.reports import city_revenue_analysis, normalized_city_revenue
from ridelens.plans import jobs
from tests.helpers import multiset, rows_of, trips


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def curated(spark, root):
    return jobs.curated_trips(spark, root).collect()


def cents(values):
    return float(sum(Decimal(repr(v)) for v in values).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_shifts_hold_every_trip_once(spark, root, curated):
    by_driver = defaultdict(list)
    for t in curated:
        if t.driver_id is not None:
            by_driver[t.driver_id].append(t)
    want = []
    for driver, found in by_driver.items():
        shifts, end = [], None
        for t in sorted(found, key=lambda t: t.pickup_time):
            if end is None or t.pickup_time - end > dt.timedelta(minutes=240):
                shifts.append([])
            shifts[-1].append(t)
            end = max(t.drop_time, end or t.drop_time)
        for shift in shifts:
            busy = set()
            for t in shift:
                busy.update(range(int(t.pickup_time.timestamp()), int(t.drop_time.timestamp())))
            first, last = min(t.pickup_time for t in shift), max(t.drop_time for t in shift)
            want.append((driver, first, last, len(shift), cents(t.total_amount for t in shift), round(len(busy) / 60, 6)))
    assert multiset(rows_of(jobs.driver_shifts(spark, root))) == multiset(want)


def test_a_gap_of_exactly_the_limit_stays_in_the_shift(spark):
    def day(*times):
        return [{"pickup_time": f"2024-05-10 {a}", "drop_time": f"2024-05-10 {b}"} for a, b in times]

    # One trip lies within another, across the hour.
    df = curate_trips(trips(spark, *day(("08:50:00", "10:00:00"), ("09:05:00", "09:10:00"), ("14:00:00", "14:30:00"), ("18:30:01", "19:00:01"))))
    found = [(r.shift_start.hour, r.trip_count, r.total_revenue, r.busy_minutes) for r in driver_shifts(df).orderBy("shift_start").collect()]
    assert found == [(8, 3, 315.0, 100.0), (18, 1, 105.0, 30.0)]


def test_retention_counts_riders_by_first_month(spark, root, curated):
    months = defaultdict(set)
    for t in curated:
        if t.rider_id is not None:
            months[t.rider_id].add(t.pickup_time.year * 12 + t.pickup_time.month - 1)
    size = Counter(min(m) for m in months.values())
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    want = [
        (dt.date(c // 12, c % 12 + 1, 1), since, size[c], n, cents([100 * n / size[c]])) for (c, since), n in sorted(active.items())
    ]
    assert rows_of(jobs.rider_retention(spark, root)) == want


def test_retention_ignores_repeated_trips(spark):
    df = curate_trips(trips(spark, {}, {"pickup_time": "2024-07-10 10:00:00", "drop_time": "2024-07-10 10:10:00"}))
    assert rows_of(rider_retention(df.union(df))) == rows_of(rider_retention(df))


def test_zones_count_both_sides(spark, root, curated):
    leaves = Counter((t.city, t.pickup_loc, t.pickup_time.hour) for t in curated if t.pickup_loc is not None)
    enters = Counter((t.city, t.drop_loc, t.drop_time.hour) for t in curated if t.drop_loc is not None)
    want = [(*k, leaves[k], enters[k], enters[k] - leaves[k]) for k in leaves | enters]
    assert multiset(rows_of(jobs.zone_balance(spark, root))) == multiset(want)


@pytest.mark.parametrize("start", ["2024-12-02", "2024-06-03"])
def test_forecast_beats_the_week_before(spark, sf001, start):
    begin, week = dt.datetime.fromisoformat(start), dt.timedelta(days=7)
    all_trips = jobs.curated_trips(spark, sf001).select("city", "pickup_time").collect()
    counts = Counter((t.city, t.pickup_time.replace(minute=0, second=0)) for t in all_trips)
    rows = jobs.demand_forecast(spark, sf001, start).collect()
    cities = {t.city for t in all_trips if t.city is not None and t.pickup_time < begin}
    assert len(rows) == len({(r.city, r.forecast_hour) for r in rows}) == 168 * len(cities)
    assert {r.forecast_hour for r in rows} == {begin + dt.timedelta(hours=h) for h in range(168)}
    error = sum((counts[r.city, r.forecast_hour] - r.predicted_trips) ** 2 for r in rows)
    plain = sum((counts[r.city, r.forecast_hour] - counts[r.city, r.forecast_hour - week]) ** 2 for r in rows)
    assert error < plain


def test_forecast_without_history_is_empty(spark, sf0001):
    assert jobs.demand_forecast(spark, sf0001, "1990-01-01").count() == 0


def test_city_spellings_count_as_one(spark):
    # No-break and ideographic spaces are white space too.
    names = ["Oakhollow", " OAKHOLLOW\t", " oakhollow　", "Oak hollow", "ÉVORA", "évora", "", "  ", None]
    df = curate_trips(trips(spark, *[{"city": name} for name in names]))
    assert {(r.city, r.trip_count) for r in normalized_city_revenue(df).collect()} == {
        ("oakhollow", 3), ("oak hollow", 1), ("évora", 2), ("", 2), (None, 1)
    }
    assert city_revenue_analysis(df).count() == 9


def test_sql_over_curated_trips(spark, root, curated):
    weekend = Counter((t.city, t.payment_type) for t in curated if t.pickup_dayofweek in (1, 7))
    assert {(r.city, r.payment_type): r.trip_count for r in jobs.query_trips(spark, root).collect()} == weekend
    assert jobs.query_trips(spark, root, "SELECT count(*) FROM trips").first()[0] == len(curated)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        jobs.query_trips(spark, root, "SELECT no_such_column FROM trips")
