"""Reports stored by earlier runs."""

import numpy as np
import pytest

from ridelens.operators import stored
from ridelens.sources.tables import read_table


@pytest.fixture(scope="module")
def report_lines(spark, sf001):
    return read_table(spark, sf001, "report_lines").cache()


def test_cells_cover_every_data_field(report_lines):
    lines = report_lines.collect()
    headers = {(r.run_id, r.report_name): r.line.rstrip("\x1a").split(",") for r in lines if r.line_no == 1}
    expected = 0
    for r in lines:
        if r.line_no > 1:
            expected += min(len(r.line.rstrip("\x1a").split(",")), len(headers[(r.run_id, r.report_name)]))
    cells = stored.report_cells(report_lines)
    assert cells.count() == expected
    assert cells.filter("value like '%\x1a%'").count() == 0


def test_missing_report_raises(report_lines):
    with pytest.raises(stored.StoredReportMissing):
        stored.load_stored_reports(report_lines, [202408], ["vendor_comparison"])
    assert stored.load_stored_reports(report_lines, [202407], ["vendor_comparison"]).count() > 0


def test_leaderboard_counts_repeated_rows(report_lines):
    rows = {r.run_id: r for r in stored.stored_leaderboard_summary(report_lines).collect()}
    assert rows[202405].driver_count == 22
    lines = [r.line.rstrip("\x1a").split(",") for r in report_lines.collect() if r.run_id == 202401 and r.report_name == "top_drivers" and r.line_no > 1]
    assert rows[202401].avg_revenue_per_driver == pytest.approx(np.mean([float(x[2]) for x in lines]))
    assert rows[202401].avg_driver_rating == pytest.approx(np.mean([float(x[4]) for x in lines]))


def test_revenue_trend_is_least_squares(report_lines):
    rows = {r.run_id: r for r in stored.stored_revenue_trend(report_lines).collect()}
    data = [r.line.rstrip("\x1a").split(",") for r in report_lines.collect() if r.run_id == 202403 and r.report_name == "monthly_trends" and r.line_no > 1]
    x = np.array([float(d[0]) for d in data])
    y = np.array([float(d[2]) for d in data])
    slope, intercept = np.polyfit(x, y, 1)
    assert rows[202403].months == len(data)
    assert rows[202403].slope == pytest.approx(slope) and rows[202403].intercept == pytest.approx(intercept)


def test_reconciliation(report_lines):
    rows = stored.stored_report_reconciliation(report_lines).collect()
    assert len(rows) == 12 * 8 - 1
    assert all(r.balanced for r in rows)
    assert not any(r.run_id == 202408 and r.report_name == "vendor_comparison" for r in rows)


def test_cells_equal_brute_force(report_lines):
    lines = report_lines.collect()
    headers = {(r.run_id, r.report_name): r.line.removesuffix("\x1a").split(",") for r in lines if r.line_no == 1}
    want = []
    for r in lines:
        if r.line_no > 1:
            values = r.line.removesuffix("\x1a").split(",")
            for name, value in zip(headers[(r.run_id, r.report_name)], values):
                want.append((r.run_id, r.report_name, r.line_no - 1, name, value))
    got = [tuple(r) for r in stored.report_cells(report_lines).collect()]
    assert sorted(got) == sorted(want)


def test_reconciliation_equals_brute_force(report_lines):
    from decimal import Decimal

    lines = report_lines.collect()
    reports = {}
    for r in sorted(lines, key=lambda r: (r.run_id, r.report_name, r.line_no)):
        reports.setdefault((r.run_id, r.report_name), []).append(r.line.removesuffix("\x1a").split(","))
    want = {}
    for (run, name), rows in reports.items():
        if name not in stored.BREAKDOWN_REVENUE:
            continue
        header, data = rows[0], rows[1:]
        trips = sum(int(d[header.index("trip_count")]) for d in data)
        revenue = sum(Decimal(d[header.index(stored.BREAKDOWN_REVENUE[name])]) for d in data)
        summary = dict(zip(*reports[(run, "business_summary")]))
        want[(run, name)] = (
            trips,
            float(revenue),
            int(summary["total_trips"]),
            float(Decimal(summary["total_revenue"])),
            trips == int(summary["total_trips"]) and revenue == Decimal(summary["total_revenue"]),
        )
    got = {(r.run_id, r.report_name): tuple(r)[2:] for r in stored.stored_report_reconciliation(report_lines).collect()}
    assert got == want
