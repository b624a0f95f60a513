"""Reports stored by earlier runs, as lines of CSV text.

Each (run_id, report_name) is one stored CSV: line 1 is its header, the
others are data rows. The operators turn the lines into cells keyed by run,
report, row and column, joining each data line with its report's header
line (a small table, which adaptive execution broadcasts once its size is
known), and compute dashboard measures from the cells.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS = ["run_id", "report_name"]
# Stored amounts are read from their text, so no double comes in between.
_AMOUNT = "decimal(28,6)"

# The breakdown reports whose trips and revenue add up to the business
# summary, with the name of each one's revenue column.
BREAKDOWN_REVENUE = {
    "city_revenue_analysis": "total_revenue",
    "peak_hours_analysis": "hourly_revenue",
    "payment_type_analysis": "total_revenue",
    "distance_category_analysis": "total_revenue",
    "time_of_day_analysis": "total_revenue",
    "rate_code_analysis": "total_revenue",
    "monthly_trends": "monthly_revenue",
    "vendor_comparison": "total_revenue",
}


class StoredReportMissing(LookupError):
    """A requested stored report does not exist for a run."""


def report_cells(report_lines: DataFrame) -> DataFrame:
    """One row per data cell: run_id, report_name, row_no (1 for line 2),
    column_name from the header and the cell text, unchanged except that a
    trailing end-of-file byte is removed from each line."""
    lines = report_lines.select(
        *_KEYS, "line_no", F.split(F.regexp_replace("line", r"\x{1A}\z", ""), ",", -1).alias("fields")
    )
    headers = lines.filter(F.col("line_no") == 1).select(*_KEYS, F.col("fields").alias("header"))
    data = lines.filter(F.col("line_no") > 1)
    joined = data.join(headers, _KEYS, "inner")
    cells = joined.select(
        *_KEYS,
        (F.col("line_no") - 1).cast("int").alias("row_no"),
        F.inline(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value"))),
    )
    return cells.filter(F.col("column_name").isNotNull())


def load_stored_reports(
    report_lines: DataFrame,
    run_ids: Iterable[int] | None = None,
    report_names: Iterable[str] | None = None,
) -> DataFrame:
    """Cells of the stored reports, optionally of some runs and reports.
    Every named report must exist for every named run, or for every run in
    `report_lines` where none is named, or StoredReportMissing is raised."""
    runs = list(run_ids) if run_ids is not None else None
    names = list(report_names) if report_names is not None else None
    lines = report_lines
    if runs is not None:
        lines = lines.filter(F.col("run_id").isin(runs))
    if names is not None:
        lines = lines.filter(F.col("report_name").isin(names))
    if names is not None:
        # A few runs: one row for each stored run.
        runs = runs if runs is not None else [r.run_id for r in report_lines.select("run_id").distinct().collect()]
        present = {
            (r.run_id, r.report_name)
            for r in lines.filter(F.col("line_no") == 1).select(*_KEYS).distinct().collect()
        }
        missing = [(r, n) for r in runs for n in names if (r, n) not in present]
        if missing:
            raise StoredReportMissing(f"stored reports missing: {missing}")
    return report_cells(lines)


def _value(cells_col: str, name: str) -> Column:
    return F.when(F.col("column_name") == F.lit(name), F.col(cells_col))


def report_rows(cells: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Pivot cells back to one row per (run, report, row) with the given
    columns as text."""
    cols = list(columns)
    return cells.groupBy(*_KEYS, "row_no").agg(*[F.max(_value("value", c)).alias(c) for c in cols])


def stored_leaderboard_summary(report_lines: DataFrame) -> DataFrame:
    """Per run's stored top-driver report: unweighted mean of avg_rating,
    number of stored data rows and unweighted mean of total_revenue."""
    cells = report_cells(report_lines.filter(F.col("report_name") == "top_drivers"))
    return (
        cells.groupBy("run_id")
        .agg(
            F.avg(_value("value", "avg_rating").try_cast("double")).alias("avg_driver_rating"),
            F.count_if(F.col("column_name") == F.lit("driver_id")).alias("driver_count"),
            F.avg(_value("value", "total_revenue").try_cast("double")).alias("avg_revenue_per_driver"),
        )
        .orderBy("run_id")
    )


def stored_revenue_trend(report_lines: DataFrame) -> DataFrame:
    """Per run's stored monthly report: months, and the least-squares slope
    and intercept of monthly revenue on month."""
    cells = report_cells(report_lines.filter(F.col("report_name") == "monthly_trends"))
    rows = report_rows(cells, ["month", "monthly_revenue"])
    x = F.col("month").try_cast("double")
    y = F.col("monthly_revenue").try_cast("double")
    return (
        rows.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
        )
        .orderBy("run_id")
    )


def stored_report_reconciliation(report_lines: DataFrame) -> DataFrame:
    """Per run and stored breakdown report: its trips and revenue, the run's
    stored summary totals, and whether they agree to the cent."""
    names = list(BREAKDOWN_REVENUE)
    cells = report_cells(report_lines.filter(F.col("report_name").isin(names + ["business_summary"])))
    revenue_name = F.coalesce(
        *[F.when(F.col("report_name") == F.lit(n), F.lit(c)) for n, c in BREAKDOWN_REVENUE.items()]
    )
    breakdowns = (
        cells.filter(F.col("report_name").isin(names))
        .groupBy(*_KEYS)
        .agg(
            F.sum(_value("value", "trip_count").try_cast("long")).alias("trips"),
            F.sum(F.when(F.col("column_name") == revenue_name, F.col("value").try_cast(_AMOUNT))).alias(
                "revenue_exact"
            ),
        )
    )
    summary = (
        cells.filter(F.col("report_name") == "business_summary")
        .groupBy("run_id")
        .agg(
            F.max(_value("value", "total_trips").try_cast("long")).alias("summary_trips"),
            F.max(_value("value", "total_revenue").try_cast(_AMOUNT)).alias("summary_exact"),
        )
    )
    joined = breakdowns.join(summary, "run_id", "left")
    balanced = (F.col("trips") == F.col("summary_trips")) & (
        F.round("revenue_exact", 2) == F.round("summary_exact", 2)
    )
    return joined.select(
        *_KEYS,
        "trips",
        F.round("revenue_exact", 2).cast("double").alias("revenue"),
        "summary_trips",
        F.round("summary_exact", 2).cast("double").alias("summary_revenue"),
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
    ).orderBy(*_KEYS)
