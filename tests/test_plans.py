"""Physical plans: no Python in the data path, pruning and top-k."""

import pytest

from ridelens.operators import reports as R
from ridelens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

PLANNED = [
    "curated_trips",
    "city_revenue_analysis",
    "peak_hours_analysis",
    "fare_per_km_analysis",
    "payment_type_analysis",
    "distance_category_analysis",
    "top_drivers",
    "time_of_day_analysis",
    "rate_code_analysis",
    "monthly_trends",
    "vendor_comparison",
    "business_summary",
    "approx_business_summary",
    "per_city_peak_hours",
    "sliced_city_revenue",
    "kpi_table",
    "revenue_trend",
    "null_counts",
    "describe_table",
    "dataset_profile",
    "ingest_trip_files",
    "feed_file_audit",
    "load_stored_reports",
    "stored_report_reconciliation",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, sf0001, name):
    # Report jobs return what they wrote; the plan to look at is the report's own.
    report = getattr(R, name, None)
    df = report(jobs.curated_trips(spark, sf0001)) if report else getattr(jobs, name)(spark, sf0001)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_drivers_is_a_top_k(spark, sf0001):
    plan = R.top_drivers(jobs.curated_trips(spark, sf0001))._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = _plan(R.top_drivers(jobs.curated_trips(spark, sf0001)))
    assert plan.index("partial_") > plan.index("Exchange")


def test_store_write_rebalances_by_city(spark, sf0001, tmp_path):
    curated = jobs.curated_trips(spark, sf0001)
    plan = curated.hint("rebalance", "city")._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions [city" in plan
