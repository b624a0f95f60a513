"""Jobs over a data folder holding the trip tables.

Each job takes a SparkSession and the folder (`root`) that holds
`trip_records.parquet`, `trip_feed_lines.parquet` and `report_lines.parquet`,
and returns a lazy DataFrame; nothing runs until the caller acts on it.
Report jobs read raw trips, curate them and report, as one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import activity, fares
from ridelens.operators import curate as C
from ridelens.operators import measures as M
from ridelens.operators import quality as Q
from ridelens.operators import reports as R
from ridelens.operators import slicing as S
from ridelens.operators import stored, versions
from ridelens.operators import windows as W
from ridelens.operators.forecast import demand_forecast as forecast_demand
from ridelens.operators.ordering import order_by_levels, top_k
from ridelens.plans import publish, refresh
from ridelens.schema import DISTANCE_BANDS, RAW_SCHEMA
from ridelens.session import refreshed_folder, scratch_folder
from ridelens.sources import csv_files, feed, report_files, store, views
from ridelens.sources.tables import read_raw_trips, read_table
from ridelens.streaming import reports as running
from ridelens.streaming import current, trip_files

# A saved dashboard view: March 2024, two cities, cash and UPI payments,
# medium-distance trips.
EXAMPLE_SLICE = {
    "start": "2024-03-01",
    "end": "2024-03-31",
    "cities": ("Kestrel Bay", "Oakhollow"),
    "payment_types": ("Cash", "UPI"),
    "distance_category": "Medium",
}

# Weekend trips and revenue per city and payment type.
WEEKEND_SQL = """
    SELECT city, payment_type, COUNT(*) AS trip_count, SUM(total_amount) AS total_revenue
    FROM trips WHERE pickup_dayofweek IN (1, 7) GROUP BY city, payment_type
"""


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips of the folder with their declared column types."""
    return read_raw_trips(spark, root)


def curated_trips(spark: SparkSession, root: str) -> DataFrame:
    """Curated trips: parsed, enriched, imputed and valid (30 columns)."""
    return C.curate_trips(raw_trips(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_times(raw_trips(spark, root))


# Row-wise curation steps over raw trips.


def parse_trip_times(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with pickup and drop text parsed strictly into timestamps."""
    return _parsed(spark, root)


def add_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trips with pickup year, month, day, hour and day of week."""
    return C.add_calendar_parts(_parsed(spark, root))


def add_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trips with the duration in minutes."""
    return C.add_duration(_parsed(spark, root))


def add_fare_per_km(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with fare per km, half-up to 2 places."""
    return C.add_fare_per_km(raw_trips(spark, root))


def add_distance_category(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with their distance band."""
    return C.add_distance_category(raw_trips(spark, root))


def add_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trips with pickup hour and time-of-day band."""
    return C.add_time_of_day(_parsed(spark, root))


def impute_rating(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with missing ratings filled by the mean rating."""
    return C.impute_rating(raw_trips(spark, root))


def keep_valid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trips with a duration that pass the validity rule."""
    return C.keep_valid_trips(C.add_duration(_parsed(spark, root)))


def rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trips that fail the validity rule, with the checks they fail."""
    return C.rejected_trips(C.add_duration(_parsed(spark, root)))


def label_rate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with the tariff name of their rate code."""
    return C.label_rate_codes(raw_trips(spark, root))


def label_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with the name of their vendor."""
    return C.label_vendors(raw_trips(spark, root))


# The eleven reports, each published as one headed CSV file, and their variants.


def _published(report: DataFrame, name: str, root: str) -> DataFrame:
    """Write a report in its order, replacing that of the last run over the same
    data, and return what reads back."""
    folder = refreshed_folder(report.sparkSession, "report", root)
    report_files.write_report_csv(report, report_files.report_folder(folder, name))
    return report_files.read_report(report.sparkSession, folder, name)


def city_revenue_analysis(spark, root):
    """Revenue, trips and distance per city."""
    return _published(R.city_revenue_analysis(curated_trips(spark, root)), "city_revenue_analysis", root)


def peak_hours_analysis(spark, root):
    """Trips and revenue per pickup hour."""
    return _published(R.peak_hours_analysis(curated_trips(spark, root)), "peak_hours_analysis", root)


def fare_per_km_analysis(spark, root):
    """Fare per km statistics per city."""
    return _published(R.fare_per_km_analysis(curated_trips(spark, root)), "fare_per_km_analysis", root)


def payment_type_analysis(spark, root):
    """Trips, share and revenue per payment type."""
    return _published(R.payment_type_analysis(curated_trips(spark, root)), "payment_type_analysis", root)


def distance_category_analysis(spark, root):
    """Trips, distance, fare, duration and revenue per distance band."""
    return _published(R.distance_category_analysis(curated_trips(spark, root)), "distance_category_analysis", root)


def top_drivers(spark, root):
    """The 20 drivers with the highest revenue."""
    return _published(R.top_drivers(curated_trips(spark, root), 20), "top_drivers", root)


def top_15_drivers(spark, root):
    """The 15 drivers with the highest revenue (the dashboard leaderboard)."""
    return R.top_drivers(curated_trips(spark, root), 15)


def time_of_day_analysis(spark, root):
    """Trips, revenue, fare and distance per time-of-day band."""
    return _published(R.time_of_day_analysis(curated_trips(spark, root)), "time_of_day_analysis", root)


def rate_code_analysis(spark, root):
    """Trips, fare and revenue per tariff code."""
    return _published(R.rate_code_analysis(curated_trips(spark, root)), "rate_code_analysis", root)


def monthly_trends(spark, root):
    """Trips, revenue and distinct drivers and riders per month."""
    return _published(R.monthly_trends(curated_trips(spark, root)), "monthly_trends", root)


def approx_monthly_trends(spark, root):
    """Monthly trends with estimated distinct drivers and riders."""
    return R.approx_monthly_trends(curated_trips(spark, root))


def vendor_comparison(spark, root):
    """Trips, revenue, fare, rating and distance per vendor."""
    return _published(R.vendor_comparison(curated_trips(spark, root)), "vendor_comparison", root)


def business_summary(spark, root):
    """One-row summary of all curated trips."""
    return _published(R.business_summary(curated_trips(spark, root)), "business_summary", root)


def approx_business_summary(spark, root):
    """Business summary with estimated distinct counts."""
    return R.approx_business_summary(curated_trips(spark, root))


def per_city_business_summary(spark, root):
    """The business summary of every city."""
    return R.per_city_business_summary(curated_trips(spark, root))


def per_city_peak_hours(spark, root):
    """Trips and revenue per city and pickup hour."""
    return R.per_city_peak_hours(curated_trips(spark, root))


# Dashboard slices.


def slice_trips(spark, root):
    """Curated trips in the saved dashboard slice."""
    return S.slice_trips(curated_trips(spark, root), **EXAMPLE_SLICE)


def sliced_city_revenue(spark, root):
    """City revenue over the saved dashboard slice."""
    return R.city_revenue_analysis(slice_trips(spark, root))


def sliced_business_summary(spark, root):
    """Business summary over the saved dashboard slice."""
    return R.business_summary(slice_trips(spark, root))


def preview_trips(spark, root):
    """The first ten curated trips by trip id."""
    return S.preview(curated_trips(spark, root))


# Answers and shares drawn from reports.


def best_city(spark, root):
    """The city with the highest revenue."""
    report = R.city_revenue_analysis(curated_trips(spark, root))
    return top_k(report, "total_revenue", 1, tie_break=["city"]).select("city", "total_revenue")


def best_hour(spark, root):
    """The pickup hour with the most trips."""
    report = R.peak_hours_analysis(curated_trips(spark, root))
    return top_k(report, "trip_count", 1, tie_break=["hour"]).select("hour", "trip_count", "hourly_revenue")


def best_payment_type(spark, root):
    """The payment type used for the most trips."""
    report = R.payment_type_analysis(curated_trips(spark, root))
    return top_k(report, "trip_count", 1, tie_break=["payment_type"]).select(
        "payment_type", "trip_count", "percentage"
    )


def city_trip_share(spark, root):
    """Each city's share of trips."""
    report = R.city_revenue_analysis(curated_trips(spark, root))
    shares = W.share_of_total(report, "trip_count", "share_pct")
    return top_k(shares, "total_revenue", tie_break=["city"]).select("city", "trip_count", "share_pct")


def distance_band_share(spark, root):
    """Each distance band's share of trips."""
    report = R.distance_category_analysis(curated_trips(spark, root))
    shares = W.share_of_total(report, "trip_count", "share_pct")
    return order_by_levels(shares, "distance_category", DISTANCE_BANDS).select(
        "distance_category", "trip_count", "share_pct"
    )


def rank_distance_bands(spark, root):
    """Distance bands ranked by trips."""
    report = R.distance_category_analysis(curated_trips(spark, root))
    ranked = W.rank_by(report, "trip_count", "band_rank")
    return order_by_levels(ranked, "distance_category", DISTANCE_BANDS).select(
        "distance_category", "trip_count", "band_rank"
    )


def city_distribution(spark, root):
    """Trips per city value, largest first."""
    return Q.value_counts(curated_trips(spark, root), "city")


def distance_category_distribution(spark, root):
    """Trips per distance band, largest first."""
    return Q.value_counts(curated_trips(spark, root), "distance_category", levels=DISTANCE_BANDS)


# Measures over reports.


def kpi_table(spark, root):
    """Headline cards of the business summary."""
    return M.kpi_table(R.business_summary(curated_trips(spark, root)))


def leaderboard_summary(spark, root):
    """Mean rating, size and mean revenue of the driver leaderboard."""
    return M.leaderboard_summary(R.top_drivers(curated_trips(spark, root)))


def revenue_measures(spark, root):
    """Headline revenue measures over the city report."""
    return M.revenue_measures(R.city_revenue_analysis(curated_trips(spark, root)))


def flag_peak_hours(spark, root):
    """Peak or Off-Peak for each pickup hour (threshold 500 trips)."""
    return M.flag_peak_hours(R.peak_hours_analysis(curated_trips(spark, root)), 500)


def demand_matrix(spark, root):
    """Trip counts by hour and time-of-day band."""
    return M.demand_matrix(R.peak_hours_analysis(curated_trips(spark, root)))


def revenue_trend(spark, root):
    """Least-squares trend of monthly revenue."""
    return M.revenue_trend(R.monthly_trends(curated_trips(spark, root)))


# Quality and profiles.


def null_counts(spark, root):
    """NULLs per curated column."""
    return Q.null_counts(curated_trips(spark, root))


def numeric_summary(spark, root):
    """Count, mean, range and deviation of five trip measures."""
    return Q.numeric_summary(curated_trips(spark, root))


def describe_table(spark, root):
    """Profile of every numeric and text curated column."""
    return Q.describe_table(curated_trips(spark, root))


def dataset_profile(spark, root):
    """Profile of the raw trips."""
    return Q.dataset_profile(raw_trips(spark, root))


def table_shape(spark, root):
    """Columns, types and size of the curated trips."""
    return Q.table_shape(curated_trips(spark, root))


# Landed trip files.


def _feed_lines(spark, root):
    return read_table(spark, root, "trip_feed_lines")


def ingest_trip_files(spark, root):
    """Raw trips parsed from the landed trip lines."""
    return feed.ingest_trip_files(_feed_lines(spark, root))


def feed_file_audit(spark, root):
    """Line counts per landed file."""
    return feed.feed_file_audit(_feed_lines(spark, root))


# Stores, exports and published reports, written to the given folder or else to one
# below the session's checkpoint folder. Each run over the same data replaces what
# the last one left.


def store_curated_trips(spark, root, folder=None):
    """Curated trips written to and read back from a city-partitioned store."""
    return store.store_curated_trips(curated_trips(spark, root), folder or refreshed_folder(spark, "trips", root))


def row_audit(spark, root):
    """Input, kept, removed and stored trips of one curation run."""
    return publish.store_with_audit(raw_trips(spark, root), refreshed_folder(spark, "audited-trips", root))


def export_raw_trips_csv(spark, root, folder=None):
    """Raw trips written to and read back from headed CSV."""
    return csv_files.export_raw_trips_csv(raw_trips(spark, root), folder or refreshed_folder(spark, "raw-csv", root))


def publish_reports(spark, root):
    """The eleven reports written as CSV files, with their row counts."""
    base = refreshed_folder(spark, "published", root)
    trips = store.store_curated_trips(curated_trips(spark, root), f"{base}/trips")
    return publish.publish_reports(trips, f"{base}/reports")


def run_trip_etl(spark, root):
    """Full refresh from landed lines to store and reports, with the row audit."""
    return publish.run_trip_etl(spark, _feed_lines(spark, root), refreshed_folder(spark, "etl", root))


def refresh_new_files(spark, root, runs=("2024-07-01 00:00:00", "2024-10-01 00:00:00", "2025-02-01 00:00:00"), folder=None):
    """Store and reports brought up to date by runs that take in only newly landed files."""
    base = folder or scratch_folder(spark, "refreshed")
    for run_at in runs:
        refresh.refresh_new_files(_feed_lines(spark, root), base, run_at)
    return refresh.read_runs(spark, base)


# Reports stored by earlier runs.


def _report_lines(spark, root):
    return read_table(spark, root, "report_lines")


def load_stored_reports(spark, root):
    """Cells of the reports stored by earlier runs."""
    return stored.load_stored_reports(_report_lines(spark, root))


def stored_leaderboard_summary(spark, root):
    """Leaderboard summary of each earlier run."""
    return stored.stored_leaderboard_summary(_report_lines(spark, root))


def stored_revenue_trend(spark, root):
    """Monthly revenue trend of each earlier run."""
    return stored.stored_revenue_trend(_report_lines(spark, root))


def stored_report_reconciliation(spark, root):
    """Whether each earlier run's breakdowns add up to its summary."""
    return stored.stored_report_reconciliation(_report_lines(spark, root))


# Running reports fed by the raw trips table read as a stream.


def _running(spark, root, report):
    base = scratch_folder(spark, f"running-{report}")
    source = spark.readStream.schema(RAW_SCHEMA).parquet(f"{root.rstrip('/')}/{{trip_records.parquet}}")
    query = running.start_running_report(source, report, f"{base}/totals", f"{base}/checkpoint")
    query.awaitTermination()
    return running.READERS[report](spark, f"{base}/totals")


def stream_city_revenue(spark, root):
    """City revenue kept by a streaming query over the raw trips."""
    return _running(spark, root, "city_revenue")


def stream_hourly_demand(spark, root):
    """Peak hours kept by a streaming query over the raw trips."""
    return _running(spark, root, "hourly_demand")


def stream_monthly_trends(spark, root):
    """Monthly trends kept by a streaming query over the raw trips."""
    return _running(spark, root, "monthly_trends")


def stream_business_summary(spark, root):
    """Business summary kept by a streaming query over the raw trips."""
    return _running(spark, root, "business_summary")


def stream_trip_files(spark, root):
    """Curated trips from the landed lines read as a stream."""
    base = scratch_folder(spark, "trip-line-stream")
    lines = spark.readStream.schema(_feed_lines(spark, root).schema).parquet(f"{root.rstrip('/')}/{{trip_feed_lines.parquet}}")
    trip_files.start_trip_line_stream(lines, base).awaitTermination()
    return trip_files.read_line_store(spark, base)


def quarantined_feed_lines(spark, root):
    """Malformed landed lines set aside by ingestion."""
    return feed.quarantined_lines(_feed_lines(spark, root))


def duplicate_trip_audit(spark, root):
    """Trip ids reported more than once."""
    return Q.duplicate_trip_audit(raw_trips(spark, root))


def query_trips(spark, root, sql=WEEKEND_SQL):
    """Answer to any SQL text over the curated trips, as table `trips`."""
    return views.query_trips(curated_trips(spark, root), sql)


def normalized_city_revenue(spark, root):
    """City revenue with case and outer white space of the city ignored."""
    return R.normalized_city_revenue(curated_trips(spark, root))


def driver_shifts(spark, root):
    """Working shifts of each driver, parted by over four hours without a trip."""
    return activity.driver_shifts(curated_trips(spark, root), 240)


def rider_retention(spark, root):
    """Riders of each first month who rode again in later months."""
    return activity.rider_retention(curated_trips(spark, root))


def zone_balance(spark, root):
    """Trips leaving and entering each zone per hour of day."""
    return activity.zone_balance(curated_trips(spark, root))


def demand_forecast(spark, root, start="2024-12-02"):
    """Expected trips per city and hour in the week from a date."""
    return forecast_demand(curated_trips(spark, root), start)


# Trips as they arrive, corrections and cancellations included.


def _arrivals(spark, root):
    return read_table(spark, root, "trip_arrivals")


def deduplicated_trips(spark, root, folder=None):
    """The latest version of each trip, with the eleven reports published over them."""
    base = folder or refreshed_folder(spark, "latest-trips", root)
    versions.latest_versions(_arrivals(spark, root)).write.mode("overwrite").parquet(f"{base}/trips")
    latest = spark.read.parquet(f"{base}/trips")
    curated = store.store_curated_trips(C.curate_trips(latest), f"{base}/curated")
    publish.publish_reports(curated, f"{base}/reports")
    return latest


def revenue_restatement(spark, root):
    """Monthly revenue as first reported and as it finally stands."""
    return versions.revenue_restatement(_arrivals(spark, root))


def trip_history(spark, root, folder=None, as_of="2024-07-01 00:00:00"):
    """Every version of each trip with the time it was current, stored, and the
    eleven reports published as they stood at a past moment."""
    base = folder or refreshed_folder(spark, "trip-history", root)
    versions.trip_history(_arrivals(spark, root)).write.mode("overwrite").parquet(f"{base}/versions")
    history = spark.read.parquet(f"{base}/versions")
    then = store.store_curated_trips(C.curate_trips(versions.current_at(history, as_of)), f"{base}/curated")
    publish.publish_reports(then, f"{base}/reports")
    return history


def _latest_curated(spark, root):
    """Curated trips, each in its latest version."""
    return C.curate_trips(versions.latest_versions(_arrivals(spark, root)))


def fleet_size(spark, root):
    """The most trips under way at one moment, per city and day."""
    return activity.fleet_size(_latest_curated(spark, root))


def rider_scores(spark, root):
    """Riders scored by how recently, how often and for how much they ride."""
    return activity.rider_scores(_latest_curated(spark, root))


def fare_check(spark, root, start="2024-12-01"):
    """Fares of the trips since a date beside those to expect from earlier trips."""
    latest = versions.latest_versions(_arrivals(spark, root))
    return fares.fare_check(C.curate_trips(latest, keep=["arrival_no"]), start)


def late_upload_audit(spark, root):
    """Per day, how long after their end trips arrive and stop changing."""
    return versions.late_upload_audit(_arrivals(spark, root))


def stream_current_trips(spark, root):
    """Curated store of each trip's current version, kept from a stream."""
    base = scratch_folder(spark, "current-trips")
    arrivals = spark.readStream.schema(_arrivals(spark, root).schema).parquet(f"{root.rstrip('/')}/{{trip_arrivals.parquet}}")
    current.start_current_trips(arrivals, base).awaitTermination()
    return current.read_current_trips(spark, base)
