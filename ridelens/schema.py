"""Column layouts, code lists and category orders shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 raw trip columns in file order, with their declared types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.StringType()),
    ("driver_id", T.StringType()),
    ("rider_id", T.StringType()),
    ("vendor_id", T.IntegerType()),
    ("city", T.StringType()),
    ("pickup_loc", T.IntegerType()),
    ("drop_loc", T.IntegerType()),
    ("distance_km", T.DoubleType()),
    ("pickup_time", T.StringType()),
    ("num_passengers", T.IntegerType()),
    ("rate_code", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("drop_time", T.StringType()),
    ("fare_amount", T.DoubleType()),
    ("driver_tip", T.DoubleType()),
    ("toll_amt", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("rating", T.DoubleType()),
    ("stored_flag", T.StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# The ten columns that curation adds, in order.
DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("pickup_year", T.IntegerType()),
    ("pickup_month", T.IntegerType()),
    ("pickup_day", T.IntegerType()),
    ("pickup_hour", T.IntegerType()),
    ("pickup_dayofweek", T.IntegerType()),
    ("trip_duration_minutes", T.DoubleType()),
    ("fare_per_km", T.DoubleType()),
    ("distance_category", T.StringType()),
    ("time_of_day", T.StringType()),
    ("rating_filled", T.DoubleType()),
]

_TIME_COLUMNS = {"pickup_time", "drop_time"}
CURATED_FIELDS: list[tuple[str, T.DataType]] = [
    (n, T.TimestampNTZType() if n in _TIME_COLUMNS else t) for n, t in RAW_FIELDS
] + DERIVED_FIELDS
CURATED_COLUMNS = [name for name, _ in CURATED_FIELDS]
CURATED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CURATED_FIELDS])

# Tariff names by rate code.
RATE_TYPES = {
    1: "Standard",
    2: "Airport",
    3: "Connaught Place",
    4: "Noida",
    5: "Negotiated Fare",
    6: "Pooled Ride",
}

# Fleet vendor names by vendor code.
VENDOR_NAMES = {1: "TaxiTech Inc.", 2: "DataCollectors Inc."}

# Distance bands: upper bounds in km (right-closed) and their labels, in order.
DISTANCE_BOUNDS = (5.0, 15.0, 30.0)
DISTANCE_BANDS = ("Short", "Medium", "Long", "Very Long")

# Time-of-day bands: starting hours (left-closed) and labels, in clock order;
# hours before the first start and from the last start on are Night.
TIME_OF_DAY_STARTS = (5, 12, 17, 21)
TIME_OF_DAY_BANDS = ("Morning", "Afternoon", "Evening", "Night")

# Names of the eleven published reports, in publishing order.
REPORT_NAMES = (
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
)

# Column layout of each published report.
REPORT_SCHEMAS = {
    "city_revenue_analysis": "city string, trip_count bigint, total_revenue double, "
    "avg_revenue_per_trip double, avg_distance_km double, total_distance_km double",
    "peak_hours_analysis": "hour int, trip_count bigint, hourly_revenue double, avg_fare double, time_of_day string",
    "fare_per_km_analysis": "city string, avg_fare_per_km double, min_fare_per_km double, "
    "max_fare_per_km double, trip_count bigint",
    "payment_type_analysis": "payment_type string, trip_count bigint, percentage double, "
    "total_revenue double, avg_transaction_value double",
    "distance_category_analysis": "distance_category string, trip_count bigint, avg_distance double, "
    "avg_fare double, avg_duration_min double, total_revenue double",
    "top_drivers": "driver_id string, total_trips bigint, total_revenue double, "
    "avg_revenue_per_trip double, avg_rating double, total_distance_km double",
    "time_of_day_analysis": "time_of_day string, trip_count bigint, total_revenue double, "
    "avg_fare double, avg_distance double",
    "rate_code_analysis": "rate_code int, rate_type string, trip_count bigint, avg_fare double, total_revenue double",
    "monthly_trends": "month int, trip_count bigint, monthly_revenue double, avg_fare double, "
    "active_drivers bigint, active_riders bigint",
    "vendor_comparison": "vendor_id int, vendor_name string, trip_count bigint, total_revenue double, "
    "avg_fare double, avg_rating double, avg_distance double",
    "business_summary": "total_trips bigint, cities_covered bigint, total_drivers bigint, total_riders bigint, "
    "total_revenue double, avg_fare double, avg_distance double, avg_duration_min double, avg_rating double",
}
