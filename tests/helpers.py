"""Shared helpers for the tests: building raw trips and comparing rows."""

from __future__ import annotations

import math

from ridelens.schema import RAW_COLUMNS, RAW_SCHEMA

# A made-up valid trip; tests change only the fields they are about.
BASE_TRIP = {
    "trip_id": "TRP00000000001",
    "driver_id": "DRV00000001",
    "rider_id": "RDR000000001",
    "vendor_id": 1,
    "city": "Oakhollow",
    "pickup_loc": 10,
    "drop_loc": 20,
    "distance_km": 10.0,
    "pickup_time": "2024-05-10 10:00:00",
    "num_passengers": 1,
    "rate_code": 1,
    "payment_type": "Cash",
    "drop_time": "2024-05-10 10:30:00",
    "fare_amount": 100.0,
    "driver_tip": 0.0,
    "toll_amt": 0.0,
    "mta_tax": 5.0,
    "total_amount": 105.0,
    "rating": 4.0,
    "stored_flag": "Y",
}


def trips(spark, *changes):
    """Raw trips: one row per dict of changes to the base trip."""
    rows = []
    for i, ch in enumerate(changes):
        row = dict(BASE_TRIP, trip_id=f"TRP{i:011d}")
        row.update(ch)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def norm(value, places=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    return value


def rows_of(df_or_rows, places=6):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(norm(v, places) for v in r) for r in rows]


def multiset(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))
