"""Dashboard slices and previews of curated trips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _day_start(day) -> F.Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day).cast("timestamp_ntz")


def slice_trips(
    trips: DataFrame,
    start=None,
    end=None,
    cities: Iterable[str] | None = None,
    payment_types: Iterable[str] | None = None,
    distance_category: str | None = None,
) -> DataFrame:
    """Rows that meet every given filter: pickup on or after `start`, pickup
    before the day after `end` (both dates inclusive), city and payment type
    in their sets and the distance band equal to `distance_category`, all by
    exact text. A NULL in a filtered column fails; absent filters pass all.

    The filters compare bare columns with literals, so on stored trips they
    reach the Parquet scan, and a city set prunes the city directories.
    """
    conds = []
    if start is not None:
        conds.append(F.col("pickup_time") >= _day_start(start))
    if end is not None:
        end_day = dt.date.fromisoformat(end) if isinstance(end, str) else end
        conds.append(F.col("pickup_time") < _day_start(end_day + dt.timedelta(days=1)))
    if cities is not None:
        conds.append(F.col("city").isin(list(cities)))
    if payment_types is not None:
        conds.append(F.col("payment_type").isin(list(payment_types)))
    if distance_category is not None:
        conds.append(F.col("distance_category") == F.lit(distance_category))
    out = trips
    for c in conds:
        out = out.filter(c)
    return out


# Columns shown in a preview of curated trips.
PREVIEW_COLUMNS = ("trip_id", "city", "distance_km", "fare_per_km", "distance_category", "time_of_day", "pickup_hour")


def preview(trips: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, n: int = 10) -> DataFrame:
    """The first n rows by trip id (NULL last), ties broken by the other
    shown columns, projected to `columns`."""
    cols = list(columns)
    return trips.select(*cols).orderBy(*[F.asc_nulls_last(c) for c in cols]).limit(n)
