"""Cleaning and enrichment of raw trips.

Each step is a projection or a filter, so Catalyst collapses the chain into
one pass over the input that keeps whole-stage code generation. The only
global value, the mean rating used for imputation, is a scalar subquery: it
is computed once, in its own small aggregate over the rating column only,
and never travels through Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.columns import literal_lookup
from ridelens.functions.exact import money_mean, ratio_half_up
from ridelens.functions.times import parse_time_text, seconds_between
from ridelens.schema import (
    CURATED_COLUMNS,
    DISTANCE_BANDS,
    DISTANCE_BOUNDS,
    RATE_TYPES,
    TIME_OF_DAY_BANDS,
    TIME_OF_DAY_STARTS,
    VENDOR_NAMES,
)

# The four measures a valid trip must have positive, in reporting order.
VALIDITY_COLUMNS = ("fare_amount", "distance_km", "total_amount", "trip_duration_minutes")


def parse_times(df: DataFrame, columns: Sequence[str] = ("pickup_time", "drop_time")) -> DataFrame:
    """Turn time text into zone-less timestamps; text that is not exactly
    yyyy-MM-dd HH:mm:ss or not a real time becomes NULL. Columns that are
    already timestamps pass through unchanged.

    The parsed values come out of a one-row generator, so the columns
    derived from them afterwards read each parsed value instead of
    re-evaluating the parse; this halves the cost of enrichment."""
    types = dict(df.dtypes)
    parsed = [c for c in columns if types.get(c) == "string"]
    if not parsed:
        return df
    rest = [c for c in df.columns if c not in parsed]
    out = df.select(*rest, F.inline(F.array(F.struct(*[parse_time_text(c).alias(c) for c in parsed]))))
    return out.select(*df.columns)


def add_calendar_parts(df: DataFrame, source: str = "pickup_time", prefix: str = "pickup") -> DataFrame:
    """Add year, month, day of month, hour and day of week (Sunday = 1)."""
    t = F.col(source)
    return df.withColumns(
        {
            f"{prefix}_year": F.year(t),
            f"{prefix}_month": F.month(t),
            f"{prefix}_day": F.dayofmonth(t),
            f"{prefix}_hour": F.hour(t),
            f"{prefix}_dayofweek": F.dayofweek(t),
        }
    )


def add_duration(df: DataFrame, start: str = "pickup_time", end: str = "drop_time") -> DataFrame:
    """Add trip_duration_minutes: whole seconds from start to end over 60,
    signed and unrounded; NULL if either time is NULL."""
    return df.withColumn(
        "trip_duration_minutes", seconds_between(start, end).cast("double") / F.lit(60.0)
    )


def fare_per_km(fare: str = "fare_amount", distance: str = "distance_km") -> Column:
    """fare / distance from the written values, rounded half-up to 2 places
    when the distance is positive; 0 when it is 0, negative or NULL."""
    d = F.col(distance)
    return F.when(d > 0, ratio_half_up(fare, distance, 2)).otherwise(F.lit(0.0))


def add_fare_per_km(df: DataFrame) -> DataFrame:
    """Add fare_per_km (see `fare_per_km`)."""
    return df.withColumn("fare_per_km", fare_per_km())


def distance_band(
    column: str = "distance_km",
    bounds: Sequence[float] = DISTANCE_BOUNDS,
    labels: Sequence[str] = DISTANCE_BANDS,
) -> Column:
    """Right-closed distance bands: value <= bounds[i] gives labels[i]; the
    last label takes the rest, including NULL and NaN."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one label more than bounds")
    c = F.col(column)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = c <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def add_distance_category(df: DataFrame, bounds=DISTANCE_BOUNDS, labels=DISTANCE_BANDS) -> DataFrame:
    """Add distance_category from distance_km."""
    return df.withColumn("distance_category", distance_band("distance_km", bounds, labels))


def hour_band(
    hour,
    starts: Sequence[int] = TIME_OF_DAY_STARTS,
    labels: Sequence[str] = TIME_OF_DAY_BANDS,
) -> Column:
    """Left-closed hour bands: starts[i] <= hour < starts[i+1] gives
    labels[i]; hours outside every band, and NULL, take the last label."""
    if len(labels) != len(starts):
        raise ValueError("need one label per band start")
    h = hour if isinstance(hour, Column) else F.col(hour)
    expr = None
    for lo, hi, label in zip(starts[:-1], starts[1:], labels[:-1]):
        cond = (h >= F.lit(lo)) & (h < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def add_time_of_day(df: DataFrame, starts=TIME_OF_DAY_STARTS, labels=TIME_OF_DAY_BANDS) -> DataFrame:
    """Add time_of_day from pickup_hour, adding pickup_hour first if absent."""
    if "pickup_hour" not in df.columns:
        df = df.withColumn("pickup_hour", F.hour("pickup_time"))
    return df.withColumn("time_of_day", hour_band("pickup_hour", starts, labels))


def mean_rating(df: DataFrame, column: str = "rating", places: int = 1) -> DataFrame:
    """One-row aggregate: the exact mean of the non-NULL ratings of every
    row, rounded half-up; NULL when there are none."""
    return df.agg(money_mean(column, places).alias("mean_rating"))


def impute_rating(
    df: DataFrame, column: str = "rating", out: str = "rating_filled", mean_over: DataFrame | None = None
) -> DataFrame:
    """Add `out` = the rating, or the table-wide mean rating (1 place) where
    it is NULL. The mean covers every input row, repeats included, so apply
    this before any filter that should not change it. `mean_over` names an
    equivalent, cheaper input for the mean (the same rows before row-wise
    enrichment), so the mean's scan reads the rating column only."""
    mean = mean_rating(mean_over if mean_over is not None else df, column).scalar()
    return df.withColumn(out, F.coalesce(F.col(column), mean))


def positive_number(column: str) -> Column:
    """True when the column holds a number above 0; false for NaN (which
    Spark orders above every number), NULL for NULL. Durations come from
    whole seconds and are never NaN."""
    c = F.col(column)
    if column == "trip_duration_minutes":
        return c > 0
    return (c > 0) & ~F.isnan(c)


def valid_trip() -> Column:
    """True when fare, distance, total and duration are all positive numbers."""
    return reduce(and_, map(positive_number, VALIDITY_COLUMNS))


def keep_valid_trips(df: DataFrame) -> DataFrame:
    """Keep the valid trips (see `valid_trip`); NULL or NaN in any of the four
    drops the row. No deduplication."""
    return df.filter(valid_trip())


def failed_checks() -> Column:
    """Names of the validity columns that are NULL, NaN, 0 or negative."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(positive_number(c), F.lit(False)), F.lit(c)) for c in VALIDITY_COLUMNS])
    )


def rejected_trips(df: DataFrame) -> DataFrame:
    """The rows `keep_valid_trips` drops, each with `failed_checks`, the
    array of the checks it fails; together with the kept rows this is the
    whole input, each row once."""
    return df.withColumn("failed_checks", failed_checks()).filter(F.size("failed_checks") > 0)


def label_codes(df: DataFrame, column: str, labels: dict, out: str) -> DataFrame:
    """Add `out`, the label of each code in `column`; unknown codes and NULL
    give NULL."""
    return df.withColumn(out, literal_lookup(labels, column))


def label_rate_codes(df: DataFrame) -> DataFrame:
    """Add rate_type, the tariff name of rate_code."""
    return label_codes(df, "rate_code", RATE_TYPES, "rate_type")


def label_vendors(df: DataFrame) -> DataFrame:
    """Add vendor_name, the fleet vendor of vendor_id."""
    return label_codes(df, "vendor_id", VENDOR_NAMES, "vendor_name")


def enrich_trips(raw: DataFrame) -> DataFrame:
    """Parse times and add the nine row-wise derived columns (everything
    curation adds except the imputed rating)."""
    return (
        raw.transform(parse_times)
        .transform(add_calendar_parts)
        .transform(add_duration)
        .transform(add_fare_per_km)
        .transform(add_distance_category)
        .withColumn("time_of_day", hour_band("pickup_hour"))
    )


def curate_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and enrich raw trips: 20 columns in, 30 out (plus any `keep`
    columns, such as the source file and line, at the end).

    Times are parsed strictly, ten columns are derived, missing ratings are
    filled with the mean rating of all input rows (valid or not), and rows
    that fail the validity rule are dropped. Repeated rows and trip ids are
    kept: deduplication is a separate decision.
    """
    enriched = impute_rating(enrich_trips(raw), mean_over=raw)
    return keep_valid_trips(enriched).select(*CURATED_COLUMNS, *keep)


def curate_with_rating(raw: DataFrame, fallback_rating, keep: Sequence[str] = ()) -> DataFrame:
    """Curation with a given fill value for missing ratings instead of the
    table-wide mean, for inputs that arrive in pieces, such as a stream,
    where the mean over all rows is not known yet. None leaves them NULL."""
    enriched = enrich_trips(raw).withColumn(
        "rating_filled",
        F.coalesce(F.col("rating"), F.lit(fallback_rating).cast(T.DoubleType())),
    )
    return keep_valid_trips(enriched).select(*CURATED_COLUMNS, *keep)
