"""Data quality checks and profiles. Each is a single aggregation pass that
returns a DataFrame, so it can be stored, compared or charted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.exact import money_mean, money_sum
from ridelens.functions.times import parse_time_text
from ridelens.functions.columns import level_position


def _sql_text(text: str) -> str:
    """A string literal for SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column, in column order, from one aggregation pass. NaN
    and empty text are values, not NULLs."""
    cols = list(columns) if columns is not None else df.columns
    counts = df.selectExpr(*[f"count_if(`{c}` IS NULL) AS n{i}" for i, c in enumerate(cols)])
    rows = [f"named_struct('column_name', {_sql_text(c)}, 'null_count', n{i})" for i, c in enumerate(cols)]
    return counts.selectExpr(f"inline(array({', '.join(rows)}))")


def value_counts(
    df: DataFrame, column: str, out: str = "trip_count", levels: Sequence[str] | None = None
) -> DataFrame:
    """Frequency of each value, largest first; ties by the declared level
    order when given, else by value, NULL last."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(out))
    ties = [level_position(column, levels)] if levels else []
    return counts.orderBy(F.desc(out), *ties, F.asc_nulls_last(column))


# Trip measures profiled by default.
SUMMARY_COLUMNS = ("distance_km", "fare_amount", "total_amount", "fare_per_km", "trip_duration_minutes")


def numeric_summary(df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Per column: count, mean, least, greatest and sample standard
    deviation of the non-NULL values, unrounded, from one pass."""
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").alias("value_count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
            F.col(f"s{i}").alias("stddev"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _number_text_sql(ref: str, data_type: T.DataType) -> str:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # The shortest digits, through a decimal wide enough for them; numbers
        # that no decimal holds keep their exponent.
        digits = f"CAST({ref} AS STRING)"
        tries = [f"try_cast({digits} AS DECIMAL(38,{places}))" for places in (0, 18, 37)]
        plain = [f"CASE WHEN CAST({d} AS DOUBLE) = {ref} THEN regexp_replace(format_number({d}, '0.{'#' * 37}'), '\\\\.$', '') END" for d in tries]
        return f"coalesce({', '.join(plain)}, {digits})"
    return f"CAST({ref} AS STRING)"


def describe_table(df: DataFrame) -> DataFrame:
    """For every numeric and text column, in order: count, mean and sample
    deviation (NULL for text), and least and greatest value as text.
    Numbers are written in the shortest form that reads back to the same
    value, whole numbers without a decimal point; NaN is greater than every
    number. One aggregation pass, built as SQL expressions."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.StringType))]
    aggs, rows = [], []
    for i, f in enumerate(fields):
        c = f"`{f.name}`"
        numeric = isinstance(f.dataType, T.NumericType)
        aggs += [f"count({c}) AS c{i}", f"min({c}) AS lo{i}", f"max({c}) AS hi{i}"]
        if numeric:
            aggs += [f"avg(CAST({c} AS DOUBLE)) AS m{i}", f"stddev_samp(CAST({c} AS DOUBLE)) AS s{i}"]
            mean, dev = f"m{i}", f"s{i}"
            lo, hi = _number_text_sql(f"lo{i}", f.dataType), _number_text_sql(f"hi{i}", f.dataType)
        else:
            mean = dev = "CAST(NULL AS DOUBLE)"
            lo, hi = f"lo{i}", f"hi{i}"
        rows.append(
            f"named_struct('column_name', {_sql_text(f.name)}, 'value_count', c{i}, 'mean', {mean}, "
            f"'stddev', {dev}, 'min_value', {lo}, 'max_value', {hi})"
        )
    return df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))")


def dataset_profile(raw: DataFrame) -> DataFrame:
    """One row over raw trips: rows, first and last parsable pickup,
    distinct cities, drivers and riders, revenue, mean fare and distance
    (NULL and NaN left out, money and means rounded half-up)."""
    pickup = F.col("pickup_time")
    if dict(raw.dtypes).get("pickup_time") == "string":
        pickup = parse_time_text(pickup)
    return raw.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("rider_id").alias("riders"),
        money_sum("total_amount").alias("total_revenue"),
        money_mean("fare_amount").alias("avg_fare"),
        money_mean("distance_km").alias("avg_distance"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, and the table's
    row and column counts."""
    fields = df.schema.fields
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n").alias("row_count"),
            F.lit(len(fields)).alias("column_count"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(*rows)))


def duplicate_trip_audit(raw: DataFrame, key: str = "trip_id") -> DataFrame:
    """Trip ids reported more than once: rows, distinct versions (rows that
    differ in any column) and exact copies (rows minus versions), most
    repeated first. Rows without an id are left out. Two grouped
    aggregations, both partially aggregated before their shuffle; rows are
    told apart by 128 bits of hashes, so only those are shuffled."""
    # Hashes pass over NULLs, so where they are is hashed too.
    content = [F.array(*[F.col(c).isNull() for c in raw.columns]), *raw.columns]
    row_hash = F.struct(F.xxhash64(*content), F.xxhash64(F.lit("again"), *content)).alias("row_hash")
    versions = raw.filter(F.col(key).isNotNull()).groupBy(key, row_hash).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy(key).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    return (
        per_id.filter(F.col("rows") > 1)
        .select(key, "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_copies"))
        .orderBy(F.desc("rows"), F.asc(key))
    )
