"""The fixed report set over curated trips.

Every report is one grouped aggregate: Spark aggregates partially within each
input partition before the shuffle, so a key holding a third of all trips
(one fleet login, one large city) costs one partial row per partition, not a
hot task. Sums are exact decimals and means are rounded half-up once (see
`ridelens.functions.exact`), so results do not depend on partitioning.
Output order is part of each report; ties are broken by the group key.

Most reports are a final projection of grouped exact totals (sums and
counts per group). Computed directly, the totals come from the trips;
when the whole report set is published, they roll up from one small trip
cube built in a single pass, so the trips are read once for eight reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import literal_lookup
from ridelens.functions.exact import (
    half_up_div,
    mean_of_parts,
    minutes_mean,
    money_mean,
    money_sum,
    sum_of_parts,
    sum_parts,
    whole_seconds,
)
from ridelens.operators.curate import hour_band
from ridelens.operators.ordering import order_by_levels, top_k
from ridelens.operators.windows import share_of_total
from ridelens.schema import DISTANCE_BANDS, RATE_TYPES, TIME_OF_DAY_BANDS, VENDOR_NAMES

# Size of the HyperLogLog sketches behind approximate distinct counts:
# 2**14 buckets, a relative standard error of about 0.8%, so estimates lie
# well within 5% of the exact count. The sketch is an object buffer of a few
# kilobytes per group and partition, and sketches merge across partitions.
APPROX_LG_BUCKETS = 14


def approx_distinct(column: str, lg_buckets: int = APPROX_LG_BUCKETS) -> Column:
    """Aggregate: estimated number of distinct non-NULL values. Sketches skip
    empty text, so each value goes in behind a letter."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(column).cast("string")), lg_buckets))


def _trips(name: str = "trip_count") -> Column:
    return F.count(F.lit(1)).alias(name)


# Trip columns whose exact sums and counts the totals keep, by short name.
MEASURE_COLUMNS = {"total": "total_amount", "km": "distance_km", "fare": "fare_amount", "stars": "rating_filled"}


def partials(measures: Sequence[str]) -> list[Column]:
    """Aggregates that hold the measures of a group and add up over groups."""
    out = [F.count(F.lit(1)).alias("trips")]
    for m in measures:
        if m == "secs":
            secs = F.expr(whole_seconds("trip_duration_minutes"))
            out += [F.sum(secs).alias("secs_sum"), F.count(secs).alias("secs_n")]
        elif m == "fpk":
            positive = "CASE WHEN fare_per_km > 0 THEN fare_per_km END"
            out += [*sum_parts(f"({positive})", m), F.expr(f"min({positive})").alias("fpk_min"), F.expr(f"max({positive})").alias("fpk_max")]
        else:
            out += sum_parts(MEASURE_COLUMNS[m], m)
    return out


def totals(trips: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per group of `keys`: trips, and the exact sum and count of each
    measure (total, km, fare, stars, secs for whole seconds of duration,
    fpk for positive fare per km with its least and greatest value)."""
    return trips.groupBy(*keys).agg(*partials(measures))


def rollup(fine: DataFrame, keys: Sequence[str], measures: Sequence[str], *more: Column) -> DataFrame:
    """Totals of a coarser grouping, added up from finer totals. Exact sums
    and counts add up without any rounding, so the result equals `totals`
    computed from the trips. `more` aggregates come on top."""
    aggs = [*more, F.sum("trips").alias("trips")]
    for m in measures:
        parts = ("sum", "n") if m == "secs" else ("sum", "rest", "n")
        aggs += [F.sum(f"{m}_{part}").alias(f"{m}_{part}") for part in parts]
        if m == "fpk":
            aggs += [F.min("fpk_min").alias("fpk_min"), F.max("fpk_max").alias("fpk_max")]
    return fine.groupBy(*keys).agg(*aggs)


def mean_of(m: str) -> Column:
    """The mean of a measure from its totals, rounded half-up."""
    return half_up_div("secs_sum", "(secs_n * 60)", 2) if m == "secs" else mean_of_parts(m)


def _count() -> Column:
    return F.col("trips").cast("long").alias("trip_count")


def _city_revenue(t: DataFrame) -> DataFrame:
    report = t.select(
        "city",
        _count(),
        sum_of_parts("total").alias("total_revenue"),
        mean_of("total").alias("avg_revenue_per_trip"),
        mean_of("km").alias("avg_distance_km"),
        sum_of_parts("km").alias("total_distance_km"),
    )
    return top_k(report, "total_revenue", tie_break=["city"])


def _peak_hours(t: DataFrame) -> DataFrame:
    return t.select(
        F.col("pickup_hour").alias("hour"),
        _count(),
        sum_of_parts("total").alias("hourly_revenue"),
        mean_of("total").alias("avg_fare"),
        hour_band("pickup_hour").alias("time_of_day"),
    ).orderBy(F.asc_nulls_last("hour"))


def _fare_per_km(t: DataFrame) -> DataFrame:
    report = t.filter(F.col("fpk_n") > 0).select(
        "city",
        mean_of("fpk").alias("avg_fare_per_km"),
        F.col("fpk_min").alias("min_fare_per_km"),
        F.col("fpk_max").alias("max_fare_per_km"),
        F.col("fpk_n").cast("long").alias("trip_count"),
    )
    return top_k(report, "avg_fare_per_km", tie_break=["city"])


def _payment_types(t: DataFrame) -> DataFrame:
    report = t.select(
        "payment_type",
        _count(),
        sum_of_parts("total").alias("total_revenue"),
        mean_of("total").alias("avg_transaction_value"),
    )
    report = share_of_total(report, "trip_count", "percentage")
    report = report.select("payment_type", "trip_count", "percentage", "total_revenue", "avg_transaction_value")
    return top_k(report, "trip_count", tie_break=["payment_type"])


def _distance_bands(t: DataFrame) -> DataFrame:
    report = t.select(
        "distance_category",
        _count(),
        mean_of("km").alias("avg_distance"),
        mean_of("fare").alias("avg_fare"),
        mean_of("secs").alias("avg_duration_min"),
        sum_of_parts("total").alias("total_revenue"),
    )
    return order_by_levels(report, "distance_category", DISTANCE_BANDS)


def _time_of_day(t: DataFrame) -> DataFrame:
    report = t.select(
        "time_of_day",
        _count(),
        sum_of_parts("total").alias("total_revenue"),
        mean_of("total").alias("avg_fare"),
        mean_of("km").alias("avg_distance"),
    )
    return order_by_levels(report, "time_of_day", TIME_OF_DAY_BANDS)


def _rate_codes(t: DataFrame) -> DataFrame:
    report = t.select(
        "rate_code",
        literal_lookup(RATE_TYPES, "rate_code").alias("rate_type"),
        _count(),
        mean_of("fare").alias("avg_fare"),
        sum_of_parts("total").alias("total_revenue"),
    )
    return top_k(report, "trip_count", tie_break=["rate_code"])


def _vendors(t: DataFrame) -> DataFrame:
    return t.select(
        "vendor_id",
        literal_lookup(VENDOR_NAMES, "vendor_id").alias("vendor_name"),
        _count(),
        sum_of_parts("total").alias("total_revenue"),
        mean_of("total").alias("avg_fare"),
        mean_of("stars").alias("avg_rating"),
        mean_of("km").alias("avg_distance"),
    ).orderBy(F.asc_nulls_last("vendor_id"))


def _per_city_hours(t: DataFrame) -> DataFrame:
    return t.select(
        "city",
        F.col("pickup_hour").alias("hour"),
        _count(),
        sum_of_parts("total").alias("hourly_revenue"),
        mean_of("total").alias("avg_fare"),
        hour_band("pickup_hour").alias("time_of_day"),
    ).orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("hour"))


# Reports that are a final projection of grouped totals: group keys,
# measures and the projection.
TOTALS_REPORTS = {
    "city_revenue_analysis": (("city",), ("total", "km"), _city_revenue),
    "peak_hours_analysis": (("pickup_hour",), ("total",), _peak_hours),
    "fare_per_km_analysis": (("city",), ("fpk",), _fare_per_km),
    "payment_type_analysis": (("payment_type",), ("total",), _payment_types),
    "distance_category_analysis": (("distance_category",), ("km", "fare", "secs", "total"), _distance_bands),
    "time_of_day_analysis": (("time_of_day",), ("total", "km"), _time_of_day),
    "rate_code_analysis": (("rate_code",), ("fare", "total"), _rate_codes),
    "vendor_comparison": (("vendor_id",), ("total", "stars", "km"), _vendors),
}

# Keys and measures of the trip cube from which all of the above roll up.
CUBE_KEYS = ("city", "pickup_hour", "time_of_day", "payment_type", "distance_category", "rate_code", "vendor_id")
CUBE_MEASURES = ("total", "km", "fare", "stars", "secs", "fpk")


def trip_cube(trips: DataFrame, *more: str) -> DataFrame:
    """Exact totals per combination of the low-cardinality report keys, and of
    `more` columns.
    Its size is bounded by the product of the key domains (cities, 24
    hours, payment types, 4 bands, rate codes, vendors), not by the number
    of trips, and every report in `TOTALS_REPORTS` rolls up from it."""
    return totals(trips, (*CUBE_KEYS, *more), CUBE_MEASURES)


def report_from_cube(cube: DataFrame, name: str) -> DataFrame:
    """A report of `TOTALS_REPORTS` from the trip cube."""
    keys, measures, final = TOTALS_REPORTS[name]
    return final(rollup(cube, keys, measures))


# Measures kept per driver and month, and the reports that roll up from those
# totals, from the months that riders rode in, and from the trip cube.
MEMBER_KEYS = ("kind", "member", "month")
MEMBER_MEASURES = ("total", "km", "stars", "secs")
MEMBER_REPORTS = ("top_drivers", "monthly_trends", "business_summary")


def member_cube(trips: DataFrame, *more: str) -> DataFrame:
    """Exact totals per driver and month, and one row without any per rider and
    month: (kind, member, month, ...), where `kind` is driver or rider. `more`
    columns split those rows further. A trip
    counts for its driver only, so the totals of all rows are those of all trips,
    and a distinct driver or rider is a member. A login that a whole fleet shares
    is one row per month. Riders are far more than drivers, so they are gathered
    apart, as keys only: tasks then hold no empty totals for them."""
    keys = (*MEMBER_KEYS, *more)

    def keyed(kind: str) -> DataFrame:
        return trips.withColumns({"kind": F.lit(kind), "member": F.col(f"{kind}_id"), "month": F.col("pickup_month")})

    riders = keyed("rider").select(*keys).distinct()
    return totals(keyed("driver"), keys, MEMBER_MEASURES).unionByName(riders, allowMissingColumns=True)


def report_from_members(members: DataFrame, cube: DataFrame, name: str) -> DataFrame:
    """A report of `MEMBER_REPORTS` from the member and trip cubes."""
    revenue, fare = sum_of_parts("total"), mean_of("total")
    if name == "top_drivers":
        drivers = rollup(members.where("kind = 'driver'"), ["member"], MEMBER_MEASURES).select(
            F.col("member").alias("driver_id"),
            _count().alias("total_trips"),
            revenue.alias("total_revenue"),
            fare.alias("avg_revenue_per_trip"),
            mean_of("stars").alias("avg_rating"),
            sum_of_parts("km").alias("total_distance_km"),
        )
        return top_k(drivers, "total_revenue", 20, tie_break=["driver_id"])
    if name == "monthly_trends":
        # A member has one row per month.
        active = [F.count(F.when(F.col("kind") == kind, F.col("member"))).alias(f"active_{kind}s") for kind in ("driver", "rider")]
        months = rollup(members, ["month"], MEMBER_MEASURES, *active)
        return months.select(
            "month", _count(), revenue.alias("monthly_revenue"), fare.alias("avg_fare"), "active_drivers", "active_riders"
        ).orderBy(F.asc_nulls_last("month"))
    each = members.select("kind", "member").distinct()
    known = each.agg(*[F.count(F.when(F.col("kind") == kind, F.col("member"))).alias(f"total_{kind}s") for kind in ("driver", "rider")])
    return rollup(cube, [], MEMBER_MEASURES).crossJoin(known).select(
        F.coalesce(_count(), F.lit(0)).alias("total_trips"),
        cube.agg(F.count_distinct("city")).scalar().alias("cities_covered"),
        "total_drivers",
        "total_riders",
        revenue.alias("total_revenue"),
        fare.alias("avg_fare"),
        mean_of("km").alias("avg_distance"),
        mean_of("secs").alias("avg_duration_min"),
        mean_of("stars").alias("avg_rating"),
    )


def _direct(name: str, trips: DataFrame) -> DataFrame:
    keys, measures, final = TOTALS_REPORTS[name]
    return final(totals(trips, keys, measures))


def city_revenue_analysis(trips: DataFrame) -> DataFrame:
    """Revenue, trips and distance per city, largest revenue first."""
    return _direct("city_revenue_analysis", trips)


def normalized_city_revenue(trips: DataFrame) -> DataFrame:
    """`city_revenue_analysis` with spellings of a city that differ only in case
    or in white space around them, of any script, counted as one."""
    outer_space = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    return city_revenue_analysis(trips.withColumn("city", F.lower(F.regexp_replace("city", outer_space, ""))))


def peak_hours_analysis(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup hour, with the hour's time-of-day band."""
    return _direct("peak_hours_analysis", trips)


def fare_per_km_analysis(trips: DataFrame) -> DataFrame:
    """Mean, least and greatest per-trip fare per km per city, over trips
    with a positive ratio; the mean is of the rounded per-trip ratios."""
    return _direct("fare_per_km_analysis", trips.filter(F.col("fare_per_km") > 0))


def payment_type_analysis(trips: DataFrame) -> DataFrame:
    """Trips, share of trips, revenue and mean transaction per payment type."""
    return _direct("payment_type_analysis", trips)


def distance_category_analysis(trips: DataFrame) -> DataFrame:
    """Trips, mean distance, mean fare (fare_amount), mean duration and
    revenue per distance band, in band order."""
    return _direct("distance_category_analysis", trips)


def time_of_day_analysis(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean total and mean distance per time-of-day band."""
    return _direct("time_of_day_analysis", trips)


def rate_code_analysis(trips: DataFrame) -> DataFrame:
    """Trips, mean fare (fare_amount) and revenue per tariff code, most used
    first; unknown codes keep a NULL name."""
    return _direct("rate_code_analysis", trips)


def vendor_comparison(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean total, mean rating and mean distance per vendor."""
    return _direct("vendor_comparison", trips)


def per_city_peak_hours(trips: DataFrame) -> DataFrame:
    """Trips and revenue per city and pickup hour, with the hour's band."""
    return _per_city_hours(totals(trips, ("city", "pickup_hour"), ("total",)))


def driver_totals(trips: DataFrame) -> DataFrame:
    """Per driver: trips, revenue, mean revenue, mean rating and distance."""
    return trips.groupBy("driver_id").agg(
        _trips("total_trips"),
        money_sum("total_amount").alias("total_revenue"),
        money_mean("total_amount").alias("avg_revenue_per_trip"),
        money_mean("rating_filled").alias("avg_rating"),
        money_sum("distance_km").alias("total_distance_km"),
    )


def top_drivers(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k drivers with the highest revenue; ties by driver id, NULL last."""
    return top_k(driver_totals(trips), "total_revenue", k, tie_break=["driver_id"])


def _monthly(trips: DataFrame, drivers: Column, riders: Column) -> DataFrame:
    return (
        trips.groupBy(F.col("pickup_month").alias("month"))
        .agg(
            _trips(),
            money_sum("total_amount").alias("monthly_revenue"),
            money_mean("total_amount").alias("avg_fare"),
            drivers.alias("active_drivers"),
            riders.alias("active_riders"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def monthly_trends(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean total and exact distinct drivers and riders per
    calendar month; years are merged."""
    return _monthly(trips, F.count_distinct("driver_id"), F.count_distinct("rider_id"))


def approx_monthly_trends(trips: DataFrame, lg_buckets: int = APPROX_LG_BUCKETS) -> DataFrame:
    """`monthly_trends` with HyperLogLog estimates of the distinct drivers
    and riders: one aggregation with fixed-size sketches instead of the
    expand-and-shuffle plan that exact distinct counts need."""
    return _monthly(trips, approx_distinct("driver_id", lg_buckets), approx_distinct("rider_id", lg_buckets))


def _summary_measures() -> list[Column]:
    return [
        money_sum("total_amount").alias("total_revenue"),
        money_mean("total_amount").alias("avg_fare"),
        money_mean("distance_km").alias("avg_distance"),
        minutes_mean("trip_duration_minutes").alias("avg_duration_min"),
        money_mean("rating_filled").alias("avg_rating"),
    ]


def business_summary(trips: DataFrame) -> DataFrame:
    """One row: trips, distinct cities, drivers and riders, revenue and the
    means of total, distance, duration and rating. Empty input gives one
    row of zero counts and NULL measures."""
    return trips.agg(
        _trips("total_trips"),
        F.count_distinct("city").alias("cities_covered"),
        F.count_distinct("driver_id").alias("total_drivers"),
        F.count_distinct("rider_id").alias("total_riders"),
        *_summary_measures(),
    )


def approx_business_summary(trips: DataFrame, lg_buckets: int = APPROX_LG_BUCKETS) -> DataFrame:
    """`business_summary` with HyperLogLog estimates of the distinct counts."""
    return trips.agg(
        _trips("total_trips"),
        approx_distinct("city", lg_buckets).alias("cities_covered"),
        approx_distinct("driver_id", lg_buckets).alias("total_drivers"),
        approx_distinct("rider_id", lg_buckets).alias("total_riders"),
        *_summary_measures(),
    )


def per_city_business_summary(trips: DataFrame) -> DataFrame:
    """The business summary of each city, as if each were sliced alone."""
    return (
        trips.groupBy("city")
        .agg(
            _trips("total_trips"),
            F.count_distinct("driver_id").alias("total_drivers"),
            F.count_distinct("rider_id").alias("total_riders"),
            *_summary_measures(),
        )
        .orderBy(F.asc_nulls_last("city"))
    )


# Each published report by name.
REPORTS = {
    "city_revenue_analysis": city_revenue_analysis,
    "peak_hours_analysis": peak_hours_analysis,
    "fare_per_km_analysis": fare_per_km_analysis,
    "payment_type_analysis": payment_type_analysis,
    "distance_category_analysis": distance_category_analysis,
    "top_drivers": top_drivers,
    "time_of_day_analysis": time_of_day_analysis,
    "rate_code_analysis": rate_code_analysis,
    "monthly_trends": monthly_trends,
    "vendor_comparison": vendor_comparison,
    "business_summary": business_summary,
}
