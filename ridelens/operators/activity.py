"""How drivers, riders and cars move through time, from curated trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.exact import money_sum, percent_half_up, sum_of_parts, sum_parts
from ridelens.functions.times import seconds_between


def driver_shifts(trips: DataFrame, gap_minutes: int = 240) -> DataFrame:
    """Each driver's working shifts: start, end, trips, revenue and the minutes
    in which at least one trip ran. A stretch of more than `gap_minutes` without
    a trip parts two shifts. Trips without a driver are left out.

    Trips that begin in the same second are merged first, by partial aggregation,
    so that an hour of a driver is 3,600 rows at most, and trips that overlap
    within an hour next. What is left for a driver then depends on the time
    covered and not on the number of trips, so a login that a whole fleet shares
    is no burden for the task that gets it.
    """
    named = trips.where(F.col("driver_id").isNotNull())
    trip = named.groupBy("driver_id", F.col("pickup_time").alias("start")).agg(
        F.max("drop_time").alias("end"), F.count(F.lit(1)).alias("trips"), *sum_parts("total_amount", "total")
    )
    added = [F.sum(c).alias(c) for c in ("trips", "total_sum", "total_rest", "total_n")]
    hour = [F.col("driver_id"), F.to_date("start").alias("day"), F.hour("start").alias("hour")]
    in_hour = Window.partitionBy(*hour).orderBy("start")
    before = F.max("end").over(in_hour.rowsBetween(Window.unboundedPreceding, -1))
    apart = trip.withColumn("apart", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
    runs = apart.withColumn("run", F.sum("apart").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    busy = runs.groupBy(*hour, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), *added)

    of_driver = Window.partitionBy("driver_id").orderBy("start", "end")
    busy = busy.withColumn("before", F.max("end").over(of_driver.rowsBetween(Window.unboundedPreceding, -1)))
    idle = seconds_between("before", "start")
    new_shift = F.coalesce((idle > gap_minutes * 60).cast("int"), F.lit(1))
    fresh = F.greatest(seconds_between(F.greatest("start", "before"), "end"), F.lit(0))
    busy = busy.withColumns({"new": new_shift, "fresh": fresh})
    shifts = busy.withColumn("shift", F.sum("new").over(of_driver.rowsBetween(Window.unboundedPreceding, 0)))
    totals = shifts.groupBy("driver_id", "shift").agg(
        F.min("start").alias("shift_start"),
        F.max("end").alias("shift_end"),
        *added,
        (F.sum("fresh") / F.lit(60.0)).alias("busy_minutes"),
    )
    return totals.select("driver_id", "shift_start", "shift_end", F.col("trips").alias("trip_count"), sum_of_parts("total").alias("total_revenue"), "busy_minutes")


def rider_retention(trips: DataFrame) -> DataFrame:
    """For the riders who first rode in each month, how many rode again in each
    later month, as a count and in percent. Trips without a rider are left out."""
    month = F.trunc(F.to_date("pickup_time"), "month")
    riders = trips.where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(F.collect_set(month).alias("months"))
    rode = riders.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = rode.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_riders"))
    # A few rows for each cohort; all of its riders rode in its first month.
    size = F.max("active_riders").over(Window.partitionBy("cohort_month"))
    report = active.withColumn("cohort_riders", size)
    retention = percent_half_up("active_riders", F.col("cohort_riders"))
    return report.select("cohort_month", "months_since", "cohort_riders", "active_riders", retention.alias("retention")).orderBy("cohort_month", "months_since")


def zone_balance(trips: DataFrame) -> DataFrame:
    """Per city, zone and hour of day: trips that leave and enter the zone, and
    the surplus of those that enter. A missing zone drops only that side."""
    leaves = F.struct(F.col("pickup_loc").alias("zone"), F.hour("pickup_time").alias("hour"), F.lit(1).alias("leaves"))
    enters = F.struct(F.col("drop_loc").alias("zone"), F.hour("drop_time").alias("hour"), F.lit(0).alias("leaves"))
    sides = trips.select("city", F.inline(F.array(leaves, enters))).where(F.col("zone").isNotNull())
    counts = sides.groupBy("city", "zone", "hour").agg(
        F.count_if(F.col("leaves") == 1).alias("departures"), F.count_if(F.col("leaves") == 0).alias("arrivals")
    )
    return counts.withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))


def fleet_size(trips: DataFrame) -> DataFrame:
    """Per city and day with a pickup: the most trips under way at one moment, and
    the first moment of the day with so many. A trip is under way until just before
    its drop time; those begun on earlier days count too.

    Trips are first added up per second, so a city's day is 86,400 rows at most,
    however many trips it has. A day's own ups and downs are followed by itself;
    what earlier days leave under way is added afterwards.
    """
    midnight = F.to_date("pickup_time").cast("timestamp_ntz")
    moments = [(F.col("pickup_time"), 1, 1), (F.col("drop_time"), -1, 0), (midnight, 0, 0)]
    changes = F.array(*[F.struct(at.alias("at"), F.lit(n).alias("change"), F.lit(begun).alias("begun")) for at, n, begun in moments])
    seconds = trips.select("city", F.inline(changes)).groupBy("city", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    seconds = seconds.withColumn("trip_date", F.to_date("at"))
    so_far = Window.partitionBy("city", "trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = seconds.withColumn("under_way", F.sum("change").over(so_far)).groupBy("city", "trip_date").agg(
        F.min(F.struct((-F.col("under_way")).alias("less"), "at")).alias("peak"), F.sum("change").alias("change"), F.sum("begun").alias("begun")
    )
    earlier = Window.partitionBy("city").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    cars = F.coalesce(F.sum("change").over(earlier), F.lit(0)) - F.col("peak.less")
    return days.select("city", "trip_date", cars.alias("cars_needed"), F.col("peak.at").alias("busiest_at"), "begun").where("begun > 0").drop("begun")


def _fifths(riders: DataFrame, column: str, stretch: Column) -> Column:
    """Score from 1 to 5 of `column`: 1 + the whole part of 5 b / n, for n riders of
    whom b have a smaller value.

    The four values at which the score rises are found first. `stretch` grows with
    the column and cuts its values into stretches of bounded size. Riders are
    counted per value, and values put in order within their stretch only.
    """
    values = riders.groupBy(F.col(column).alias("value"), stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("riders"))
    lower = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # a row per stretch
    stretches = values.groupBy("stretch").agg(F.sum("riders").alias("riders")).select(
        "stretch", F.coalesce(F.sum("riders").over(lower), F.lit(0)).alias("below"), F.sum("riders").over(Window.partitionBy()).alias("all")
    )
    within = Window.partitionBy("stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = values.withColumn("smaller", F.coalesce(F.sum("riders").over(within), F.lit(0))).join(stretches, "stretch")
    rises = [F.min(F.when(5 * (F.col("below") + F.col("smaller")) >= fifth * F.col("all"), F.col("value"))) for fifth in range(1, 5)]
    steps = placed.agg(F.array(*rises).alias("steps")).scalar()
    reached = [F.coalesce((F.col(column) >= F.get(steps, i)).cast("int"), F.lit(0)) for i in range(4)]
    return sum(reached, F.lit(1)).cast("int")


def rider_scores(trips: DataFrame) -> DataFrame:
    """Every rider's last trip, trips and revenue, each with a score from 1 to 5 for
    how many of all riders have less (see `_fifths`). Equal values have equal scores.
    Trips without a rider are left out."""
    riders = trips.where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.max("pickup_time").alias("last_trip"), F.count(F.lit(1)).alias("trip_count"), money_sum("total_amount").alias("total_revenue")
    )
    return riders.withColumns({
        "recency_score": _fifths(riders, "last_trip", F.to_date("last_trip")),
        "frequency_score": _fifths(riders, "trip_count", F.floor(F.col("trip_count") / 100_000)),
        "revenue_score": _fifths(riders, "total_revenue", F.floor(F.col("total_revenue") / 1000)),
    })
