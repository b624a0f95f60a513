"""Running totals over a stream of curated trips.

Each micro-batch adds up its own trips per group and keeps that in a folder of its
own, `batch_id=<n>`, which it replaces if it runs again after a stop. Sums are exact
decimals and counts, so totals add up in any order, no row is lost or counted
twice, and rows may come as late as they like. The ids behind exact distinct counts
(drivers, riders, cities) lie apart, as keys without any totals.

Folders merge as they are written. The folder of batch n, counted from 1, also
takes in those before it as far as the largest power of two that divides n: the
8th holds batches 1 to 8, the 12th holds 9 to 12. So everything up to batch n is in
log n folders at most, each row is written log n times, and nothing has to be
compacted by hand. Folders that a later one has taken in are never read again and
can be deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.exact import sum_of_parts
from ridelens.operators.reports import mean_of, rollup, totals

MEASURES = ("total", "km", "secs", "stars")
# The trip columns that these measures are made of.
MEASURED = ("total_amount", "distance_km", "trip_duration_minutes", "rating_filled")


def folders_up_to(batch_id: int, after: int = -1) -> list[int]:
    """The batches whose folders hold all from `after` (exclusive) to `batch_id`."""
    found, n = [], batch_id + 1
    while n > after + 1:
        found.append(n - 1)
        n &= n - 1
    return found


def _members(trips: DataFrame, keys: Sequence[str], distinct: Sequence[str]) -> DataFrame:
    """Every different value of the `distinct` columns within each group."""
    kinds = [F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("member")) for c in distinct]
    groups = trips.select(*[F.col(k).alias(f"key_{k}") for k in keys], F.inline(F.array(*kinds))).where("member IS NOT NULL")
    return groups.select(*[F.col(f"key_{k}").alias(k) for k in keys], "kind", "member").distinct()


def start_running_totals(
    trips: DataFrame,
    keys: Sequence[str],
    distinct: Sequence[str],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep, per group of `keys`, the trips of a stream, their exact sums and the
    different values of the `distinct` columns in `sink`."""
    spark = trips.sparkSession
    # Each micro-batch is cached, so only what it's read for may be in it.
    trips = trips.select(*dict.fromkeys([*keys, *distinct, *MEASURED]))
    kept = {"totals": totals(trips, keys, MEASURES)} | ({"members": _members(trips, keys, distinct)} if distinct else {})
    schemas = {name: df.schema for name, df in kept.items()}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{sink}/{name}/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        earlier = folders_up_to(batch_id - 1, after=batch_id - (number & -number))

        def save(name: str, rows: DataFrame) -> None:
            if earlier:
                before = spark.read.parquet(f"{sink}/{name}").where(F.col("batch_id").isin(earlier)).drop("batch_id")
                rows = rows.unionByName(before)
                rows = rollup(rows, keys, MEASURES) if name == "totals" else rows.distinct()
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas[name]])
            rows.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")

        if distinct:
            batch.persist()
            save("members", _members(batch, keys, distinct))
        # Readers go by the totals, which therefore come last.
        save("totals", totals(batch, keys, MEASURES))
        batch.unpersist()

    writer = trips.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def running_measures(spark: SparkSession, sink: str, keys: Sequence[str], distinct: Sequence[str] = ()) -> DataFrame:
    """Per group: trips, rounded revenue, means and distinct counts of all trips so
    far, with the same rounding as the batch reports."""
    rows = spark.read.parquet(f"{sink}/totals")
    latest = max((r.batch_id for r in rows.select("batch_id").distinct().collect()), default=-1)
    folders = folders_up_to(latest)
    needed = F.col("batch_id").isin(folders)
    rows = rows.where(needed).drop("batch_id")
    if distinct:
        members = spark.read.parquet(f"{sink}/members").where(needed).drop("batch_id")
        # Within one folder, each is there once.
        members = members.distinct() if len(folders) > 1 else members
        rows = rows.unionByName(members, allowMissingColumns=True)
    counts = [F.count_if(F.col("kind") == c).alias(f"distinct_{c}") for c in distinct]
    return rollup(rows, keys, MEASURES, *counts).select(
        *keys,
        F.coalesce("trips", F.lit(0)).alias("trip_count"),
        sum_of_parts("total").alias("revenue"),
        mean_of("total").alias("mean_total"),
        mean_of("km").alias("mean_km"),
        sum_of_parts("km").alias("total_km"),
        mean_of("secs").alias("mean_minutes"),
        mean_of("stars").alias("mean_rating"),
        *[f"distinct_{c}" for c in distinct],
    )
