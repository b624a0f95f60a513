"""Scheduled refreshes that take in only the trip files landed since the last one.

A refresh reads, parses and stores the new files' trips and nothing else. Two things
do depend on all trips. The mean rating, which fills missing ones, is kept as exact
totals and filled in when the store is read. The reports roll up from the same cubes
as in a full refresh; each run adds the new trips' totals to the last run's cubes.

Layout under the base folder, where N is a run's number:

- `runs/run=N`: the run's row. It's written last, and only runs that have one count.
- `files/run=N`: names of the files taken in
- `landed/run=N`: their typed trips, and their malformed lines (see `quarantine`)
- `trips/run=N`: their curated trips, one directory per city
- `ratings/run=N`: exact totals of their ratings
- `cubes/turn=0`, `cubes/turn=1`: the reports' cubes over all trips, written by turns,
  so that the last finished run's stay whole
- `reports`: the eleven report files

A run that stops early leaves no row, so the next one has the same number and
replaces all that was left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.exact import AMOUNT_TYPE, mean_of_parts, sum_parts
from ridelens.operators.curate import curate_with_rating
from ridelens.operators.reports import (
    CUBE_KEYS,
    CUBE_MEASURES,
    MEMBER_KEYS,
    MEMBER_MEASURES,
    member_cube,
    rollup,
    trip_cube,
)
from ridelens.plans.publish import publish_cubes
from ridelens.schema import CURATED_COLUMNS, CURATED_SCHEMA
from ridelens.sources.feed import stage_lines
from ridelens.sources.report_files import read_report
from ridelens.sources.store import read_trips_parquet, write_trips_parquet

_RUN = "run_at timestamp_ntz, new_files bigint, new_trips bigint, stored_trips bigint, total_revenue double"
_RATINGS = "run int, rating_sum decimal(38,6), rating_rest double, rating_n bigint"
_STORED = T.StructType([*CURATED_SCHEMA.fields, T.StructField("run", T.IntegerType())])


def read_runs(spark: SparkSession, base: str) -> DataFrame:
    """One row per finished run: run_at, new_files, new_trips, stored_trips and
    total_revenue."""
    return _runs(spark, base).drop("run", "turn")


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(f"run int, turn int, {_RUN}").parquet(f"{base}/runs")


def _last_run(spark: SparkSession, base: str) -> int:
    return _runs(spark, base).agg(F.max("run")).first()[0] or 0


def _mean_rating(spark: SparkSession, base: str, run: int) -> Column:
    """The mean rating of all landed trips, valid or not, up to a run."""
    parts = spark.read.schema(_RATINGS).parquet(f"{base}/ratings").where(F.col("run") <= run)
    added = parts.agg(*[F.sum(c).alias(c) for c in ("rating_sum", "rating_rest", "rating_n")])
    return added.select(mean_of_parts("rating", 1)).scalar()


def read_refreshed_trips(spark: SparkSession, base: str) -> DataFrame:
    """The curated trips of all finished runs, missing ratings filled with the mean
    of all trips so far."""
    last = _last_run(spark, base)
    stored = read_trips_parquet(spark, f"{base}/trips", schema=_STORED).where(F.col("run") <= last)
    filled = F.coalesce("rating_filled", _mean_rating(spark, base, last))
    return stored.withColumn("rating_filled", filled).select(*CURATED_COLUMNS)


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The malformed lines of all files taken in: (run, file_name, line_no, line,
    field_count)."""
    schema = "run int, kind string, file_name string, line_no int, line string, field_count int"
    last = _last_run(spark, base)
    lines = spark.read.schema(schema).parquet(f"{base}/landed")
    return lines.where((F.col("kind") == "rejected") & (F.col("run") <= last)).drop("kind")


def _fill_ratings(totals: DataFrame, mean: Column) -> DataFrame:
    """Totals split by `unrated`, whose unrated trips each get the mean rating."""
    # An infinite mean is no decimal and belongs to the rest.
    totals = totals.withColumn("mean", mean).withColumn("exact", F.col("mean").try_cast(AMOUNT_TYPE))
    missing = F.col("unrated") & F.col("mean").isNotNull() & (F.col("trips") > 0)
    return totals.withColumns({
        "stars_sum": F.when(missing, F.coalesce("exact", F.lit(0)) * F.col("trips")).otherwise(F.col("stars_sum")).cast("decimal(38,6)"),
        "stars_rest": F.when(missing & F.col("exact").isNull(), F.col("mean") * F.col("trips")).otherwise(F.col("stars_rest")),
        "stars_n": F.when(missing, F.col("trips")).otherwise(F.col("stars_n")),
    })


def _publish(spark: SparkSession, base: str, run: int, turn: int) -> None:
    """Publish the reports from the cubes of the other turn (if `run` isn't the
    first) and a run's trips, whose sum is kept as the cubes of this turn."""
    new = read_trips_parquet(spark, f"{base}/trips", schema=_STORED).where(F.col("run") == run)
    new = new.withColumn("unrated", F.col("rating").isNull())
    mean, both = _mean_rating(spark, base, run), []
    for name, build, keys, measures in (
        ("trips", trip_cube, CUBE_KEYS, CUBE_MEASURES),
        ("members", member_cube, MEMBER_KEYS, MEMBER_MEASURES),
    ):
        totals, path = build(new, "unrated"), f"{base}/cubes/turn={turn}/{name}"
        if run > 1:
            totals = totals.unionByName(spark.read.parquet(f"{base}/cubes/turn={1 - turn}/{name}"))
        rollup(totals, (*keys, "unrated"), measures).write.mode("overwrite").parquet(path)
        both.append(rollup(_fill_ratings(spark.read.parquet(path), mean), keys, measures))
    publish_cubes(*both, f"{base}/reports")


def refresh_new_files(lines: DataFrame, base: str, run_at: str) -> DataFrame:
    """Take in the files of `lines` (file_name, landed_at, line_no, line) that landed
    before `run_at` (yyyy-MM-dd HH:mm:ss) and that no earlier run has taken in.
    Returns `read_runs`.

    Afterwards the store (`read_refreshed_trips`) and the eleven report files equal
    those of a full refresh over all files taken in so far. A run without new files
    changes neither, but has its row. One run at a time may write to `base`.
    """
    spark, at = lines.sparkSession, F.lit(run_at).cast("timestamp_ntz")
    spark.createDataFrame([], f"turn int, {_RUN}").write.mode("ignore").parquet(f"{base}/runs/run=0")
    before = _runs(spark, base).orderBy(F.desc("run")).first()
    run = before.run + 1 if before else 1

    landed = lines.where(F.col("landed_at").cast("timestamp_ntz") < at)
    files = landed.select("file_name").distinct()
    if before:
        taken = spark.read.schema("run int, file_name string").parquet(f"{base}/files").where(F.col("run") < run)
        files = files.join(taken, "file_name", "left_anti")
    files.write.mode("overwrite").parquet(f"{base}/files/run={run}")
    files = spark.read.schema("file_name string").parquet(f"{base}/files/run={run}")
    new_files = files.count()
    if before and not new_files:
        done = (before.turn, new_files, 0, before.stored_trips, before.total_revenue)
    else:
        turn = 1 - before.turn if before else 0
        raw, _ = stage_lines(landed.join(files, "file_name", "left_semi"), f"{base}/landed/run={run}", parse=True)
        kept = Observation("kept")
        write_trips_parquet(curate_with_rating(raw, None), f"{base}/trips/run={run}", observation=kept)
        ratings = raw.agg(*sum_parts("rating", "rating")).withColumn("rating_sum", F.col("rating_sum").cast("decimal(38,6)"))
        ratings.write.mode("overwrite").parquet(f"{base}/ratings/run={run}")
        _publish(spark, base, run, turn)
        stored = read_trips_parquet(spark, f"{base}/trips", schema=_STORED).where(F.col("run") <= run).count()
        revenue = read_report(spark, f"{base}/reports", "business_summary").first().total_revenue
        done = (turn, new_files, int(kept.get["rows"]), stored, revenue)
    row = spark.createDataFrame([done], "turn int, new_files bigint, new_trips bigint, stored_trips bigint, total_revenue double")
    row.coalesce(1).withColumn("run_at", at).write.mode("overwrite").parquet(f"{base}/runs/run={run}")
    return read_runs(spark, base)
