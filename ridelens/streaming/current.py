"""One current version of every trip while corrections and cancellations stream in.

The store is cut into buckets by trip id. A micro-batch rewrites the buckets that
its trips belong to, each beside the one in use, and then switches to them all at
once. Which version of a trip is latest follows from the rows alone, so neither
their order, nor the way the stream is cut, nor a batch that runs twice matters,
and no streaming state is needed, however late a row comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.columns import literal_lookup
from ridelens.operators.curate import enrich_trips, valid_trip
from ridelens.operators.versions import latest_versions
from ridelens.schema import CURATED_COLUMNS, CURATED_SCHEMA

_STATE = "number long, bucket int, side int"
_ORDER = ("arrival_no", "arrived_at")


def _sides(spark: SparkSession, base: str) -> tuple[int, dict[int, int]]:
    """The number of the last update, and which of its two folders each bucket is
    in: 0, 1, or -1 while it's empty. Updates are recorded in two places by turns,
    so one of them is whole at any moment."""
    rows = spark.read.schema(_STATE).parquet(f"{base}/state").collect()
    number = max(r.number for r in rows)
    return number, {r.bucket: r.side for r in rows if r.number == number}


def _record(spark: SparkSession, base: str, number: int, sides: dict[int, int]) -> None:
    rows = spark.createDataFrame([(number, *item) for item in sides.items()], _STATE)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{base}/state/turn={number % 2}")


def create_current_trips(spark: SparkSession, base: str, buckets: int = 16) -> None:
    """Make an empty store in `base`, unless there is one. Choose `buckets` so that
    one holds about a gigabyte in the end; the number can't change later."""
    empty = spark.createDataFrame([(0, bucket, -1) for bucket in range(buckets)], _STATE)
    empty.coalesce(1).write.mode("ignore").parquet(f"{base}/state/turn=0")


def update_current_trips(arrivals: DataFrame, base: str) -> None:
    """Take uploads (trips with arrival_no and arrived_at) into the store. Of each
    trip the latest version stays, also where it is invalid, such as a cancelled
    trip, so that no older one can bring the trip back."""
    spark = arrivals.sparkSession
    number, sides = _sides(spark, base)
    versions = enrich_trips(latest_versions(arrivals)).withColumns({
        "rating_filled": F.col("rating"),
        "valid": F.coalesce(valid_trip(), F.lit(False)),
        "bucket": F.pmod(F.xxhash64(F.coalesce("trip_id", F.col("arrival_no").cast("string"))), F.lit(len(sides))).cast("int"),
    })
    new = versions.select(*_ORDER, *CURATED_COLUMNS, "valid", "bucket").persist()
    try:
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        merged = new
        if there := {bucket: sides[bucket] for bucket in touched if sides[bucket] >= 0}:
            merged = new.unionByName(_read(spark, base, there).select(*new.columns))
        moved = {bucket: int(sides[bucket] == 0) for bucket in touched}
        merged = latest_versions(merged).withColumn("side", literal_lookup(moved, "bucket"))
        writer = merged.hint("rebalance", "bucket").write.partitionBy("side", "bucket")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{base}/trips")
        _record(spark, base, number + 1, sides | moved)
    finally:
        new.unpersist()


def _read(spark: SparkSession, base: str, sides: dict[int, int]) -> DataFrame:
    """The versions in some buckets, whole folders each."""
    paths = [f"{base}/trips/side={side}/bucket={bucket}" for bucket, side in sides.items()]
    return spark.read.option("basePath", f"{base}/trips").parquet(*paths)


def start_current_trips(arrivals: DataFrame, base: str, buckets: int = 16) -> StreamingQuery:
    """Take all that the stream `arrivals` has into the store in `base`, which is
    right after every micro-batch."""
    create_current_trips(arrivals.sparkSession, base, buckets)
    writer = arrivals.writeStream.foreachBatch(lambda batch, _: update_current_trips(batch, base))
    return writer.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()


def read_current_trips(spark: SparkSession, base: str) -> DataFrame:
    """Curated trips of the store, each in its latest version and with its
    arrival_no. A trip whose latest version is invalid isn't among them. Missing
    ratings stay NULL. What it reads stays in place through the next update, and
    may be replaced by the one after."""
    sides = {bucket: side for bucket, side in _sides(spark, base)[1].items() if side >= 0}
    if not sides:
        return spark.createDataFrame([], CURATED_SCHEMA).select(F.lit(0).cast("long").alias("arrival_no"), "*")
    return _read(spark, base, sides).where("valid").select("arrival_no", *CURATED_COLUMNS)
