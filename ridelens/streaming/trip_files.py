"""Continuous ingestion of landed trip files into the curated store.

The file source lists new files in the landing folder, oldest first, and
records in its checkpoint which ones it has taken. Their numbered lines are
parsed like in batch ingestion, curated row by row and appended to the store
with their file name and line number; malformed lines go to a quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelens.operators.curate import curate_with_rating
from ridelens.schema import CURATED_SCHEMA
from ridelens.sources.feed import file_place, ingest_trip_files, number_lines, quarantined_lines
from ridelens.sources.store import read_trips_parquet, write_trips_parquet


def landed_lines_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the lines of files arriving in `landing`, for
    `start_trip_line_stream`, which numbers them batch by batch."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(landing).select("value", *file_place())


def start_trip_line_stream(lines: DataFrame, base: str, fallback_rating: float | None = None) -> StreamingQuery:
    """Ingest a stream of landed lines, numbered ones (file_name, line_no, line) or
    those of `landed_lines_stream`, until it has taken all there is: curated trips to `base`/trips and malformed
    lines to `base`/quarantine, from one read.

    Each micro-batch has a folder of its own and replaces it when it runs again
    after a stop, so every line is there once. Within it, each city has its own,
    as in the curated store.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = (batch if "line_no" in batch.columns else number_lines(batch)).persist()
        trips = curate_with_rating(ingest_trip_files(batch), fallback_rating, keep=("file_name", "line_no"))
        write_trips_parquet(trips, f"{base}/trips/batch_id={batch_id}")
        quarantined_lines(batch).write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()


def read_line_store(spark: SparkSession, base: str, cities: Iterable[str | None] | None = None) -> DataFrame:
    """The curated trips that the stream has written to `base`, in curated
    column order followed by file name and line number; `cities` keeps only those
    cities' directories."""
    schema = T.StructType([*CURATED_SCHEMA.fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())])
    return read_trips_parquet(spark, f"{base}/trips", cities, schema)
