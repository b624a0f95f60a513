"""Landed trip files: CSV text, one row per line, as it arrives.

Every file has a header line naming the 20 raw trip columns, then data
lines. Files arrive dirty: byte-order marks, carriage returns, blank lines,
repeated headers, lines with too few or too many fields and end-of-file
bytes. Lines are classified and typed with built-in expressions (no schema
inference, no Python per row), so ingestion scales with the number of
lines and files and every malformed line is kept aside with its file and
line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.csvtext import clean_line, split_fields, unquote
from ridelens.functions.times import parse_time_text
from ridelens.schema import RAW_COLUMNS, RAW_FIELDS

HEADER_TEXT = ",".join(RAW_COLUMNS)

# Line kinds.
HEADER, BLANK, DATA, REJECTED = "header", "blank", "data", "rejected"


def _materialize(df: DataFrame, column: Column) -> DataFrame:
    """Add a computed column through a one-row generator. Later projections
    then read the computed value instead of the optimizer copying its
    expression into each of them, which keeps each line's regular
    expressions evaluated once and the generated code within the JVM's
    method size limit when parsing and curation form one stage."""
    return df.select("*", F.inline(F.array(F.struct(column))))


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add `clean` (the line without CR, BOM and EOF byte), `fields` (its
    raw fields) and `kind`: header, blank, data (exactly 20 fields) or
    rejected."""
    cleaned = _materialize(lines, clean_line(line).alias("clean"))
    cleaned = _materialize(cleaned, split_fields("clean").alias("fields"))
    kind = (
        F.when(F.col("clean") == F.lit(""), F.lit(BLANK))
        .when(F.col("clean") == F.lit(HEADER_TEXT), F.lit(HEADER))
        .when(F.size("fields") == F.lit(len(RAW_COLUMNS)), F.lit(DATA))
        .otherwise(F.lit(REJECTED))
    )
    return cleaned.withColumn("kind", kind)


def _typed(field: Column, dtype: T.DataType) -> Column:
    text = unquote(field)
    value = F.when(text != F.lit(""), text)
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def _typed_fields() -> list[Column]:
    return [_typed(F.get(F.col("fields"), i), dtype).alias(name) for i, (name, dtype) in enumerate(RAW_FIELDS)]


def stage_lines(lines: DataFrame, path: str, keys=("file_name", "line_no"), parse: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split the lines once and replace the dataset at `path` by what they
    hold. Returns what reads back: the trips of `ingest_trip_files`, with
    timestamps in place of time text if `parse`, and the malformed lines of
    `quarantined_lines`."""
    rejected = F.col("kind") == REJECTED
    held = classify_lines(lines).filter(F.col("kind").isin(DATA, REJECTED)).select(
        *keys,
        "kind",
        F.when(rejected, F.col("line")).alias("line"),
        F.size("fields").alias("field_count"),
        F.when(~rejected, F.struct(*_typed_fields())).alias("trip"),
    )
    if parse:
        times = [F.when(~rejected, parse_time_text(F.col(f"trip.{c}"))).alias(c) for c in ("pickup_time", "drop_time")]
        held = held.select("*", F.inline(F.array(F.struct(*times))))
        parsed = F.col("trip").withField("pickup_time", F.col("pickup_time")).withField("drop_time", F.col("drop_time"))
        held = held.withColumn("trip", parsed).drop("pickup_time", "drop_time")
    held.write.mode("overwrite").partitionBy("kind").parquet(path)
    stored = lines.sparkSession.read.schema(held.schema).parquet(path)
    trips = stored.filter(F.col("kind") == DATA).select("trip.*", *keys)
    return trips, stored.filter(rejected).select(*keys, "line", "field_count")


def ingest_trip_files(lines: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    """Raw trips from landed lines: one row per data line, fields mapped in
    header order to the declared types (empty field NULL, unparsable number
    NULL, `NaN` not-a-number, text exact), plus the line's file and number.
    Headers, blank lines and malformed lines are not output; see
    `quarantined_lines`."""
    data = classify_lines(lines).filter(F.col("kind") == F.lit(DATA))
    return data.select(F.inline(F.array(F.struct(*_typed_fields(), *keys))))


def quarantined_lines(lines: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    """Lines set aside as malformed: their file, line number, text and the
    number of fields found."""
    bad = classify_lines(lines).filter(F.col("kind") == F.lit(REJECTED))
    return bad.select(*keys, F.col("line"), F.size("fields").alias("field_count"))


def file_date(file_name) -> Column:
    """The drop date written in a file name `trips_YYYYMMDD_<token>.csv`."""
    c = file_name if isinstance(file_name, Column) else F.col(file_name)
    digits = F.regexp_extract(c, r"^trips_([0-9]{8})", 1)
    return F.when(
        digits != F.lit(""),
        F.try_make_timestamp_ntz(
            F.substring(digits, 1, 4).cast("int"),
            F.substring(digits, 5, 2).cast("int"),
            F.substring(digits, 7, 2).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ).cast("date"),
    )


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: when it landed, lines read, header, blank, data and
    rejected lines, and late rows, whose pickup falls more than one day
    before the file's drop date."""
    pickup_index = RAW_COLUMNS.index("pickup_time")
    classified = classify_lines(lines)
    pickup_day = parse_time_text(unquote(F.get(F.col("fields"), pickup_index))).cast("date")
    is_data = F.col("kind") == F.lit(DATA)
    late = is_data & (F.date_diff(file_date("file_name"), pickup_day) > F.lit(1))

    def n(kind: str) -> Column:
        return F.count_if(F.col("kind") == F.lit(kind))

    return (
        classified.groupBy("file_name")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("total_lines"),
            n(HEADER).alias("header_lines"),
            n(BLANK).alias("blank_lines"),
            n(DATA).alias("data_rows"),
            n(REJECTED).alias("rejected_lines"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        )
        .withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
        .orderBy("file_name")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, landed_at) for the lines of text files, as Spark
    reads them in blocks of each file: `value` with the columns of `file_place`.

    A line's number is its place within its block, plus the lines of the blocks
    before it. So only a row per block is brought together, and a large file is
    read by as many tasks as it has blocks.
    """
    # Rows of a block are read in one go, and so numbered one after the other.
    placed = lines.withColumn("row", F.monotonically_increasing_id())
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    blocks = blocks.select("file_path", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("ahead"))
    return placed.join(blocks, ["file_path", "block"]).select(
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        (F.col("row") + F.col("ahead")).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        "landed_at",
    )


def file_place() -> list[Column]:
    """Where a line of a text file comes from: the file, the start of the block
    that it was read with, and when the file landed (its modification time)."""
    return [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    ]


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the CSV files in a landing folder, with file name, landing time and
    line number, counted from 1. Lines end at a line feed; an empty file has none."""
    return number_lines(spark.read.option("lineSep", "\n").text(folder).select("value", *file_place()))
