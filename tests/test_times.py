import datetime as dt

from pyspark.sql import functions as F

from ridelens.functions.exact import plain_sum
from ridelens.functions.times import parse_time_text, seconds_between
from ridelens.operators.measures import revenue_measures
from ridelens.operators.quality import describe_table
from ridelens.operators.reports import approx_distinct
from ridelens.sources.report_files import read_report, report_folder, write_report_csv
from ridelens.streaming.trip_files import read_line_store, start_trip_line_stream


def test_duration_inside_the_hour_that_daylight_saving_skips(spark):
    # The session's zone is New York, where 02:00 to 03:00 doesn't exist on this day.
    df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-10 03:10:00")], "a string, b string")
    assert df.select(seconds_between(parse_time_text("a"), parse_time_text("b"))).first()[0] == 2400


def test_time_text_with_a_trailing_line_break_is_no_time(spark):
    rows = [("2024-03-10 02:30:00\n",), ("2024-03-10 02:30:00\r",), ("2024-03-10 02:30:00",)]
    got = spark.createDataFrame(rows, "a string").select(parse_time_text("a"), parse_time_text(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (dt.datetime(2024, 3, 10, 2, 30),) * 2]


def test_numbers_print_without_exponent(spark):
    for value, text in ((12345678.9, "12345678.9"), (1e15, "1000000000000000"), (0.0001, "0.0001"), (-2.5, "-2.5"), (3.0, "3"), (0.0, "0")):
        row = describe_table(spark.createDataFrame([(value,)], "x double")).first()
        assert (row.min_value, row.max_value) == (text, text)


def test_empty_text_counts_as_a_distinct_value(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "x string")
    assert df.agg(approx_distinct("x")).first()[0] == 2


def test_mean_of_city_means_is_unrounded(spark):
    rows = [("a", 1.0, 1, 1.0), ("b", 1.0, 1, 1.0), ("c", 2.0, 1, 2.0)]
    report = spark.createDataFrame(rows, "city string, total_revenue double, trip_count long, avg_revenue_per_trip double")
    assert revenue_measures(report).first().avg_fare == 4 / 3
    assert report.agg(plain_sum("total_revenue")).first()[0] == 4


def test_report_with_empty_text_and_line_break_reads_back(spark, tmp_path):
    from ridelens.schema import REPORT_SCHEMAS

    schema = spark.createDataFrame([], REPORT_SCHEMAS["payment_type_analysis"]).schema
    texts = ["two\nlines", "", None, 'a "quote", and comma']
    rows = [[t if f.dataType.typeName() == "string" else 1 if f.dataType.typeName() in ("long", "integer") else 1.5 for f in schema.fields] for t in texts]
    write_report_csv(spark.createDataFrame(rows, schema), report_folder(str(tmp_path), "payment_type_analysis"))
    assert [list(r) for r in read_report(spark, str(tmp_path), "payment_type_analysis").collect()] == rows


def test_line_stream_restarts_without_loss_or_repeats(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/trip_feed_lines.parquet")
    landed = str(tmp_path / "lines")
    for part in range(2):
        source.where(F.crc32(F.col("file_name").cast("binary")) % 2 == part).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(source.schema).parquet(landed)
        start_trip_line_stream(stream, str(tmp_path / "out")).awaitTermination()
    from ridelens.operators.curate import curate_with_rating
    from ridelens.sources.feed import ingest_trip_files, quarantined_lines

    want = curate_with_rating(ingest_trip_files(source), None, keep=("file_name", "line_no"))
    got = read_line_store(spark, str(tmp_path / "out"))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    some = read_line_store(spark, str(tmp_path / "out"), ["Oakhollow", None])
    assert some.count() == want.where("city = 'Oakhollow' OR city IS NULL").count() > 0
    assert "city_key" in some._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == quarantined_lines(source).count()
