"""Quote-aware field splitting against Python's csv module."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.functions.csvtext import split_fields, unquote

# Made-up field text: letters, spaces, commas, quotes and non-ASCII.
field_text = st.text(alphabet=st.sampled_from(list("ab ,\"é1")), max_size=8)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=15))
def test_split_matches_csv_module(spark, rows):
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    fields = df.select("i", F.transform(split_fields("line"), unquote).alias("fields"))
    got = {r.i: r.fields for r in fields.collect()}
    for i, line in enumerate(lines):
        assert got[i] == next(csv.reader([line]))
