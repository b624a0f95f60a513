"""Landed-file parsing against Python's csv module."""

import csv
import math
import os
import random

import pytest

from ridelens.schema import RAW_COLUMNS, RAW_FIELDS
from ridelens.sources import feed
from ridelens.sources.tables import read_table
from ridelens.streaming.trip_files import landed_lines_stream, start_trip_line_stream

HEADER = ",".join(RAW_COLUMNS)


def _clean(line):
    s = line[:-1] if line.endswith("\r") else line
    s = s[1:] if s.startswith("﻿") else s
    return s[:-1] if s.endswith("\x1a") else s


def _expected(lines):
    out, kinds = [], []
    for file_name, line_no, line in lines:
        s = _clean(line)
        if s == "":
            kinds.append((file_name, "blank"))
            continue
        if s == HEADER:
            kinds.append((file_name, "header"))
            continue
        fields = next(csv.reader([s]))
        if len(fields) != 20:
            kinds.append((file_name, "rejected"))
            continue
        kinds.append((file_name, "data"))
        row = []
        for v, (_, t) in zip(fields, RAW_FIELDS):
            kind = t.simpleString()
            if v == "":
                row.append(None)
            elif kind == "string":
                row.append(v)
            else:
                try:
                    row.append(int(v) if kind == "int" else float(v))
                except ValueError:
                    row.append(None)
        out.append(tuple(row) + (file_name, line_no))
    return out, kinds


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _lines(spark, path):
    return read_table(spark, path, "trip_feed_lines")


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_ingest_matches_python_csv(spark, data_dir, which):
    lines = _lines(spark, os.path.join(data_dir, which))
    raw = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    want, _ = _expected(raw)
    got = [tuple(r) for r in feed.ingest_trip_files(lines).collect()]
    assert sorted(map(_key, got), key=str) == sorted(map(_key, want), key=str)


def test_audit_counts_add_up(spark, sf001):
    lines = _lines(spark, sf001)
    raw = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    _, kinds = _expected(raw)
    audit = feed.feed_file_audit(lines).collect()
    assert sum(r.total_lines for r in audit) == len(raw)
    for r in audit:
        assert r.total_lines == r.header_lines + r.blank_lines + r.data_rows + r.rejected_lines
        assert 0 <= r.late_rows <= r.data_rows
    for kind, col in (("data", "data_rows"), ("header", "header_lines"), ("blank", "blank_lines"), ("rejected", "rejected_lines")):
        assert sum(1 for _, k in kinds if k == kind) == sum(r[col] for r in audit)


def test_dirty_lines(spark):
    # Made-up landed lines covering each kind of dirt.
    good = "TRP1,DRV1,RDR1,1,\"Kestrel Bay, North\",1,2,3.5,2024-01-02 10:00:00,1,1,Cash,2024-01-02 10:20:00,50.0,0.0,0.0,2.5,52.5,NaN,Y"
    lines = [
        ("trips_20240103_a.csv", 1, "﻿" + HEADER + "\r"),
        ("trips_20240103_a.csv", 2, good + "\r"),
        ("trips_20240103_a.csv", 3, ""),
        ("trips_20240103_a.csv", 4, HEADER),
        ("trips_20240103_a.csv", 5, "TRP2,DRV2"),
        ("trips_20240103_a.csv", 6, good + ",extra"),
        ("trips_20240103_a.csv", 7, good.replace("2024-01-02 10:00:00", "2023-12-20 10:00:00")),
        ("trips_20240103_a.csv", 8, good.replace(",1,2,3.5,", ",x,2,3.5,")),
        ("trips_20240103_a.csv", 9, "\x1a"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string").withColumn(
        "landed_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("2024-01-04 02:00:00").cast("timestamp")
    )
    rows = feed.ingest_trip_files(df).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 7, 8]
    assert rows[0].city == "Kestrel Bay, North" and math.isnan(rows[0].rating)
    assert rows[2].pickup_loc is None
    bad = feed.quarantined_lines(df).orderBy("line_no").collect()
    assert [(r.line_no, r.field_count) for r in bad] == [(5, 2), (6, 21)]
    a = feed.feed_file_audit(df).collect()[0]
    assert (a.total_lines, a.header_lines, a.blank_lines, a.data_rows, a.rejected_lines, a.late_rows) == (9, 2, 2, 3, 2, 1)


@pytest.fixture
def landed(tmp_path):
    """Made-up trip files: one that is read in many blocks, one without a final line
    feed, and an empty one."""
    rng = random.Random(6)
    texts = {
        "trips_20240101_t.csv": "a,b\r\nc,d\n\ne\n",
        "trips_20240102_big.csv": "".join("x" * rng.randrange(200) + rng.choice(["\n", "\r\n", "\n\n"]) for _ in range(800)),
        "trips_20240103_end.csv": HEADER + "\n\u00e9,2",
        "trips_20240104_none.csv": "",
    }
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    lines = {name: text.removesuffix("\n").split("\n") for name, text in texts.items() if text}
    return str(folder), sorted((name, i, line) for name, found in lines.items() for i, line in enumerate(found, 1))


def test_large_files_are_numbered_across_blocks(spark, landed):
    folder, want = landed
    blocks = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = feed.read_landed_files(spark, folder)
        assert sorted((r.file_name, r.line_no, r.line) for r in found.collect()) == want
        assert spark.read.text(f"{folder}/trips_20240102_big.csv").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", blocks)


def test_landed_files_as_a_stream(spark, landed, tmp_path):
    folder, want = landed
    start_trip_line_stream(landed_lines_stream(spark, folder, 2), str(tmp_path / "out")).awaitTermination()
    bad = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [(f, i) for f, i, line in want if line.strip("\r") not in ("", HEADER)]


def test_late_rows_match_brute_force(spark, sf001):
    import datetime as dt
    import re

    lines = _lines(spark, sf001)
    raw = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    late = {}
    for file_name, _, line in raw:
        s = _clean(line)
        if s in ("", HEADER):
            continue
        fields = next(csv.reader([s]))
        if len(fields) != 20:
            continue
        m = re.match(r"^trips_(\d{8})", file_name)
        try:
            pickup = dt.datetime.strptime(fields[8], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            pickup = None
        if pickup and not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", fields[8]):
            pickup = None
        if m and pickup and (dt.datetime.strptime(m.group(1), "%Y%m%d").date() - pickup.date()).days > 1:
            late[file_name] = late.get(file_name, 0) + 1
    got = {r.file_name: r.late_rows for r in feed.feed_file_audit(lines).collect() if r.late_rows}
    assert got == late
