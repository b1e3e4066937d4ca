"""CSV reading, header rules, report files and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from trackprox.operators import proximity, quality
from trackprox.params import BoundedGrid
from trackprox.plans import closest as cl
from trackprox.sources import positions
from trackprox.sources.positions import (ColumnCollisionError, MissingColumnsError, conform,
                                         normalize_columns, normalize_header, read_csv_feed)

HEADER = "Report id,# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,SOG,Name"


def test_normalize_header():
    assert normalize_header("\ufeff# Timestamp") == "Timestamp"
    assert normalize_header(" Type of mobile ") == "Type_of_mobile"
    assert normalize_header("a - b/c") == "a_b_c"
    assert normalize_header("__x__") == "x"


def _write(folder, name, text, bom=False):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(("\ufeff" if bom else "") + text)


def test_csv_feed_reads_all_text_and_file_names(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    _write(folder, "day1.csv", HEADER + "\n1,13/12/2021 07:00:00,Class A,219000010,55.2,14.2,"
           "Moored,1.5,\"VESSEL, 10\"\n2,bad,Class A,n/a,55,2,14.2,,,\n", bom=True)
    _write(folder, "day2.csv", HEADER + "\n3,2021-12-13 07:00:00,AtoN,992190002,55.25,14.6,"
           ",,BUOY\n")
    df = read_csv_feed(spark, folder, extra=("Report_id",))
    rows = {r.report_id: r for r in df.collect()}
    assert set(rows) == {"1", "2", "3"}
    assert rows["1"].name == "VESSEL, 10" and rows["1"].src_file == "day1.csv"
    assert rows["3"].src_file == "day2.csv" and rows["3"].sog is None
    assert set(df.columns) >= {"ts_raw", "mmsi", "lat", "lon", "name", "sog", "cog"}


def test_conform_requires_columns(spark):
    df = spark.createDataFrame([("a", "b", "c")], "Timestamp string, Latitude string, Longitude string")
    with pytest.raises(MissingColumnsError, match="MMSI"):
        conform(df)
    ok = conform(spark.createDataFrame([("t", "1", "2", "3")],
                                       "timestamp string, mmsi string, Latitude string, Longitude string"))
    assert ok.columns[:4] == ["Timestamp", "MMSI", "Latitude", "Longitude"]
    assert ok.collect()[0]["Name"] is None


def test_collision_raises(spark):
    df = spark.createDataFrame([("1", "2")], "`SOG` string, `s o g` string")
    normalize_columns(df)  # distinct after normalising: fine
    with pytest.raises(ColumnCollisionError):
        normalize_columns(spark.createDataFrame([("1", "2")], "`SOG ` string, `_sog` string"))


RAW_PINGS = ("report_id long, ts_raw string, mobile_type string, mmsi string, lat string, lon string, "
             "nav_status string, sog string, cog string, name string")


def _report(folder):
    paths = glob.glob(os.path.join(folder, "report", "part-*"))
    return "".join(open(p, encoding="utf-8").read() for p in paths).splitlines()


def test_report_and_tracks_written(spark):
    # Made up for the test: a tug overtakes a barge, whose later report is out of its reach.
    raw = spark.createDataFrame([
        (11, "2021-12-20 18:30:00", "Class B", "100200300", "55.4", "14.0", None, "8.5", "90", "Tug One"),
        (12, "2021-12-20 18:31:40", "Class B", "100200300", "55.4", "14.01", None, "8.8", "90", "Tug One"),
        (21, "2021-12-20 18:30:20", "Class A", "100200400", "55.401", "14.0", None, "3.1", "88", "Barge Two"),
        (22, "2021-12-20 18:36:20", "Class A", "100200400", "55.401", "14.008", None, "3.3", "88", " "),
    ], RAW_PINGS)
    out = tempfile.mkdtemp(prefix="out-")
    found, = cl.run_closest_encounter(raw, output_dir=out).collect()
    assert (found.name_a, found.name_b, found.time_diff_s) == ("Tug One", "Barge Two", 20)
    assert found.event_ts == dt.datetime(2021, 12, 20, 18, 30, 10)
    # A thousandth of a degree of latitude.
    assert found.distance_m == pytest.approx(111.195, abs=0.001)
    lines = _report(out)
    assert "Vessel B Name        : Barge Two" in lines and "SOG A                : 8.5 kn" in lines
    assert "Closest approach     : 111.19 m" in lines and "Collision latitude   : 55.400500" in lines
    tracks = spark.read.parquet(os.path.join(out, "tracks")).orderBy("side", "seq").collect()
    assert [(r.side, r.report_id) for r in tracks] == [("A", 11), ("A", 12), ("B", 21), ("B", 22)]


def test_empty_search_writes_diagnostic(spark):
    # Made up for the test: a single report, years after the period.
    raw = spark.createDataFrame([(5, "2024-02-29 00:00:01", "Class A", "100200500", "55", "14.5", None,
                                  "6", "0", None)], RAW_PINGS)
    out = tempfile.mkdtemp(prefix="out-")
    assert cl.run_closest_encounter(raw, output_dir=out).count() == 0
    text = " ".join(_report(out))
    assert "empty_stage" in text and "after time filter" in text


def test_join_plan_has_no_cartesian_or_python(spark):
    rows = [(1, 1, None, dt.datetime(2021, 12, 3, 7), 55.2, 14.2, 3.0, 0.0),
            (2, 2, None, dt.datetime(2021, 12, 3, 7), 55.2001, 14.2, 3.0, 0.0)]
    df = spark.createDataFrame(rows, "report_id long, mmsi long, name string, ts timestamp, "
                                     "lat double, lon double, sog double, cog double")
    plan = proximity.proximity_join(df, max_abs_lat=56.1)._jdf.queryExecution() \
        .executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_quoted_fields_keep_their_text(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # made up for the test: names with quotes and commas
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('Timestamp,MMSI,Latitude,Longitude,SOG,Name\n'
                '05/12/2021 08:10:14,219000111,55.3,14.3,1.0,"MV ""X"""\n'
                '05/12/2021 08:10:15,219000112,55.3,14.3,1.0,"say ""hi"", ok"\n')
    rows = positions.read_csv_feed(spark, folder).select("name").collect()
    assert sorted(r.name for r in rows) == ['MV "X"', 'say "hi", ok']


def test_scan_follows_each_header(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # made up for the test: exchanged columns, a line break in a name and a short line
    for name, text in (("a", '\ufeff# Timestamp,MMSI,Latitude,Longitude,Name\nt1,007, 1 ,2,"A,\nB"\nt2,8\n'),
                       ("b", 'MMSI,Longitude,Latitude,# Timestamp\n9,4,3,\n')):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    rows = positions.scan_csv_files(spark, folder).select(
        "Timestamp", "MMSI", "Latitude", "Longitude", "Name").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [
        ("t1", "007", " 1 ", "2", "A,\nB"), ("t2", "8", None, None, None), (None, "9", "3", "4", None)]
    with pytest.raises(FileNotFoundError):
        positions.scan_csv_files(spark, tempfile.mkdtemp(prefix="none-"))


def test_quarantine_splits_all_lines(spark):
    # made up for the test
    typed = spark.createDataFrame(
        [(1, "f", "x", "1", None, 1, 55.0, 14.0), (2, "f", "t", "1", dt.datetime(2021, 12, 3), 1, 55.0, 14.0)],
        "report_id long, src_file string, ts_raw string, mmsi_raw string, ts timestamp, mmsi long, "
        "lat double, lon double")
    out = tempfile.mkdtemp(prefix="out-")
    bad = quality.quarantine_bad_reports(typed, out).collect()
    assert [(r.report_id, r.reason) for r in bad] == [(1, "bad_time")]
    assert [r.report_id for r in spark.read.parquet(f"{out}/accepted").collect()] == [2]


def test_coordinate_filter_measures_no_distance(spark):
    at = dt.datetime(2021, 12, 3, 7)
    rows = [(k, k, None, at, 55.2, lon, 3.0, 0.0) for k, lon in ((1, 14.2), (2, 14.2), (3, 14.2001), (4, 14.3))]
    df = spark.createDataFrame(rows, "report_id long, mmsi long, name string, ts timestamp, "
                                     "lat double, lon double, sog double, cog double")
    kept = proximity.coordinate_prefilter(df, BoundedGrid()).select("mmsi_a", "mmsi_b").collect()
    # Vessels 1 and 2 are at the same place, which the distance test would drop.
    assert sorted(map(tuple, kept)) == [(1, 2), (1, 3), (2, 3)]


def test_raw_lines_are_parsed_once(spark, tmp_path, monkeypatch):
    # Made up for the test.
    path = str(tmp_path / "raw")
    spark.createDataFrame([(1, "2021-12-20 18:30:00", "Class B", "100200300", "55.4", "14.0", None, "8.5",
                            "90", None)], RAW_PINGS).write.parquet(path)
    scans, keep = [], cl.keep

    def counted(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans.append(sum("FileScan" in line and "ts_raw" in line for line in plan.splitlines()))
        return keep(df)

    monkeypatch.setattr(cl, "keep", counted)
    assert cl.clean_table(spark.read.parquet(path)).count() == 1
    assert scans == [1, 0]
