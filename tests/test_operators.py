"""Operators on small hand-made rows, including odd values, checked against worked values or
brute-force loops."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from trackprox.functions.geo import great_circle_m
from trackprox.functions.names import display_name
from trackprox.functions.parse import lenient_double, lenient_id, report_time
from trackprox.operators import encounters, motion, proximity
from trackprox.operators.tracks import offset_label
from trackprox.params import BoundedGrid, PairRules

C = (55.225, 14.245)
T0 = dt.datetime(2021, 12, 3, 7, 0, 0)
PING = "report_id long, mmsi long, name string, ts timestamp, lat double, lon double, sog double, cog double"


def pings(spark, rows):
    full = [(i + 1, m, None, t, la, lo, 5.0, 0.0) for i, (m, t, la, lo) in enumerate(rows)]
    return spark.createDataFrame(full, PING)


def test_lenient_id(spark):
    vals = ["x", " 12 ", "123.9", "002190000", "\t219000010.0 ", "99999999999999999999", None,
            "12.", "1e3"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(lenient_id("v")).collect()]
    assert got == [None, 12, 123, 2190000, 219000010, None, None, None, None]


def test_lenient_double(spark):
    vals = ["55,2", " 55.2 ", "NaN", "-nan", "Infinity", "-INFINITY", "inf", "1e3", ".5", "",
            "n/a", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(lenient_double("v")).collect()]
    assert got[0] is None and got[1] == 55.2
    assert math.isnan(got[2]) and math.isnan(got[3])
    assert got[4] == math.inf and got[5] == -math.inf
    assert got[6:] == [None, 1000.0, 0.5, None, None, None]


def test_report_time(spark):
    vals = ["13/12/2021 07:00:00", "2021-12-13 07:00:00", "2021/12/13 07:00:00",
            "31/11/2021 00:00:00", "3/12/2021 07:00:00", "2021-12-13 07:00:00Z", "not a time",
            "", None, " 2021-12-13 07:00:00"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(F.unix_seconds(report_time("v"))).collect()]
    instant = int(dt.datetime(2021, 12, 13, 7, tzinfo=dt.timezone.utc).timestamp())
    assert got[:3] == [instant] * 3
    assert got[3:] == [None] * 7


def test_haversine_laws(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 179.999, 0.0, -179.999),
                                (None, 0.0, 1.0, 0.0), (55.2, 14.1, 55.3, 14.0)],
                               "a double, b double, c double, d double")
    got = df.select(great_circle_m("a", "b", "c", "d").alias("x"),
                    great_circle_m("c", "d", "a", "b").alias("y")).collect()
    assert round(got[0].x, 3) == 111194.927
    assert round(got[1].x, 3) == 222.390
    assert got[2].x is None
    assert got[3].x == got[3].y


def test_display_name(spark):
    rows = [(None, 1), ("", 2), (" Unknown ", 3), ("NaN", 4), ("none", 5), (" Ada\t", 6),
            ("@@MV X@@", 7)]
    got = [r[0] for r in spark.createDataFrame(rows, "n string, m long")
           .select(display_name("n", "m")).collect()]
    assert got == ["MMSI 1", "MMSI 2", "MMSI 3", "MMSI 4", "MMSI 5", "Ada", "@@MV X@@"]


def test_offset_label(spark):
    vals = [3.2, -0.4, 0.0, 2.5, -2.5, 3.5, -10.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v double")
           .select(offset_label("v")).collect()]
    assert got == ["+3 min", "-0 min", "+0 min", "+2 min", "-2 min", "+4 min", "-10 min"]


def test_one_pass_jump_rule_removes_spike_and_next(spark):
    lats = [55.225, 55.226, 55.276, 55.228, 55.229]
    df = pings(spark, [(1, T0 + dt.timedelta(seconds=60 * i), la, 14.245)
                       for i, la in enumerate(lats)])
    kept = sorted(r.report_id for r in motion.gps_jump_filter(df).collect())
    assert kept == [1, 2, 5]


def test_fixpoint_removes_only_the_spike(spark):
    lats = [55.225, 55.226, 55.276, 55.228, 55.229]
    df = pings(spark, [(1, T0 + dt.timedelta(seconds=60 * i), la, 14.245)
                       for i, la in enumerate(lats)])
    kept = sorted(r.report_id for r in motion.remove_spikes(df).collect())
    assert kept == [1, 2, 4, 5]


def test_same_second_repeat_and_gap_rules(spark):
    df = pings(spark, [(1, T0, 55.225, 14.245), (1, T0, 55.275, 14.245),
                       (2, T0, 45.0, 14.0), (2, T0 + dt.timedelta(hours=6), 55.0, 14.0),
                       (3, T0, 45.0, 14.0), (3, T0 + dt.timedelta(hours=6, seconds=1), 55.0, 14.0)])
    kept = sorted(r.report_id for r in motion.gps_jump_filter(df).collect())
    assert kept == [1, 2, 3, 5, 6]


def _pair_keys(df):
    return sorted((r.mmsi_a, r.mmsi_b, r.ts_a, r.ts_b) for r in df.collect())


def test_exact_and_bounded_time_edges(spark):
    base = [(1, T0, C[0], C[1])]
    for gap, exact, bounded in ((119, True, True), (120, True, False), (121, False, False)):
        df = pings(spark, base + [(2, T0 + dt.timedelta(seconds=gap), 55.226, 14.245)])
        ex = proximity.proximity_join(df, max_abs_lat=56.1)
        bd = proximity.proximity_join(df, grid=BoundedGrid())
        assert (ex.count() == 1) == exact, gap
        assert (bd.count() == 1) == bounded, gap


def test_bounded_misses_east_west_and_bucket_edge(spark):
    east = pings(spark, [(1, T0, C[0], C[1]), (2, T0, 55.225, 14.2525)])
    assert proximity.proximity_join(east, max_abs_lat=56.1).count() == 1
    assert proximity.proximity_join(east, grid=BoundedGrid()).count() == 0
    edge = pings(spark, [(1, T0 + dt.timedelta(seconds=59), C[0], C[1]),
                         (2, T0 + dt.timedelta(seconds=120), 55.226, 14.245)])
    assert proximity.proximity_join(edge, max_abs_lat=56.1).count() == 1
    assert proximity.proximity_join(edge, grid=BoundedGrid()).count() == 0


def test_distance_band_and_dedupe(spark):
    df = pings(spark, [(1, T0, C[0], C[1]), (2, T0, 55.225004, 14.245)])
    assert proximity.proximity_join(df, max_abs_lat=56.1).count() == 0
    df = pings(spark, [(1, T0, C[0], C[1]), (2, T0, 55.227, 14.245), (2, T0, 55.226, 14.245)])
    rows = proximity.proximity_join(df, max_abs_lat=56.1).collect()
    assert len(rows) == 1 and round(rows[0].distance_m, 3) == 111.195
    assert rows[0].report_id_b == 3


def _brute_pairs(rows, max_m=500.0, min_m=0.5, max_s=120):
    r = 6_371_000.0
    best = {}
    for i, (ra, ma, ta, la, lo) in enumerate(rows):
        for rb, mb, tb, lb, lob in rows[i + 1:]:
            if ma == mb:
                continue
            a, b = ((ra, ma, ta, la, lo), (rb, mb, tb, lb, lob)) if ma < mb else \
                ((rb, mb, tb, lb, lob), (ra, ma, ta, la, lo))
            if abs((a[2] - b[2]).total_seconds()) > max_s:
                continue
            p1, p2 = math.radians(a[3]), math.radians(b[3])
            h = (math.sin(math.radians(b[3] - a[3]) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2)
            d = 2 * r * math.asin(min(1.0, math.sqrt(h)))
            if min_m <= d <= max_m:
                key = (a[1], b[1], a[2], b[2])
                cand = (d, a[0], b[0])
                best[key] = min(best.get(key, cand), cand)
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_join_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        m = rnd.randint(1, 12)
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 900))
        rows.append((i + 1, m, t, 55.6 + rnd.uniform(-0.01, 0.01), 14.2 + rnd.uniform(-0.02, 0.02)))
    rows += [rows[0], rows[5]]  # repeated lines
    df = spark.createDataFrame([(r[0], r[1], None, r[2], r[3], r[4], 3.0, 0.0) for r in rows], PING)
    got = {(r.mmsi_a, r.mmsi_b, r.ts_a, r.ts_b): (r.distance_m, r.report_id_a, r.report_id_b)
           for r in proximity.proximity_join(df, max_abs_lat=56.1, hot_cell_rows=5).collect()}
    want = _brute_pairs(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k][0], v[0], rel_tol=1e-12) and got[k][1:] == v[1:]


def test_few_copies_of_a_ping_are_sent_around(spark):
    rnd = random.Random(3)
    rows = [(i + 1, i % 50, None, T0 + dt.timedelta(seconds=rnd.randint(0, 80_000)),
             55.6 + rnd.uniform(-0.3, 0.3), 14.2 + rnd.uniform(-0.3, 0.3), 3.0, 0.0)
            for i in range(2000)]
    keyed = proximity.with_cell_keys(spark.createDataFrame(rows, PING), 120, 0.0045, 0.008)
    probes = proximity.block_probes(keyed)
    assert len(rows) < probes.count() < 3 * len(rows)
    assert probes.select("report_id_p", "kt_p", "ky_p", "kx_p").distinct().count() == probes.count()


def test_search_shuffles_its_pings_once(spark):
    rnd = random.Random(4)
    rows = [(i + 1, i % 50, None, T0 + dt.timedelta(seconds=rnd.randint(0, 80_000)),
             55.6 + rnd.uniform(-0.3, 0.3), 14.2 + rnd.uniform(-0.3, 0.3), 3.0, 0.0)
            for i in range(2000)]
    df = spark.createDataFrame(rows, PING)
    keyed = proximity.with_cell_keys(df, 120, 0.0045, 0.008)
    assert proximity.block_probes(keyed).count() < 1.6 * len(rows)
    found = proximity.near_ping_pairs(df, max_abs_lat=56.1)
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_bounded_pairs_are_exact_pairs(spark):
    rnd = random.Random(7)
    rows = [(i + 1, rnd.randint(1, 8), None, T0 + dt.timedelta(seconds=rnd.randint(0, 600)),
             55.6 + rnd.uniform(-0.005, 0.005), 14.2 + rnd.uniform(-0.01, 0.01), 3.0, 0.0)
            for i in range(300)]
    df = spark.createDataFrame(rows, PING)
    key = ("mmsi_a", "mmsi_b", "ts_a", "ts_b")
    exact = {tuple(r[k] for k in key) for r in
             proximity.proximity_join(df, max_abs_lat=56.1).collect()}
    bounded = {tuple(r[k] for k in key) for r in
               proximity.proximity_join(df, grid=BoundedGrid()).collect()}
    assert bounded <= exact and len(bounded) < len(exact)


def test_groups_equal_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 7), (7, 8), (8, 6), (10, 11), (3, 9)]
    df = spark.createDataFrame(edges, "mmsi_a long, mmsi_b long")
    got = {r.mmsi: (r.group_id, r.group_size) for r in encounters.connected_groups(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in {x for e in edges for x in e}:
        comp.setdefault(find(n), []).append(n)
    want = {n: (min(c), len(c)) for c in comp.values() for n in c}
    assert got == want


def test_pair_rules_derive_grid():
    b, h, w = proximity.grid_for(PairRules(), 56.06)
    assert b == 120 and 0.0044 < h < 0.0046 and 0.0080 < w < 0.0082


def test_verdict_labels_majority_and_ties(spark):
    from trackprox.operators.learn import review_labels
    d = dt.date(2021, 12, 5)
    rows = [(1, 20, 10, d, " Coordinated"), (2, 10, 20, d, "coordinated"), (3, 10, 20, d, "artefact"),
            (4, 30, 40, d, "accidental"), (5, 40, 30, d, "artefact")]
    df = spark.createDataFrame(rows, "review_id long, mmsi_a long, mmsi_b long, event_day date, "
                                     "verdict string")
    got = {(r.mmsi_lo, r.mmsi_hi): r.label for r in review_labels(df).collect()}
    assert got == {(10, 20): "coordinated"}


def test_groups_of_a_long_chain(spark):
    chain = spark.range(1, 1000).selectExpr("id as mmsi_a", "id + 1 as mmsi_b")
    got = encounters.connected_groups(chain).groupBy("group_id", "group_size").count().collect()
    assert [tuple(r) for r in got] == [(1, 1000, 1000)]


def test_verdicts_search_for_pairs_once(spark):
    from trackprox.operators.learn import classify_encounters
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    rows = [(k, 100 + k, "A", "B", T0 + dt.timedelta(minutes=m), 1.0 + 40 * (k % 2), 10, 3.0, 4.0)
            for k in range(1, 25) for m in range(3)]
    pairs = spark.createDataFrame(
        rows, "mmsi_a long, mmsi_b long, name_a string, name_b string, event_ts timestamp, "
              "distance_m double, time_diff_s long, sog_a double, sog_b double")
    # Verdicts made up for the test.
    reviews = spark.createDataFrame(
        [(k, 100 + k, T0.date(), ("artefact", "accidental")[k % 2]) for k in range(1, 21)],
        "mmsi_a long, mmsi_b long, event_day date, verdict string")
    got = classify_encounters(pairs.mapInPandas(counted, pairs.schema), reviews).collect()
    assert {r.mmsi_lo: r.verdict for r in got} == {
        k: ("artefact", "accidental")[k % 2] for k in range(1, 25)}
    assert read.value == len(rows)


def test_episodes_search_for_pairs_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    # Two vessels near each other at midnight, and again an hour later.
    start = dt.datetime(2021, 12, 3, 23, 58)
    rows = [(1, 2, start + dt.timedelta(minutes=m), 10.0 + m) for m in (0, 3, 6, 66, 68)]
    pairs = spark.createDataFrame(rows, "mmsi_a long, mmsi_b long, event_ts timestamp, distance_m double")
    got = encounters.encounter_episodes(pairs.mapInPandas(counted, pairs.schema)).collect()
    assert sorted((r.episode_no, r.n_pairs, r.min_distance_m) for r in got) == [(0, 3, 10.0), (1, 2, 76.0)]
    assert read.value == len(rows)


def test_jump_rule_shuffles_lines_once(spark, tmp_path):
    lines = pings(spark, [(1, T0 + dt.timedelta(minutes=40 * k), 55.2, 14.2) for k in range(4)])
    lines.write.parquet(str(tmp_path / "lines"))
    found = motion.previous_fix(spark.read.parquet(str(tmp_path / "lines")))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    assert [r.prev_ts for r in found.orderBy("ts").collect()] == [None] + [
        r.ts for r in lines.orderBy("ts").collect()][:-1]
