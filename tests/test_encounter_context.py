"""Simultaneous positions, moorings, quantiles and reviewed pairs on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from trackprox.operators.moorings import mooring_areas
from trackprox.operators.motion import vessel_motion_profile
from trackprox.operators.quantiles import exact_quantiles
from trackprox.operators.reviews import judged_pairs, reviewed_moments
from trackprox.operators.simultaneous import duplicate_tracks, synchronized_encounters

PINGS = ("report_id long, mmsi long, name string, ts timestamp, lat double, lon double, sog double, "
         "cog double")
START = dt.datetime(2021, 12, 7, 11, 59, 0)


def ping(no, vessel, second, lat, lon, sog=5.0):
    return (no, vessel, None, START + dt.timedelta(seconds=second), lat, lon, sog, 0.0)


def test_vessels_that_cross_between_their_reports(spark):
    rows = [ping(1, 7, 0, 55.00, 14.0), ping(2, 7, 100, 55.02, 14.0),
            ping(3, 8, 0, 55.01, 13.98), ping(4, 8, 100, 55.01, 14.02),
            # The same way, but reported too seldom for its course to be known.
            ping(5, 9, 0, 55.01, 13.98), ping(6, 9, 121, 55.01, 14.02)]
    found = synchronized_encounters(spark.createDataFrame(rows + rows[:3], PINGS)).collect()
    at_rest = [r for r in found if r.mmsi_a == 7]
    assert [(r.mmsi_a, r.mmsi_b) for r in at_rest] == [(7, 8)]
    row = at_rest[0]
    # At second 50 both are at the same place, so the seconds beside it are the closest allowed.
    assert row.meet_ts == START + dt.timedelta(seconds=49) and row.close_s % 2 == 0
    assert 0.5 <= row.distance_m < 40 and math.isclose(row.lat_a, 55.0098)


def test_a_jump_over_many_cells_is_followed(spark):
    rows = [ping(1, 1, 0, 55.0, 13.0), ping(2, 1, 120, 55.6, 14.2),
            ping(3, 2, 60, 55.3005, 13.6), ping(4, 3, 60, 55.31, 13.6)]
    found = synchronized_encounters(spark.createDataFrame(rows, PINGS)).collect()
    assert [(r.mmsi_a, r.mmsi_b, r.close_s) for r in found] == [(1, 2, 1)]


def test_duplicates_ignore_repeated_pings(spark):
    rows = [ping(1, 1, 0, 55.0, 13.0), ping(2, 2, 0, 55.000001, 13.0), ping(3, 1, 5, 55.1, 13.0),
            ping(4, 2, 5, 55.2, 13.0), ping(5, 3, 0, 55.0001, 13.0), ping(6, 2, 9, 55.1, 13.0)]
    want = [(1, 2, 1, 2, 0.5, START, START)]
    for repeats in (1, 4):
        docs = spark.createDataFrame(rows[::-1] * repeats, PINGS)
        assert [tuple(r) for r in duplicate_tracks(docs).collect()] == want
    assert duplicate_tracks(docs.limit(0)).collect() == []


def test_mooring_areas_touch_at_corners_and_below_zero(spark):
    # A diagonal chain over the equator and the meridian, one cell apart from it, and moving vessels.
    still = [(1, lat / 100, lon / 100, "Moored", 3.0, "Class A") for lat, lon in
             ((-1.5, -2.5), (-0.5, -1.5), (0.5, -0.5), (1.5, 0.5))]
    rows = still + [(2, 0.005, -0.005, None, 0.1, None), (2, 0.045, 0.005, "under way", 0.0, "x"),
                    (3, 0.035, 0.005, "under way", 0.5, "x"), (4, 0.035, 0.005, "moored", 0.0, "AtoN"),
                    (5, 0.035, 0.005, None, None, None), (None, 0.035, 0.005, "moored", 0.0, None)]
    typed = spark.createDataFrame(rows, "mmsi long, lat double, lon double, nav_status string, "
                                        "sog double, mobile_type string")
    found = sorted(tuple(r)[:5] for r in mooring_areas(typed).collect())
    assert found == [(-2, -3, 4, 5, 2), (4, 0, 1, 1, 1)]


@pytest.mark.parametrize("width", [0.5, 1000.0])
def test_quantiles_equal_sorted_values(spark, width):
    pick = random.Random(2)
    rows = [(k, round(pick.gauss(0, 9), 1)) for k in (1, 1, 1, 1, 2, 3) for _ in range(37 * k)]
    rows += [(4, 2.5), (5, None), (3, None)]
    shares = {"a": 10, "b": 50, "c": 75, "d": 100}
    found = exact_quantiles(spark.createDataFrame(rows, "k int, x double"), "k", "x", shares, width)
    want = []
    for k in (1, 2, 3, 4):
        own = sorted(x for key, x in rows if key == k and x is not None)
        want.append((k, *[own[max(0, -(-len(own) * p // 100) - 1)] for p in shares.values()]))
    assert sorted(map(tuple, found.collect())) == want


def test_motion_profile_counts_copies_once(spark):
    rows = [ping(1, 1, 0, 55.0, 13.0, None), ping(2, 1, 60, 55.001, 13.0, None),
            ping(3, 2, 43260, 55.0, 13.0, 4.0)]
    once = {r.mmsi: r for r in vessel_motion_profile(spark.createDataFrame(rows, PINGS)).collect()}
    again = vessel_motion_profile(spark.createDataFrame(rows * 3, PINGS)).collect()
    assert once == {r.mmsi: r for r in again}
    assert once[1].p50_sog is None and once[1].iqr_sog is None and once[1].n_pings == 2
    assert math.isclose(once[1].median_step_m, once[1].range_m)
    assert once[2].median_step_m is None and once[2].range_m == 0 and once[2].iqr_sog == 0


def test_verdicts_choose_one_pair(spark):
    at = lambda s: START + dt.timedelta(seconds=s)
    pairs = spark.createDataFrame(
        [(1, 2, at(0), at(0), 0, at(0), 80.0004), (1, 2, at(30), at(31), 1, at(30), 80.0001),
         (1, 2, at(601), at(601), 0, at(601), 1.0), (1, 2, at(-600), at(-600), 0, at(-600), 80.00045)],
        "mmsi_a long, mmsi_b long, ts_a timestamp, ts_b timestamp, time_diff_s long, "
        "event_ts timestamp, distance_m double")
    reviews = spark.createDataFrame([(1, 2, 1, " Accidental"), (2, 1, 2, "artefact"), (3, 1, 3, "x"),
                                     (4, 1, 2, "x")],
                                    "review_id long, mmsi_a long, mmsi_b long, verdict string")
    moments = spark.createDataFrame(
        [(1, 1, at(9999), at(1)), (2, 1, at(0), at(2)), (3, 1, None, at(3)), (4, 2, at(5000), at(1)),
         (5, 3, at(0), at(1)), (6, 4, None, at(1))],
        "moment_id long, review_id long, event_ts timestamp, noted_at timestamp")
    found = judged_pairs(reviewed_moments(reviews, moments), pairs).collect()
    # Equal to the millimetre, so the smaller time difference and then the earlier time count.
    assert sorted((r.review_id, r.verdict, r.ts_a, r.distance_m) for r in found) == [
        (1, "accidental", at(-600), 80.00045), (2, "artefact", None, None), (3, "x", None, None)]
