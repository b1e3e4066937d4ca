"""Static reports merged batch by batch against all reports at once."""

from __future__ import annotations

import datetime as dt
import random

from tests.frames import rows_of, spark_frame
from trackprox.operators.static import latest_per_vessel, name_history
from trackprox.plans.vessel_register import VesselRegister, VersionedTable

SCHEMA = ("static_id long, mmsi long, reported_at timestamp, imo long, callsign string, name string, "
          "ship_type string, length_m double, width_m double, draught_m double, destination string")


def made_up_reports():
    pick = random.Random(4)
    at = lambda: dt.datetime(2021, 12, 1) + dt.timedelta(hours=pick.randrange(40))
    return [(i, pick.randrange(5), at(), None, "c", pick.choice(["ANNA", " ANNA@@", "Anna", "@", None]),
             "Cargo", 1.0 * i, None, None, "x") for i in range(60)]


def rows(df):
    return sorted(rows_of(spark_frame(df)), key=str)


def test_any_batches_give_the_same_tables(spark, tmp_path):
    reports = made_up_reports()
    frame = lambda part: spark.createDataFrame(part, SCHEMA)
    whole = frame(reports)
    # Late reports come first in the second order; the last batch repeats an earlier one.
    for k, batches in enumerate(([reports[:30], reports[30:]],
                                 [reports[40:], reports[:20], reports[20:40], reports[:20], []])):
        register = VesselRegister(spark, str(tmp_path / str(k)))
        for batch in batches:
            register.merge_latest(frame(batch))
            register.merge_names(frame(batch))
        assert rows(register.latest()) == rows(latest_per_vessel(whole))
        assert rows(register.names()) == rows(name_history(whole))


def test_unfinished_version_is_not_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    assert table.read().count() == 0
    table.replace(spark.range(3))
    (tmp_path / "2").mkdir()
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5 and (tmp_path / "2" / "_SUCCESS").exists()
