"""One search for many study areas against a search of each area alone."""

from __future__ import annotations

from trackprox.operators.typed import typed_lines
from trackprox.params import StudyArea
from trackprox.plans import closest as cl
from trackprox.plans import area_search, jobs
from trackprox.plans.area_search import area_cells, area_closest_encounter

AREAS = ("area_id long, center_lat double, center_lon double, radius_nm double, "
         "period_start timestamp, period_end timestamp")


def areas_of(spark, rows):
    return spark.createDataFrame(rows, AREAS.replace("timestamp", "string")).selectExpr(
        "area_id", "center_lat", "center_lon", "radius_nm",
        "cast(period_start as timestamp) period_start", "cast(period_end as timestamp) period_end")


def test_equals_a_search_per_area(spark, sf001):
    # Overlapping circles, one inside another, a short period, and one far from all vessels.
    rows = [(1, 55.225, 14.245, 50.0, "2021-12-01 00:00:00", "2021-12-31 23:59:59"),
            (2, 55.225, 14.245, 20.0, "2021-12-01 00:00:00", "2021-12-31 23:59:59"),
            (3, 55.5, 14.9, 35.0, "2021-12-08 00:00:00", "2021-12-19 12:00:00"),
            (4, -20.0, 180.0, 35.0, "2021-12-01 00:00:00", "2021-12-31 23:59:59")]
    found = {r.area_id: r for r in area_closest_encounter(
        jobs.typed(spark, sf001), areas_of(spark, rows)).collect()}
    for no, lat, lon, radius, start, end in rows[:3]:
        s = cl.SearchSettings(area=StudyArea(lat, lon, radius * 1852.0, start, end))
        alone = cl.closest_encounter(cl.clean_table(jobs.positions(spark, sf001), s), s).collect()
        assert [tuple(r) for r in alone] == [tuple(r)[1:] for k, r in found.items() if k == no]
    assert 1 in found and 4 not in found


def test_no_areas_and_no_lines(spark, sf001):
    lines = jobs.positions(spark, sf001)
    assert area_closest_encounter(typed_lines(lines), areas_of(spark, [])).collect() == []
    area = (1, 55.225, 14.245, 50.0, "2021-12-01 00:00:00", "2021-12-31 23:59:59")
    assert area_closest_encounter(typed_lines(lines.limit(0)), areas_of(spark, [area])).collect() == []


def test_cells_of_circles_at_the_date_line_and_a_pole(spark):
    period = ("2021-12-01 00:00:00", "2021-12-31 23:59:59")
    cells = area_cells(areas_of(spark, [(1, 0.5, 179.9, 30.0, *period), (2, 89.9, 10.0, 30.0, *period)]))
    assert {(r.y, r.x) for r in cells.filter("area_id = 1").collect()} == {
        (0, 179), (0, 180)}
    assert cells.filter("area_id = 2 and y = 89").count() == 360


def test_search_sends_no_names(spark, sf001, monkeypatch):
    searched, search = [], area_search.near_ping_pairs

    def near(pings, *args, **kwargs):
        searched.append(pings)
        return search(pings, *args, **kwargs)

    monkeypatch.setattr(area_search, "near_ping_pairs", near)
    area = (1, 55.225, 14.245, 50.0, "2021-12-01 00:00:00", "2021-12-31 23:59:59")
    (found,) = area_closest_encounter(jobs.typed(spark, sf001), areas_of(spark, [area])).collect()
    assert searched[0].filter("name is not null or sog is not null").isEmpty()
    assert found.name_a and found.name_b and found.sog_a is not None
