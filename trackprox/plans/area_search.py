"""The closest encounters of many study areas, found in one pass over the lines.

Areas are rows of a table: a circle and a closed period each. They are spread over cells of a degree,
so each line meets only the areas near it. The jump rule sees the lines of one area at a time, as in a
search of that area alone. A ping that several areas share takes part in the pair search once, with
the set of its areas; a pair counts for the areas that both of its pings have. Names and speeds stay
out of the search; they are looked up for the encounters that it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprox.functions.geo import great_circle_m
from trackprox.operators.encounters import closest_per
from trackprox.operators.filters import row_rules
from trackprox.operators.motion import CLEAN_COLUMNS, gps_jump_filter
from trackprox.operators.proximity import near_ping_pairs
from trackprox.params import EARTH_RADIUS_M, NAUTICAL_MILE_M
from trackprox.plans.closest import SearchSettings, as_encounters
from trackprox.plans.materialize import keep

# Widens the cells of a circle, so that rounding never loses a point on it.
_HAIR = 1e-6
# What the search needs of a line, and what an encounter tells besides.
_FIX = ("report_id", "mmsi", "ts", "lat", "lon")
_TOLD = {"name": "string", "sog": "double"}


def _degree(longitude: Column) -> Column:
    """The column of cells that holds a longitude; -180 and 180 are the same."""
    return F.pmod(F.floor(longitude), F.lit(360))


def area_cells(areas: DataFrame) -> DataFrame:
    """``areas`` (area_id, center_lat, center_lon, radius_nm, period_start, period_end) with a row for
    each cell of a degree, ``y`` and ``x``, that its circle may touch."""
    angle = F.col("radius_nm") * NAUTICAL_MILE_M / EARTH_RADIUS_M
    high = F.degrees(angle) + _HAIR
    sine = F.sin(angle) / F.cos(F.radians("center_lat"))
    # Around a pole, a circle has every longitude.
    wide = F.when((F.abs("center_lat") + high < 90) & (sine < 1), F.degrees(F.asin(sine)) + _HAIR
                  ).otherwise(180.0)
    span = lambda middle, half: F.sequence(F.floor(F.col(middle) - half), F.floor(F.col(middle) + half))
    return areas.select(
        "area_id", "center_lat", "center_lon", "radius_nm", "period_start", "period_end",
        F.explode(span("center_lat", high)).alias("y"), span("center_lon", wide).alias("xs")).select(
        "*", F.explode(F.array_distinct(F.transform("xs", _degree))).alias("x")).drop("xs")


def ruled_lines_by_area(typed: DataFrame, areas: DataFrame, settings: SearchSettings) -> DataFrame:
    """The typed lines that pass the row rules, once for each area whose circle and period hold them."""
    lines = typed.filter(F.col("ts").isNotNull() & row_rules(settings.rules)).select(
        *CLEAN_COLUMNS, F.floor("lat").alias("y"), _degree(F.col("lon")).alias("x"))
    inside = great_circle_m("center_lat", "center_lon", "lat", "lon") / 1000.0 <= (
        F.col("radius_nm") * NAUTICAL_MILE_M / 1000.0)
    return lines.join(area_cells(areas), ["y", "x"]).filter(
        F.col("ts").between(F.col("period_start"), F.col("period_end")) & inside).select(
        "area_id", *CLEAN_COLUMNS)


def _with_told(best: DataFrame, ruled: DataFrame) -> DataFrame:
    """One pair for each area, with the names and speeds that its two lines told."""
    sides = F.inline(F.array(*[F.struct(F.lit(side).alias("side"), *[
        F.col(c + side).alias("own_" + c) for c in _FIX]) for side in ("_a", "_b")]))
    asked = best.select(F.col("area_id").alias("area"), sides)
    same = [F.col("own_" + c).eqNullSafe(F.col(c)) for c in _FIX]
    # Copies of a line tell the same.
    told = ruled.join(asked, [F.col("area_id") == F.col("area"), *same]).groupBy("area_id").agg(*[
        F.first(F.when(F.col("side") == side, F.struct(*_TOLD)), ignorenulls=True).alias("told" + side)
        for side in ("_a", "_b")])
    return best.join(told, "area_id").withColumns({
        c + side: F.col("told" + side)[c] for side in ("_a", "_b") for c in _TOLD})


def area_closest_encounter(typed: DataFrame, areas: DataFrame,
                           settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The closest encounter of each area that has one: ``area_id`` and the columns of an encounter.

    ``settings`` gives all rules but the area. No circle may come within a degree of a pole, where
    cells of the pair search would have no width.
    """
    # Read twice by the jump rule, so the text is parsed before.
    ruled = keep(ruled_lines_by_area(typed, areas, settings))
    clean = gps_jump_filter(ruled.select("area_id", *_FIX), settings.rules, keys=("area_id", "mmsi"))
    # Lines with one report id are copies.
    pings = keep(clean.groupBy("report_id").agg(
        *[F.first(c).alias(c) for c in _FIX if c != "report_id"],
        F.collect_set("area_id").alias("areas")))
    bound = pings.agg(F.max(F.abs("lat"))).first()[0] or 0.0
    untold = pings.select("*", *[F.lit(None).cast(t).alias(c) for c, t in _TOLD.items()])
    pairs = near_ping_pairs(untold, settings.pairs, bound, settings.grid, settings.hot_cell_rows,
                            carry=("areas",))
    shared = F.explode(F.array_intersect("areas_a", "areas_b")).alias("area_id")
    # A row for each area, so small that the lines need not be shuffled to look it up.
    best = keep(closest_per(pairs.select("*", shared), ["area_id"]).drop(
        *[c + side for c in _TOLD for side in ("_a", "_b")]))
    return as_encounters(_with_told(best, ruled), "area_id")
