"""Areas where vessels lie still, as groups of touching grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprox.functions.geo import cell_index
from trackprox.operators.components import connected_components
from trackprox.operators.filters import not_sentinel, transmitter_allowed, valid_position
from trackprox.params import DEFAULT_RULES, CleaningRules
from trackprox.plans.materialize import keep

#: Statuses of vessels that lie still (compared lower-cased, untrimmed).
STILL_STATUSES = ("moored", "at anchor")
# A cell as one number, in the order of its latitude, then its longitude.
_ROW = 10 ** 9


def lies_still(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """A vessel's line that says it is moored or anchored, or makes no speed."""
    still = (F.lower("nav_status").isin(*STILL_STATUSES)
             | ((F.col("sog") >= 0) & (F.col("sog") < rules.min_sog_kn)))
    return valid_position() & not_sentinel(rules) & transmitter_allowed(rules) & still


def mooring_areas(typed: DataFrame, cell_deg: float = 0.01,
                  rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Harbours and anchorages: chains of cells of ``cell_deg`` degrees that touch at a side or a
    corner and hold lines of vessels lying still.

    Returns per area its first cell (by latitude, then longitude), its cells, lines and distinct
    vessels, and the mean position of its lines. Lines are summed per cell and vessel before anything
    else, so a crowded harbour is a few rows by the time its cells come together.
    """
    cells = keep(typed.filter(lies_still(rules)).groupBy(
        (cell_index("lat", cell_deg) * _ROW + cell_index("lon", cell_deg)).alias("cell"), "mmsi").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")))
    used = cells.select("cell").distinct()
    beside = F.explode(F.array(*[F.lit(d) for d in (1, _ROW - 1, _ROW, _ROW + 1)]))
    touching = (used.select("cell", beside.alias("step"))
                    .select("cell", (F.col("cell") + F.col("step")).alias("next"))
                    .join(used.select(F.col("cell").alias("next")), "next"))
    areas = connected_components(touching, "cell", "next").withColumnRenamed("node", "cell")
    named = cells.join(areas, "cell", "left").withColumn("area", F.coalesce("component", "cell"))
    in_area = named.select("area", "cell").distinct().groupBy("area").agg(
        F.count(F.lit(1)).alias("n_cells"))
    by_vessel = named.groupBy("area", "mmsi").agg(*[F.sum(c).alias(c) for c in ("n", "lat", "lon")])
    total = by_vessel.groupBy("area").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_vessels"),
        (F.sum("lat") / F.sum("n")).alias("center_lat"), (F.sum("lon") / F.sum("n")).alias("center_lon"))
    lat_cell = F.floor((F.col("area") + _ROW // 2) / F.lit(_ROW))
    return total.join(in_area, "area").select(
        lat_cell.alias("lat_cell"), (F.col("area") - lat_cell * _ROW).alias("lon_cell"), "n_cells",
        "n_lines", "n_vessels", "center_lat", "center_lon")
