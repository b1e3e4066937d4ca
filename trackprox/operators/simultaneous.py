"""Vessels compared at the same second: interpolated tracks and repeated positions.

Both joins put positions into grid cells first. One side is in every cell that its reach touches, the
other only in those it occupies. Two rows that share several cells count in the first of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprox.functions.geo import cell_index, exact_cell_sizes, great_circle_m
from trackprox.operators.sequence import DEFAULT_SLICE_S, time_slice, with_next

#: Longest time between two pings over which a vessel is taken to sail straight on.
STRAIGHT_S = 120
#: Cells of the track join: their height in degrees, and how long they last.
TRACK_CELL_DEG = 0.02
TRACK_CELL_S = 600


def _sides(c: str) -> tuple[Column, Column]:
    return F.col(f"a.{c}"), F.col(f"b.{c}")


def _cells(low: str, high: str, size: float, reach: float = 0.0) -> Column:
    """The cells from ``low`` to ``high`` and ``reach`` beyond."""
    return F.sequence(cell_index(F.col(low) - reach, size), cell_index(F.col(high) + reach, size))


def track_steps(pings: DataFrame, slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Each vessel's track as steps without overlap: (mmsi, first_s, last_s, gap_s, lat, lon, d_lat,
    d_lon).

    A step lasts from one ping to the second before the next, if that comes within ``STRAIGHT_S``
    seconds; else it is that ping's second alone. Of several pings at one time, the smallest
    report_id counts.
    """
    one = (pings.groupBy("mmsi", "ts").agg(F.min(F.struct("report_id", "lat", "lon")).alias("p"))
                .select("mmsi", "ts", "p.lat", "p.lon").withColumn("__slice", time_slice("ts", slice_s)))
    at = F.unix_seconds("ts")
    gap = F.unix_seconds("next_ts") - at
    on = gap <= STRAIGHT_S
    zero = F.lit(0.0)
    return with_next(one, ["mmsi"], ["ts"], ["ts", "lat", "lon"], "__slice").select(
        "mmsi", at.alias("first_s"), (at + F.when(on, gap - 1).otherwise(0)).alias("last_s"),
        F.when(on, gap).otherwise(1).alias("gap_s"), "lat", "lon",
        F.when(on, F.col("next_lat") - F.col("lat")).otherwise(zero).alias("d_lat"),
        F.when(on, F.col("next_lon") - F.col("lon")).otherwise(zero).alias("d_lon"))


def _at(side: str, what: str, second: Column) -> Column:
    """A coordinate of a step at a second."""
    c = lambda name: F.col(f"{side}.{name}")
    return c(what) + c(f"d_{what}") * ((second - c("first_s")) / c("gap_s"))


def synchronized_encounters(pings: DataFrame, min_m: float = 0.5, max_m: float = 500.0,
                            max_abs_lat: float = 60.0) -> DataFrame:
    """How close each two vessels came at the same second, with positions between pings on a
    straight line.

    Distances are compared in whole millimetres. Returns one row per pair of vessels that were
    ``min_m`` to ``max_m`` apart at some second: how many such seconds, and the closest, first one
    with both positions. Steps are matched by cell and time; only those of two vessels near each
    other are looked at second by second. A cell holds ten minutes, so a crowded place is spread
    over many tasks.
    """
    reach_lat, reach_lon = exact_cell_sizes(max_m + 0.001, max_abs_lat)
    steps = track_steps(pings).select(
        "*", *[f(F.col(c), F.col(c) + F.col(f"d_{c}")).alias(f"{name}_{c}")
               for c in ("lat", "lon") for name, f in (("low", F.least), ("high", F.greatest))])

    def placed(reach_lat: float, reach_lon: float) -> DataFrame:
        times = F.sequence(F.expr(f"first_s div {TRACK_CELL_S}"), F.expr(f"last_s div {TRACK_CELL_S}"))
        rows = steps.select("*", _cells("low_lat", "high_lat", TRACK_CELL_DEG, reach_lat).alias("ys"),
                            _cells("low_lon", "high_lon", TRACK_CELL_DEG, reach_lon).alias("xs"),
                            times.alias("ts"))
        return (rows.withColumns({f"{c}0": F.col(f"{c}s")[0] for c in "yxt"})
                    .withColumn("y", F.explode("ys")).withColumn("x", F.explode("xs"))
                    .withColumn("t", F.explode("ts")).drop("ys", "xs", "ts"))

    both = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in "yxt"]
    in_first = [F.col(f"a.{c}") == F.greatest(*_sides(f"{c}0")) for c in "yxt"]
    first, last = F.greatest(*_sides("first_s")), F.least(*_sides("last_s"))

    def may_meet(what: str, reach: float) -> Column:
        """The difference changes evenly, so it stays large if it is at both ends."""
        one, other = (_at("b", what, s) - _at("a", what, s) for s in (first, last))
        return (F.least(one, other) <= reach * 1.001) & (F.greatest(one, other) >= -reach * 1.001)

    near = placed(reach_lat, reach_lon).alias("a").join(
        placed(0.0, 0.0).alias("b"),
        [*both, *in_first, F.col("a.mmsi") < F.col("b.mmsi"), first <= last,
         may_meet("lat", reach_lat), may_meet("lon", reach_lon)])
    second = F.col("s")
    spots = (near.withColumn("s", F.explode(F.sequence(first, last)))
                 .select(*[F.col(f"{v}.mmsi").alias(f"mmsi_{v}") for v in "ab"], "s",
                         *[_at(v, c, second).alias(f"{c}_{v}") for v in "ab" for c in ("lat", "lon")]))
    mm = F.floor(great_circle_m("lat_a", "lon_a", "lat_b", "lon_b") * 1000 + 0.5)
    close = spots.withColumn("mm", F.explode(F.array(mm))).filter(
        F.col("mm").between(round(min_m * 1000), round(max_m * 1000)))
    return (close.groupBy("mmsi_a", "mmsi_b")
                 .agg(F.count(F.lit(1)).alias("close_s"),
                      F.min(F.struct("mm", "s", "lat_a", "lon_a", "lat_b", "lon_b")).alias("best"))
                 .select("mmsi_a", "mmsi_b", F.timestamp_seconds("best.s").alias("meet_ts"),
                         (F.col("best.mm") / 1000).alias("distance_m"), "close_s",
                         "best.lat_a", "best.lon_a", "best.lat_b", "best.lon_b"))


def duplicate_tracks(pings: DataFrame, within_m: float = 0.5, max_abs_lat: float = 60.0) -> DataFrame:
    """Vessel ids that repeat another id's positions.

    Two vessels coincide at a second if pings of both are less than ``within_m`` apart. Returns, for
    each pair that ever does, the number of such seconds, of seconds at which both have a ping, their
    ratio, and the first and last time. Copies of a ping are collapsed first and change nothing.
    """
    height, width = exact_cell_sizes(within_m, max_abs_lat)
    spots = pings.select("mmsi", "ts", "lat", "lon").distinct()
    wide = (spots.withColumn("y", F.explode(_cells("lat", "lat", height, height)))
                 .withColumn("x", F.explode(_cells("lon", "lon", width, width))))
    own = spots.select("*", cell_index("lat", height).alias("y"), cell_index("lon", width).alias("x"))
    same = (wide.alias("a").join(own.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}")
                                                  for c in ("ts", "y", "x")]
                                 + [F.col("a.mmsi") < F.col("b.mmsi")])
                .filter(great_circle_m("a.lat", "a.lon", "b.lat", "b.lon") < within_m)
                .select(F.col("a.mmsi").alias("mmsi_a"), F.col("b.mmsi").alias("mmsi_b"), "a.ts")
                .distinct())
    pairs = same.groupBy("mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("n_same"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    seconds = spots.select("mmsi", "ts").distinct()
    common = (pairs.select("mmsi_a", "mmsi_b")
                   .join(seconds.withColumnRenamed("mmsi", "mmsi_a"), "mmsi_a")
                   .join(seconds.withColumnRenamed("mmsi", "mmsi_b"), ["mmsi_b", "ts"])
                   .groupBy("mmsi_a", "mmsi_b").agg(F.count(F.lit(1)).alias("n_common")))
    return pairs.join(common, ["mmsi_a", "mmsi_b"]).select(
        "mmsi_a", "mmsi_b", "n_same", "n_common", (F.col("n_same") / F.col("n_common")).alias("same_share"),
        "first_ts", "last_ts")
