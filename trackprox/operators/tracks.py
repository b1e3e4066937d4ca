"""Tracks around encounters: both vessels' clean pings near each encounter, numbered and
annotated for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackprox.functions.names import display_name


def encounter_sides(encounters: DataFrame, key: str = "rank") -> DataFrame:
    """Two rows per encounter: side 'A' for ``mmsi_a`` and 'B' for ``mmsi_b``, each carrying
    the encounter's ``ts_a`` (tracks are centred on it) and raw name."""
    cols = [key, "ts_a"]
    a = encounters.select(*cols, F.lit("A").alias("side"), F.col("mmsi_a").alias("mmsi"),
                          F.col("name_a").alias("enc_name"))
    b = encounters.select(*cols, F.lit("B").alias("side"), F.col("mmsi_b").alias("mmsi"),
                          F.col("name_b").alias("enc_name"))
    return a.unionByName(b)


def trajectory_window(pings: DataFrame, encounters: DataFrame, window_s: int = 600,
                      key: str = "rank") -> DataFrame:
    """For each encounter and side, the vessel's pings with ts in [ts_a - w, ts_a + w].

    An interval join: both tables get time buckets of width 2w + 1 seconds, so a window
    touches at most two buckets; the join is an equi-join on (vessel, bucket) followed by the
    exact range test. A vessel's pings spread over many buckets, and a ping can match several
    encounters. Repeated lines give repeated rows.
    """
    width = 2 * window_s + 1
    sides = encounter_sides(encounters, key)
    lo = F.unix_seconds("ts_a") - window_s
    hi = F.unix_seconds("ts_a") + window_s
    probes = sides.select("*", F.explode(F.sequence(F.floor(lo / width).cast("long"),
                                                    F.floor(hi / width).cast("long")))
                          .alias("__bucket"))
    p = pings.select("*", F.floor(F.unix_seconds("ts") / width).cast("long")
                     .alias("__bucket"))
    joined = p.join(probes, ["mmsi", "__bucket"], "inner")
    e = F.unix_seconds("ts")
    return joined.filter((e >= F.unix_seconds("ts_a") - window_s)
                         & (e <= F.unix_seconds("ts_a") + window_s)).drop("__bucket")


def ordered_trajectories(window_rows: DataFrame, key: str = "rank") -> DataFrame:
    """Number each (encounter, side) track from 0 in (ts, report_id) order and count it; add
    the offset in minutes from the encounter's ts_a. A track spans a bounded time window."""
    w = Window.partitionBy(key, "side").orderBy("ts", "report_id")
    whole = Window.partitionBy(key, "side")
    return (window_rows
            .withColumn("seq", (F.row_number().over(w) - 1).cast("long"))
            .withColumn("n_points", F.count(F.lit(1)).over(whole))
            .withColumn("offset_min",
                        (F.unix_seconds("ts") - F.unix_seconds("ts_a")) / F.lit(60.0)))


def offset_label(offset_min) -> F.Column:
    """Offset rounded to whole minutes (halves to even) with a sign always shown: '+3 min',
    '-0 min' for small negative offsets, '+0 min' at zero."""
    x = F.col(offset_min) if isinstance(offset_min, str) else offset_min
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.abs(F.bround(x, 0)).cast("long").cast("string"), F.lit(" min"))


def trajectory_annotations(tracks: DataFrame, key: str | None = None) -> DataFrame:
    """Plot-ready labels per track row: the track label, start and end flags, and an offset
    label on every max(1, n // 4)-th point from the first."""
    part = ([key] if key else []) + ["side"]
    n = F.col("n_points")
    step = F.greatest(F.lit(1), F.floor(n / 4).cast("long"))
    annotated = (F.col("seq") % step) == 0
    label = F.concat(display_name("enc_name", "mmsi"), F.lit(" ("),
                     F.col("mmsi").cast("string"), F.lit(")"))
    return tracks.select(*part, "seq", label.alias("label"),
                         (F.col("seq") == 0).alias("is_start"),
                         (F.col("seq") == n - 1).alias("is_end"),
                         annotated.alias("is_annotated"),
                         F.when(annotated, offset_label("offset_min")).alias("offset_label"))
