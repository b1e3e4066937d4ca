"""Per-vessel motion: previous fix, implied speed, GPS jump removal, segments and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackprox.functions.geo import great_circle_m
from trackprox.functions.timefmt import utc_day
from trackprox.operators.filters import ruled_lines
from trackprox.operators.quantiles import exact_quantiles
from trackprox.operators.sequence import (DEFAULT_SLICE_S, number_runs, time_slice,
                                          with_next, with_previous)
from trackprox.plans.materialize import keep
from trackprox.params import (DEFAULT_AREA, DEFAULT_RULES, NAUTICAL_MILE_M, CleaningRules,
                              StudyArea)

# Columns of a clean ping.
CLEAN_COLUMNS = ("report_id", "mmsi", "name", "ts", "lat", "lon", "sog", "cog")
_ORDER = ("ts", "report_id")


def previous_fix(lines: DataFrame, slice_s: int = DEFAULT_SLICE_S,
                 keys: tuple[str, ...] = ("mmsi",)) -> DataFrame:
    """Add ``prev_ts``, ``prev_lat``, ``prev_lon``: the same vessel's previous line in
    (ts, report_id) order, NULL on its first line. ``is_first`` marks first lines. ``keys`` may name
    further columns that keep sequences of a vessel apart."""
    sliced = lines.withColumn("__slice", time_slice("ts", slice_s))
    out = with_previous(sliced, keys, _ORDER, ["ts", "lat", "lon"], "__slice",
                        first_flag="is_first")
    return out.drop("__slice")


def implied_speed(lines: DataFrame, slice_s: int = DEFAULT_SLICE_S,
                  keys: tuple[str, ...] = ("mmsi",)) -> DataFrame:
    """Add step distance ``step_m`` (0 on a first line), gap ``gap_h`` (NULL on a first line)
    and ``implied_kn`` = (metres / 1852) / hours when the gap is positive, else 0."""
    prev = previous_fix(lines, slice_s, keys)
    step = F.coalesce(great_circle_m("prev_lat", "prev_lon", "lat", "lon"), F.lit(0.0))
    gap_h = (F.unix_seconds("ts") - F.unix_seconds("prev_ts")) / F.lit(3600.0)
    return (prev.withColumn("step_m", step)
                .withColumn("gap_h", gap_h)
                .withColumn("implied_kn",
                            F.when(F.col("gap_h") > 0,
                                   (F.col("step_m") / NAUTICAL_MILE_M) / F.col("gap_h"))
                             .otherwise(F.lit(0.0))))


def jump_kept(rules: CleaningRules = DEFAULT_RULES) -> F.Column:
    """Keep a line that is first, or has a gap <= 0 or > max_gap_h, or an implied speed within
    the limit. One pass: a spike removes itself and the next good line."""
    return (F.col("is_first") | (F.col("gap_h") <= 0) | (F.col("gap_h") > rules.max_gap_h)
            | (F.col("implied_kn") <= rules.max_implied_kn))


def gps_jump_filter(ruled: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                    slice_s: int = DEFAULT_SLICE_S,
                    keys: tuple[str, ...] = ("mmsi",)) -> DataFrame:
    """Ruled lines without GPS jumps (single pass over the ruled lines)."""
    cols = ruled.columns
    return implied_speed(ruled, slice_s, keys).filter(jump_kept(rules)).select(*cols)


def gps_jump_report(ruled: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                    slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """The ruled lines the jump rule removes, with the gap, step and speed that condemned them."""
    sp = implied_speed(ruled, slice_s)
    return (sp.filter(~jump_kept(rules))
              .select("report_id", "mmsi", "ts", "prev_ts",
                      (F.unix_seconds("ts") - F.unix_seconds("prev_ts")).alias("gap_s"),
                      "step_m", "implied_kn"))


def clean_positions(typed: DataFrame, area: StudyArea = DEFAULT_AREA,
                    rules: CleaningRules = DEFAULT_RULES,
                    slice_s: int = DEFAULT_SLICE_S, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean pings: typed lines in the period and circle that pass every row rule and then the
    GPS jump rule (which sees only those ruled lines). Repeated lines stay repeated.
    ``extra`` names further typed columns to carry along."""
    ruled = ruled_lines(typed, area, rules).select(*CLEAN_COLUMNS, *extra)
    return gps_jump_filter(ruled, rules, slice_s)


def remove_spikes(ruled: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                  slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Remove isolated GPS spikes round by round until a round removes nothing.

    A line is a spike when its previous and next surviving lines (strictly earlier / later ts)
    both exist within ``max_gap_h`` and the implied speeds from the previous and to the next
    both exceed the limit. All spikes of a round go together; unlike the one-pass rule, the
    good line after a spike survives. Each round is kept as a table to cut the lineage; the loop
    stops on the first round that removes nothing.
    """
    cur = ruled.select("report_id", "mmsi", "ts", "lat", "lon")
    gap_s = rules.max_gap_h * 3600.0
    while True:
        # Neighbours with strictly earlier / later ts: collapse each (mmsi, ts) to one point
        # per side first, so equal-time lines share the same neighbours.
        per_ts = (cur.groupBy("mmsi", "ts")
                     .agg(F.max_by(F.struct("lat", "lon"), "report_id").alias("last"),
                          F.min_by(F.struct("lat", "lon"), "report_id").alias("first"))
                     .select("mmsi", "ts", F.col("last.lat").alias("l_lat"),
                             F.col("last.lon").alias("l_lon"),
                             F.col("first.lat").alias("f_lat"),
                             F.col("first.lon").alias("f_lon"))
                     .withColumn("__slice", time_slice("ts", slice_s)))
        nb = with_previous(per_ts, ["mmsi"], ["ts"], ["ts", "l_lat", "l_lon"], "__slice")
        nb = with_next(nb, ["mmsi"], ["ts"], ["ts", "f_lat", "f_lon"], "__slice")
        gap_p = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
        gap_n = F.unix_seconds("next_ts") - F.unix_seconds("ts")
        nb = nb.select("mmsi", "ts", "prev_ts", "next_ts", "prev_l_lat", "prev_l_lon",
                       "next_f_lat", "next_f_lon", gap_p.alias("gp"), gap_n.alias("gn"))
        cand = cur.join(nb, ["mmsi", "ts"], "inner")
        kn_p = (great_circle_m("prev_l_lat", "prev_l_lon", "lat", "lon") / NAUTICAL_MILE_M) \
            / (F.col("gp") / 3600.0)
        kn_n = (great_circle_m("lat", "lon", "next_f_lat", "next_f_lon") / NAUTICAL_MILE_M) \
            / (F.col("gn") / 3600.0)
        spike = (F.col("prev_ts").isNotNull() & F.col("next_ts").isNotNull()
                 & (F.col("gp") <= gap_s) & (F.col("gn") <= gap_s)
                 & (kn_p > rules.max_implied_kn) & (kn_n > rules.max_implied_kn))
        flagged = cand.withColumn("__spike", F.coalesce(spike, F.lit(False)))
        flagged = keep(flagged)
        if flagged.filter("__spike").isEmpty():
            return flagged.select("report_id", "mmsi", "ts", "lat", "lon")
        cur = flagged.filter(~F.col("__spike")).select("report_id", "mmsi", "ts", "lat", "lon")


def track_segments(clean: DataFrame, max_pause_s: int = 1800,
                   slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Split each vessel's track where reporting pauses for more than ``max_pause_s``.

    One row per segment: number from 0, first and last ts, ping count and the sum of
    great-circle steps between consecutive pings inside the segment.
    """
    # Copies of a line share (ts, report_id) and position: count them, keep one row each.
    base = (clean.groupBy("mmsi", "ts", "report_id")
                 .agg(F.count(F.lit(1)).alias("__n"), F.first("lat").alias("lat"),
                      F.first("lon").alias("lon"))
                 .withColumn("__slice", time_slice("ts", slice_s)))
    prev = with_previous(base, ["mmsi"], _ORDER, ["ts", "lat", "lon"], "__slice",
                         first_flag="__first")
    gap = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    starts = prev.withColumn("__start", F.col("__first") | (gap > max_pause_s))
    step = F.when(F.col("__start"), F.lit(0.0)).otherwise(
        great_circle_m("prev_lat", "prev_lon", "lat", "lon"))
    numbered = number_runs(starts.withColumn("__step", step), ["mmsi"], _ORDER, "__start",
                           "__slice", "segment_no")
    return (numbered.groupBy("mmsi", "segment_no")
                    .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                         F.sum("__n").alias("n_pings"), F.sum("__step").alias("length_m"))
                    .select("mmsi", F.col("segment_no").cast("int").alias("segment_no"),
                            "start_ts", "end_ts", "n_pings", "length_m"))


def vessel_daily_summary(clean: DataFrame) -> DataFrame:
    """Per vessel and UTC day: ping count, first and last ts, distance sailed between
    consecutive pings of that day, and the top valid speed.

    The window is per (vessel, day), so a busy vessel is split by day; a vessel-day is bounded
    by the reporting rate of one transmitter.
    """
    base = clean.select("mmsi", "report_id", "ts", "lat", "lon", "sog") \
                .withColumn("day", utc_day("ts"))
    w = Window.partitionBy("mmsi", "day").orderBy("ts", "report_id")
    step = F.coalesce(great_circle_m(F.lag("lat").over(w), F.lag("lon").over(w), "lat", "lon"),
                      F.lit(0.0))
    valid_sog = F.when(~F.isnan("sog"), F.col("sog"))
    return (base.withColumn("__step", step)
                .groupBy("mmsi", "day")
                .agg(F.count(F.lit(1)).alias("n_pings"), F.min("ts").alias("first_ts"),
                     F.max("ts").alias("last_ts"), F.sum("__step").alias("distance_m"),
                     F.max(valid_sog).alias("max_sog")))


def vessel_motion_profile(clean: DataFrame, slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """How each vessel moves: pings, active days, quantiles of its speeds and their spread, the
    median step between pings in time order, and the diagonal of the box around its positions.

    Copies of a ping count once. Everything is exact; a vessel that sends a large share of all pings is
    spread over time slices and ranges of values.
    """
    pings = clean.groupBy("report_id").agg(*[F.first(c).alias(c) for c in (
        "mmsi", "ts", "lat", "lon", "sog")]).withColumn("__slice", time_slice("ts", slice_s))
    steps = keep(with_previous(pings, ["mmsi"], _ORDER, ["lat", "lon"], "__slice").select(
        "mmsi", utc_day("ts").alias("day"), "lat", "lon", "sog",
        great_circle_m("prev_lat", "prev_lon", "lat", "lon").alias("step_m")))
    days = steps.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}_{c}") for c in ("lat", "lon")
                                        for name, f in (("min", F.min), ("max", F.max))])
    whole = days.groupBy("mmsi").agg(
        F.sum("n").alias("n_pings"), F.count(F.lit(1)).alias("active_days"),
        great_circle_m(F.min("min_lat"), F.min("min_lon"), F.max("max_lat"), F.max("max_lon"))
        .alias("range_m"))
    speeds = exact_quantiles(steps, "mmsi", "sog", {
        "p10_sog": 10, "p25": 25, "p50_sog": 50, "p75": 75, "p90_sog": 90}, width=0.5)
    middle = exact_quantiles(steps, "mmsi", "step_m", {"median_step_m": 50}, width=10.0)
    return whole.join(speeds, "mmsi", "left").join(middle, "mmsi", "left").select(
        "mmsi", "n_pings", "active_days", "p10_sog", "p50_sog", "p90_sog",
        (F.col("p75") - F.col("p25")).alias("iqr_sog"), "median_step_m", "range_m")
