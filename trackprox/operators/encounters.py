"""Summaries over exact pairs: rankings, per-day and per-pair views, episodes, groups and
traffic density."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackprox.functions.timefmt import utc_day
from trackprox.operators.components import connected_components
from trackprox.operators.proximity import CLOSEST_ORDER, PAIR_COLUMNS, PAIR_KEY
from trackprox.operators.sequence import number_runs, with_previous
from trackprox.plans.materialize import keep

_VESSELS = ("mmsi_a", "mmsi_b")


def _closest_struct(cols=PAIR_COLUMNS, order=CLOSEST_ORDER):
    """A struct led by the closest-order fields, so ``min`` picks the closest row."""
    rest = [c for c in cols if c not in order]
    return F.struct(*order, *rest)


def closest_per(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The first pair row in closest order for each value of ``keys``.

    A grouped ``min`` over a struct led by the tie order: partial aggregation keeps one row
    per key and task before the shuffle, however many pairs a key has.
    """
    best = pairs.groupBy(*keys).agg(F.min(_closest_struct()).alias("__b"))
    return best.select(*keys, *[F.col("__b." + c).alias(c) for c in PAIR_COLUMNS
                                if c not in keys])


def top_k_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vessel pairs that came closest, each with its closest pair row, ranked 1..k."""
    per_pair = closest_per(pairs, list(_VESSELS))
    top = per_pair.orderBy(*[F.col(c) for c in CLOSEST_ORDER]).limit(k)
    # k rows at most: the rank window runs on the top-k result only.
    w = Window.orderBy(*[F.col(c) for c in CLOSEST_ORDER])
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def daily_closest(pairs: DataFrame) -> DataFrame:
    """The closest pair of each UTC day of ``event_ts``."""
    return closest_per(pairs.withColumn("day", utc_day("event_ts")), ["day"])


def vessel_pair_summary(pairs: DataFrame) -> DataFrame:
    """Per vessel pair: pair rows, smallest distance, first and last event, largest time gap."""
    return (pairs.groupBy(*_VESSELS)
                 .agg(F.count(F.lit(1)).alias("n_pairs"),
                      F.min("distance_m").alias("min_distance_m"),
                      F.min("event_ts").alias("first_event_ts"),
                      F.max("event_ts").alias("last_event_ts"),
                      F.max("time_diff_s").alias("max_time_diff_s")))


def vessel_encounter_counts(pairs: DataFrame) -> DataFrame:
    """Per vessel on either side: distinct partners, pair rows and the smallest distance.

    Each pair counts for both vessels; partners are counted from per-vessel-pair partial
    results, so a busy vessel's pairs are pre-aggregated per partner first.
    """
    per_pair = pairs.groupBy(*_VESSELS).agg(F.count(F.lit(1)).alias("n"),
                                            F.min("distance_m").alias("d"))
    both = per_pair.select(F.col("mmsi_a").alias("mmsi"), "n", "d").unionByName(
        per_pair.select(F.col("mmsi_b").alias("mmsi"), "n", "d"))
    return both.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n_partners"),
                                    F.sum("n").alias("n_pairs"),
                                    F.min("d").alias("min_distance_m"))


def encounter_episodes(pairs: DataFrame, max_gap_s: int = 600, slice_s: int = 86400,
                       with_rescue: str | None = None) -> DataFrame:
    """Group each vessel pair's pairs into episodes: a new episode starts at the first pair and
    wherever ``event_ts`` jumps more than ``max_gap_s`` past the previous pair's.

    Pairs are first reduced to one row per (vessel pair, event_ts), so equal times stay in one
    episode. Sequences are split into time slices so two vessels that sail together all month
    are spread over many tasks; slice boundaries are stitched exactly. With ``with_rescue``,
    ``any_rescue`` flags episodes where a raw name on either side contains that term.
    """
    aggs = [F.count(F.lit(1)).alias("__n"), F.min("distance_m").alias("__d")]
    if with_rescue:
        hit = (F.lower(F.coalesce("name_a", F.lit(""))).contains(with_rescue)
               | F.lower(F.coalesce("name_b", F.lit(""))).contains(with_rescue))
        aggs.append(F.max(hit).alias("__hit"))
    per_time = pairs.groupBy(*_VESSELS, "event_ts").agg(*aggs)
    # Read several times below; the search for pairs must not run again each time.
    base = keep(per_time.withColumn("__slice", F.floor(F.unix_seconds("event_ts") / slice_s)
                                    .cast("long")))
    prev = with_previous(base, list(_VESSELS), ["event_ts"], ["event_ts"], "__slice",
                         first_flag="__first")
    gap = F.unix_seconds("event_ts") - F.unix_seconds("prev_event_ts")
    starts = prev.withColumn("__start", F.col("__first") | (gap > max_gap_s))
    numbered = number_runs(starts, list(_VESSELS), ["event_ts"], "__start", "__slice",
                           "episode_no")
    out = [F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
           F.sum("__n").alias("n_pairs"), F.min("__d").alias("min_distance_m")]
    if with_rescue:
        out.append(F.max("__hit").alias("any_rescue"))
    return (numbered.groupBy(*_VESSELS, "episode_no").agg(*out)
                    .withColumn("episode_no", F.col("episode_no").cast("int")))


def sustained_encounters(pairs: DataFrame, min_duration_s: int = 1800,
                         max_gap_s: int = 600, term: str = "rescue") -> DataFrame:
    """Episodes lasting at least ``min_duration_s``, flagging those where either vessel's raw
    name contains ``term`` on some pair row."""
    eps = encounter_episodes(pairs, max_gap_s, with_rescue=term)
    dur = F.unix_seconds("end_ts") - F.unix_seconds("start_ts")
    return (eps.withColumn("duration_s", dur).filter(F.col("duration_s") >= min_duration_s)
               .select("mmsi_a", "mmsi_b", "episode_no", "start_ts", "end_ts", "n_pairs",
                       "min_distance_m", "duration_s", "any_rescue"))


def traffic_density(clean: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Per UTC day and grid cell: pings (repeated lines counted) and distinct vessels."""
    cells = clean.select(utc_day("ts").alias("day"),
                         F.floor(F.col("lat") / cell_deg).cast("long").alias("lat_cell"),
                         F.floor(F.col("lon") / cell_deg).cast("long").alias("lon_cell"),
                         "mmsi")
    # Distinct vessels via a pre-aggregate per (cell, vessel): exact and skew-tolerant.
    per_vessel = cells.groupBy("day", "lat_cell", "lon_cell", "mmsi").count()
    return per_vessel.groupBy("day", "lat_cell", "lon_cell").agg(
        F.sum("count").alias("n_pings"), F.count(F.lit(1)).alias("n_vessels"))


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Connected components of the graph with one edge per vessel pair that has a pair row.

    Returns (mmsi, group_id = smallest id in the component, group_size). The number of rounds
    grows with the logarithm of the longest chain of vessels.
    """
    groups = connected_components(pairs.select(*_VESSELS).distinct(), *_VESSELS)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("mmsi"), F.col("component").alias("group_id"), "group_size")


def pair_speed_gap(ping_pairs: DataFrame) -> DataFrame:
    """How much the two speeds (knots) and courses (degrees, 0 to 180) of each pair differ.

    ``ping_pairs`` are near ping pairs that carry ``cog``. One row per pair key, for its closest ping
    pair, then the smallest report ids. A gap is NULL where a side has no speed or course; a course of
    360 means that there is none.
    """
    kept = ("sog_a", "sog_b", "cog_a", "cog_b")
    best = ping_pairs.groupBy(*PAIR_KEY).agg(F.min(F.struct(
        "distance_m", "report_id_a", "report_id_b", *kept)).alias("best")).select(*PAIR_KEY, "best.*")
    course = lambda c: F.when((F.col(c) >= 0) & (F.col(c) < 360), F.col(c))
    turn = F.abs(F.col("cog_a") - F.col("cog_b"))
    return (best.withColumns({c: course(c) for c in ("cog_a", "cog_b")})
                .select(*PAIR_KEY, F.abs(F.col("sog_a") - F.col("sog_b")).alias("speed_gap_kn"),
                        "cog_a", "cog_b", F.when(turn > 180, 360 - turn).otherwise(turn)
                        .alias("course_gap_deg")))
