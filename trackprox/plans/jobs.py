"""Ready-to-run jobs over a folder of position tables.

Each job takes a Spark session and the folder holding the tables (``ais_positions``,
``vessel_static``, ``encounter_reviews``, ``study_areas`` as Parquet) and returns a lazy
DataFrame. Defaults are those of the December 2021 study: the 50 nautical mile circle around
55.225 N, 14.245 E, December 2021, pairs 0.5 to 500 m and at most 120 s apart.

Jobs that need the clean pings keep them once (a reliable checkpoint in the session's
checkpoint folder). Jobs that also write files or tables (report, tracks, funnel, quarantined
lines) put them in the folder ``trackprox.output.dir`` of the session's settings, or in a new one
of the run under the checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprox.functions.geo import great_circle_m
from trackprox.functions.names import display_name as display_name_col
from trackprox.functions.timefmt import micros_between, utc_day
from trackprox.operators import encounters as enc
from trackprox.operators import filters as fl
from trackprox.operators import (moorings, motion, proximity, quality, reviews, simultaneous,
                                 sketches, static, tracks)
from trackprox.operators.typed import lenient_cast as lenient_cast_op
from trackprox.operators.typed import typed_lines
from trackprox.params import DEFAULT_AREA, BoundedGrid, PairRules
from trackprox.plans import closest as cl
from trackprox.plans import report as rp
from trackprox.plans import area_search, pair_table
from trackprox.plans.clean_store import CleanStore, arrival_day
from trackprox.plans.materialize import keep, new_folder
from trackprox.plans.vessel_register import VesselRegister
from trackprox.sources.positions import read_positions

DEFAULT = cl.SearchSettings()
ALL_VESSELS = cl.SearchSettings(rules=DEFAULT.rules.with_changes(exclude_names=False))
DEPLOYED = cl.SearchSettings(pairs=PairRules(max_s=60), grid=BoundedGrid(cell_deg=0.002))


def output_folder(spark: SparkSession) -> str:
    """Where jobs write their reports and tables."""
    return spark.conf.get("trackprox.output.dir", None) or new_folder(spark, "output")


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_positions(spark, _table(data_dir, "ais_positions"))


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_lines(positions(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, settings: cl.SearchSettings = DEFAULT
          ) -> DataFrame:
    return cl.clean_table(positions(spark, data_dir), settings)


def pairs(spark: SparkSession, data_dir: str, settings: cl.SearchSettings = DEFAULT
          ) -> DataFrame:
    return cl.exact_pairs(clean(spark, data_dir, settings), settings)


def ruled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.ruled_lines(typed(spark, data_dir)).select(*motion.CLEAN_COLUMNS)


# ---- raw lines, casts and single filters -------------------------------------------------

def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with id, position, speed and course cast leniently (bad text -> NULL)."""
    return lenient_cast_op(positions(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report times in three spellings parsed as UTC, NULL when none fits."""
    return typed(spark, data_dir).select("report_id", "ts_raw", "ts")


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines in the closed analysis period."""
    return fl.time_range_filter(typed(spark, data_dir)).select("report_id", "mmsi", "ts")


def bounding_box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines inside the degree box around the analysis circle."""
    return fl.bounding_box_filter(typed(spark, data_dir)).select("report_id", "lat", "lon")


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines within 50 nautical miles of the centre, with their distance in km."""
    return fl.radius_filter(typed(spark, data_dir), with_distance=True) \
             .select("report_id", "lat", "lon", "dist_km")


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle metres from the analysis centre to every typed line."""
    a = DEFAULT_AREA
    return typed(spark, data_dir).select(
        "report_id", "lat", "lon",
        great_circle_m(F.lit(a.center_lat), F.lit(a.center_lon), "lat", "lon").alias("dist_m"))


def valid_position_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with an id and a position on the globe."""
    return fl.valid_position_filter(typed(spark, data_dir)) \
             .select("report_id", "mmsi", "ts", "lat", "lon")


def sentinel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines without the not-available position sentinels."""
    return fl.sentinel_filter(typed(spark, data_dir)) \
             .select("report_id", "mmsi", "ts", "lat", "lon")


def speed_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines at most 50 knots (or without a speed)."""
    return fl.speed_outlier_filter(typed(spark, data_dir)).select("report_id", "mmsi", "ts",
                                                                  "sog")


def moving_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines at least 0.5 knots (or without a speed)."""
    return fl.moving_filter(typed(spark, data_dir)).select("report_id", "mmsi", "ts", "sog")


def nav_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines whose status is not anchored, moored, aground or not under command."""
    return fl.nav_status_filter(typed(spark, data_dir)).select("report_id", "mmsi", "ts",
                                                               "nav_status")


def transmitter_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines not sent by base stations or aids to navigation."""
    return fl.transmitter_type_filter(typed(spark, data_dir)) \
             .select("report_id", "mmsi", "ts", "mobile_type")


def name_exclusion_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines whose name does not contain 'rescue' (NULL names kept)."""
    return fl.name_exclusion_filter(typed(spark, data_dir)).select("report_id", "mmsi", "ts",
                                                                   "name")


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display form of every distinct (vessel, raw name)."""
    t = typed(spark, data_dir).filter(F.col("mmsi").isNotNull()).select("mmsi", "name") \
                              .distinct()
    return t.withColumn("display_name", display_name_col("name", "mmsi"))


# ---- per-vessel motion -------------------------------------------------------------------

def previous_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ruled line with the same vessel's previous ruled position and time."""
    return motion.previous_fix(ruled(spark, data_dir)) \
                 .select("report_id", "mmsi", "ts", "prev_ts", "prev_lat", "prev_lon")


def implied_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ruled line's step from the previous ruled line: metres, hours and knots."""
    return motion.implied_speed(ruled(spark, data_dir)) \
                 .select("report_id", "mmsi", "ts", "step_m", "gap_h", "implied_kn")


def gps_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ruled lines that survive the one-pass GPS jump rule (the clean pings)."""
    return motion.gps_jump_filter(ruled(spark, data_dir)) \
                 .select("report_id", "mmsi", "ts", "lat", "lon")


def gps_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ruled lines removed by the jump rule, with what condemned them."""
    return motion.gps_jump_report(ruled(spark, data_dir))


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings of moving vessels in the default period and circle, without GPS jumps."""
    return motion.clean_positions(typed(spark, data_dir))


def spike_removal_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ruled lines after removing isolated spikes round by round until none remain."""
    return motion.remove_spikes(ruled(spark, data_dir))


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tracks split where reporting pauses for more than 30 minutes."""
    return motion.track_segments(clean(spark, data_dir))


def vessel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel and day: pings, first and last report, distance sailed and top speed."""
    return motion.vessel_daily_summary(clean(spark, data_dir))


# ---- pairs and encounters ----------------------------------------------------------------

def proximity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pairs: two vessels' clean pings 0.5 to 500 m and at most 120 s apart."""
    return pairs(spark, data_dir)


def proximity_join_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs found by the coarse candidate grid (one-minute buckets, 0.01 degree cells, 120 s)."""
    return pairs(spark, data_dir, cl.SearchSettings(grid=BoundedGrid()))


def dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pair key with the number of ping pairs behind it and the kept one."""
    c = clean(spark, data_dir)
    bound = proximity.max_abs_latitude(DEFAULT_AREA.center_lat, DEFAULT_AREA.radius_m)
    d = proximity.dedupe_pairs(proximity.near_ping_pairs(c, DEFAULT.pairs, bound),
                               with_count=True)
    return d.select("mmsi_a", "mmsi_b", "ts_a", "ts_b", "n_ping_pairs", "report_id_a",
                    "report_id_b", "distance_m")


def closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single closest exact pair, all pair columns."""
    return proximity.closest(pairs(spark, data_dir), 1)


def event_time_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exact pair's event time, halfway between its report times."""
    return pairs(spark, data_dir).select("mmsi_a", "mmsi_b", "ts_a", "ts_b", "event_ts")


def event_position_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exact pair's event position, the mean of its two positions."""
    return proximity.with_midpoint(pairs(spark, data_dir)) \
                    .select("mmsi_a", "mmsi_b", "ts_a", "ts_b", "event_lat", "event_lon")


def closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest encounter of two moving vessels, default period and area.

    Also writes its report (or why there is none), tracks and funnel.
    """
    return cl.run_closest_encounter(positions(spark, data_dir), DEFAULT, output_folder(spark))


def closest_encounter_deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest encounter with 60 s tolerance and the 0.002 degree candidate grid."""
    return cl.run_closest_encounter(positions(spark, data_dir), DEPLOYED, output_folder(spark))


def closest_encounter_all_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest encounter with the rescue-name rule switched off."""
    return cl.closest_encounter(clean(spark, data_dir, ALL_VESSELS), ALL_VESSELS)


def top_k_encounters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten vessel pairs that came closest, ranked, in report form."""
    top = enc.top_k_pairs(pairs(spark, data_dir), k)
    return cl.as_encounters(top).join(top.select("rank", *proximity.PAIR_KEY),
                                      list(proximity.PAIR_KEY)) \
             .select("rank", *cl.ENCOUNTER_COLUMNS)


def vessel_pair_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel pair: how often, how close and over what time."""
    return enc.vessel_pair_summary(pairs(spark, data_dir))


def daily_closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest encounter of each day."""
    d = enc.daily_closest(pairs(spark, data_dir))
    return cl.as_encounters(d).join(d.select("day", *proximity.PAIR_KEY),
                                    list(proximity.PAIR_KEY)) \
             .select("day", *cl.ENCOUNTER_COLUMNS)


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel pair's pairs grouped into episodes of continued proximity."""
    return enc.encounter_episodes(pairs(spark, data_dir))


def sustained_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel pairs within 500 m for at least 30 minutes (rescue rule off)."""
    return enc.sustained_encounters(pairs(spark, data_dir, ALL_VESSELS))


def vessel_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: distinct partners, pair rows and the closest distance."""
    return enc.vessel_encounter_counts(pairs(spark, data_dir))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels linked by chains of close encounters, with group id and size."""
    return enc.connected_groups(pairs(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings and distinct vessels per day and 0.01 degree cell."""
    return enc.traffic_density(clean(spark, data_dir))


def area_closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest encounter in each study area, with the area's own circle and period."""
    return area_search.area_closest_encounter(
        typed(spark, data_dir), spark.read.parquet(_table(data_dir, "study_areas")))


def pair_speed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the speeds and courses of each exact pair differ, to tell convoys from crossings."""
    return enc.pair_speed_gap(proximity.near_ping_pairs(
        clean(spark, data_dir), DEFAULT.pairs, _MAX_LAT, carry=("cog",)))


# ---- tracks and report -------------------------------------------------------------------

def _top_pairs(spark: SparkSession, data_dir: str, k: int):
    c = clean(spark, data_dir)
    return c, enc.top_k_pairs(cl.exact_pairs(c), k)


def trajectory_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vessels' clean pings within 10 minutes of each of the ten closest encounters."""
    c, top = _top_pairs(spark, data_dir, 10)
    return tracks.trajectory_window(c, top, 600).select(
        "rank", "side", "report_id", "mmsi", "ts", "lat", "lon", "sog")


def ordered_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten encounters' tracks numbered in time order and counted."""
    c, top = _top_pairs(spark, data_dir, 10)
    rows = tracks.trajectory_window(c, top, 600)
    return tracks.ordered_trajectories(rows).select(
        "rank", "side", "seq", "n_points", "report_id", "ts", "offset_min")


def _closest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    best = proximity.closest(cl.exact_pairs(c), 1).withColumn("rank", F.lit(1))
    return cl.encounter_tracks(c, best)


def encounter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vessels' clean tracks from 10 minutes before to 10 minutes after the closest
    encounter, numbered per side, as written next to the report."""
    out = output_folder(spark)
    cl.run_closest_encounter(positions(spark, data_dir), DEFAULT, out)
    return spark.read.parquet(f"{out}/tracks")


def trajectory_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot labels for the closest encounter's two tracks."""
    return tracks.trajectory_annotations(_closest_tracks(spark, data_dir))


def encounter_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve labelled fields of the closest-encounter report, which is written too."""
    return rp.report_fields(closest_encounter(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after loading, the period filter, the area filter and cleaning."""
    raw = positions(spark, data_dir)
    return cl.stage_counts(raw, cl.clean_table(raw, DEFAULT), DEFAULT)


def empty_result_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the closest-encounter search returned nothing (or 'ok'); then, the file of the report
    says so too."""
    out = output_folder(spark)
    best = cl.run_closest_encounter(positions(spark, data_dir), DEFAULT, out)
    return rp.diagnostic(spark.read.parquet(f"{out}/stage_counts"), best, DEFAULT.area)


# ---- data quality ------------------------------------------------------------------------

def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines unusable at all, with the first reason; they and all others get their own tables."""
    raw = positions(spark, data_dir).withColumn("mmsi_raw", F.col("mmsi"))
    return quality.quarantine_bad_reports(typed_lines(raw), output_folder(spark))


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per distinct report (earliest arrival wins)."""
    return quality.dedupe_reports(positions(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines charged to the first cleaning rule that drops them."""
    raw = positions(spark, data_dir)
    return quality.reject_reason_counts(typed_lines(raw), cl.clean_table(raw, DEFAULT))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, unreadable and distinct values of each raw column."""
    return quality.column_quality_profile(positions(spark, data_dir))


def late_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, unparseable times, earlier-day reports, largest delay."""
    return quality.late_report_summary(typed(spark, data_dir))


# ---- sketches ----------------------------------------------------------------------------

def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles per report day."""
    return sketches.feed_latency_quantiles(typed(spark, data_dir))


def approx_distinct_vessels_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vessels with clean pings per day."""
    return sketches.approx_distinct_vessels_per_day(clean(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile speed per ship type of the line."""
    c = motion.clean_positions(typed(spark, data_dir), extra=("ship_type",))
    return sketches.approx_speed_quantiles(c)


# ---- static reports ----------------------------------------------------------------------

def vessel_static(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_table(data_dir, "vessel_static"))


def static_latest_per_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of each vessel's latest static report, after all reports were merged into it."""
    register = VesselRegister(spark, new_folder(spark, "vessel-register"))
    register.merge_latest(vessel_static(spark, data_dir))
    return register.latest()


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of each vessel's names and when they were valid, after all reports were merged."""
    register = VesselRegister(spark, new_folder(spark, "vessel-register"))
    register.merge_names(vessel_static(spark, data_dir))
    return register.names()


def positions_with_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean ping with the static report current at its time."""
    c = clean(spark, data_dir).select("report_id", "mmsi", "ts")
    return static.attach_static(c, vessel_static(spark, data_dir))


def static_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels whose static reports disagree or carry an invalid IMO number."""
    return static.static_conflicts(vessel_static(spark, data_dir))


# ---- incremental pair table --------------------------------------------------------------

def _arrivals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    """The raw lines by ``arrival``, the day in the name of their file, and those days in order. Lines
    of a file without a day came with the first ones."""
    raw = positions(spark, data_dir).withColumn("arrival", arrival_day())
    # One row per arrival day: a short list of dates that drives the runs.
    days = [r.arrival for r in raw.filter("arrival is not null").select("arrival").distinct()
            .orderBy("arrival").collect()] or [date(1970, 1, 1)]
    dated = raw.withColumn("arrival", F.coalesce("arrival", F.lit(days[0])))
    return keep(dated, "arrival"), days


def clean_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a table of clean pings by report day up to date, one arrival day at a time."""
    lines, days = _arrivals(spark, data_dir)
    store = CleanStore(spark, new_folder(spark, "clean-pings"), DEFAULT)
    for day in days:
        store.refresh(typed_lines(lines.filter(F.col("arrival") == F.lit(day))), day)
    return store.pings().select("day", *motion.CLEAN_COLUMNS)


def encounter_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a table of exact pairs up to date one arrival day at a time, from the stored clean pings
    of the days that new lines can change."""
    lines, days = _arrivals(spark, data_dir)
    store = CleanStore(spark, new_folder(spark, "clean-pings"), DEFAULT)
    table = new_folder(spark, "encounter-table")
    for day in days:
        pair_table.merge_arrival(store, typed_lines(lines.filter(F.col("arrival") == F.lit(day))), day,
                                 table)
    return pair_table.read_pair_table(spark, table).select(*pair_table.MERGED_COLUMNS)


# ---- learned labels ----------------------------------------------------------------------

def encounter_verdict_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict (coordinated, accidental, artefact) and confidence for every encounter key
    (vessel pair and day), learned from the manual reviews. Pairs use the rescue rule off and
    no distance floor, so duplicated fixes (artefacts) stay visible."""
    from trackprox.operators.learn import classify_encounters
    s = cl.SearchSettings(rules=ALL_VESSELS.rules, pairs=PairRules(min_m=0.0))
    reviews = spark.read.parquet(_table(data_dir, "encounter_reviews"))
    return classify_encounters(pairs(spark, data_dir, s), reviews)


def ship_type_from_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ship type and confidence for every vessel with at least 20 clean pings, learned from
    the static reports' ship types."""
    from trackprox.operators.learn import classify_ship_types
    return classify_ship_types(clean(spark, data_dir), vessel_static(spark, data_dir))


# ---- steps of the proximity join and the report, each runnable on its own ----------------

def _grid(spark: SparkSession, data_dir: str):
    c = clean(spark, data_dir)
    bound = proximity.max_abs_latitude(DEFAULT_AREA.center_lat, DEFAULT_AREA.radius_m)
    return c, proximity.grid_for(DEFAULT.pairs, bound)


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings with the start of their time bucket (width = the 120 s tolerance)."""
    c, (b, h, w) = _grid(spark, data_dir)
    return proximity.with_cell_keys(c, b, h, w).select(
        "report_id", "mmsi", "ts", F.timestamp_seconds(F.col("t_cell") * b).alias("bucket_ts"))


def grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings with their latitude and longitude cells, sized from the 500 m rule."""
    c, (b, h, w) = _grid(spark, data_dir)
    return proximity.with_cell_keys(c, b, h, w).select("report_id", "mmsi", "lat", "lon",
                                                       "lat_cell", "lon_cell")


def neighbor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean ping copied to the cells it probes: its own and 13 neighbours."""
    c, (b, h, w) = _grid(spark, data_dir)
    keyed = proximity.with_cell_keys(c, b, h, w)
    offs = F.inline(F.array(*[F.struct(F.lit(x).alias("dt"), F.lit(y).alias("dy"),
                                       F.lit(z).alias("dx"))
                              for x, y, z in proximity.PROBE_OFFSETS]))
    return keyed.select("report_id", "mmsi", "t_cell", "lat_cell", "lon_cell", offs).select(
        "report_id", "mmsi", (F.col("t_cell") + F.col("dt")).alias("probe_t_cell"),
        (F.col("lat_cell") + F.col("dy")).alias("probe_lat_cell"),
        (F.col("lon_cell") + F.col("dx")).alias("probe_lon_cell"))


def cell_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate ping pairs of two vessels in the same or adjacent cells within 120 s, each
    unordered pair once, before the distance test."""
    c, (b, h, w) = _grid(spark, data_dir)
    cand = proximity.candidate_ping_pairs(c, b, h, w, int(DEFAULT.pairs.max_s))
    return cand.select("report_id_p", "mmsi_p", "ts_p", "report_id_h", "mmsi_h", "ts_h")


def distance_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping pair 0.5 to 500 m and at most 120 s apart, before one row per key."""
    c, _ = _grid(spark, data_dir)
    bound = proximity.max_abs_latitude(DEFAULT_AREA.center_lat, DEFAULT_AREA.radius_m)
    return proximity.near_ping_pairs(c, DEFAULT.pairs, bound)


def time_tolerance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping pairs of the exact join whose two reports are at most 60 s apart."""
    near = distance_band_filter(spark, data_dir)
    gap = F.abs(F.unix_seconds("ts_a") - F.unix_seconds("ts_b"))
    return near.withColumn("time_diff_s", gap).filter(F.col("time_diff_s") <= 60).select(
        "mmsi_a", "mmsi_b", "report_id_a", "report_id_b", "ts_a", "ts_b", "time_diff_s")


def coordinate_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping pair the coarse grid keeps (cells, buckets and the degree bound), before its
    distance is measured."""
    return proximity.coordinate_prefilter(clean(spark, data_dir), BoundedGrid()).select(
        "mmsi_a", "mmsi_b", "report_id_a", "report_id_b", "ts_a", "ts_b", "lat_a", "lon_a", "lat_b",
        "lon_b")


def encounter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of the closest encounter, with its tracks and funnel, and return the lines of
    the report in order (line_no, value)."""
    found = cl.run_closest_encounter(positions(spark, data_dir), DEFAULT, output_folder(spark))
    return rp.report_lines(rp.report_fields(found))


# ---- positions at the same moment, moorings, motion and reviewed pairs -------------------

_MAX_LAT = proximity.max_abs_latitude(DEFAULT_AREA.center_lat, DEFAULT_AREA.radius_m)


def synchronized_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each two vessels came at the same second, by tracks drawn between their pings."""
    return simultaneous.synchronized_encounters(clean(spark, data_dir), max_abs_lat=_MAX_LAT)


def duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vessel ids that send the same positions at the same time."""
    return simultaneous.duplicate_tracks(clean(spark, data_dir), max_abs_lat=_MAX_LAT)


def mooring_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbours and anchorages, where vessels lie still."""
    return moorings.mooring_areas(typed(spark, data_dir))


def vessel_motion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each vessel moves: speeds, their spread, active days, step length and range."""
    return motion.vessel_motion_profile(clean(spark, data_dir))


def encounter_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manual verdict with the recorded pair it judged. Duplicated positions and rescue units
    are kept, as they are judged too; only reviewed vessels are searched."""
    s = cl.SearchSettings(rules=ALL_VESSELS.rules, pairs=PairRules(min_m=0.0))
    reviewed = reviews.reviewed_moments(
        spark.read.parquet(_table(data_dir, "encounter_reviews")),
        spark.read.parquet(_table(data_dir, "review_moments")))
    pings = clean(spark, data_dir, s).join(reviews.reviewed_vessels(reviewed), "mmsi", "left_semi")
    return reviews.judged_pairs(reviewed, cl.exact_pairs(pings, s))
