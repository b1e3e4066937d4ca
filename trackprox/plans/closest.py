"""The closest-encounter search: raw lines to the closest pair of moving vessels.

Load -> typed lines -> period -> circle -> row rules -> jump rule -> clean pings (kept once)
-> exact proximity join -> closest pair -> display names, midpoint, tracks and report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.functions.names import display_name
from trackprox.operators.filters import in_period, in_radius, ruled_lines
from trackprox.operators.motion import CLEAN_COLUMNS, clean_positions, gps_jump_filter
from trackprox.operators.proximity import (DEFAULT_HOT_CELL_ROWS, closest, max_abs_latitude,
                                           proximity_join, with_midpoint)
from trackprox.operators.typed import typed_lines
from trackprox.params import (DEFAULT_AREA, DEFAULT_PAIRS, DEFAULT_RULES, BoundedGrid,
                              CleaningRules, PairRules, StudyArea)
from trackprox.plans.materialize import discard, keep
from trackprox.sources.positions import position_columns

# Columns of an encounter row.
ENCOUNTER_COLUMNS = ("mmsi_a", "name_a", "mmsi_b", "name_b", "ts_a", "ts_b", "time_diff_s",
                     "event_ts", "event_lat", "event_lon", "distance_m", "sog_a", "sog_b")

# Stage names of the funnel, in order.
STAGES = ("raw input", "after time filter", "after geographic filter", "after cleaning")


@dataclass(frozen=True)
class SearchSettings:
    """Everything the closest-encounter search can be told."""

    area: StudyArea = DEFAULT_AREA
    rules: CleaningRules = DEFAULT_RULES
    pairs: PairRules = DEFAULT_PAIRS
    grid: BoundedGrid | None = None
    window_min: float = 10.0
    hot_cell_rows: int | None = DEFAULT_HOT_CELL_ROWS


def clean_table(raw: DataFrame, settings: SearchSettings = SearchSettings(),
                persist: bool = True) -> DataFrame:
    """Clean pings of a raw position table, kept once when ``persist``. Then the lines that pass the
    row rules are written first, so the jump rule, which reads them twice, does not parse the raw text
    again."""
    typed = typed_lines(position_columns(raw))
    if not persist:
        return clean_positions(typed, settings.area, settings.rules)
    ruled = keep(ruled_lines(typed, settings.area, settings.rules).select(*CLEAN_COLUMNS))
    clean = keep(gps_jump_filter(ruled, settings.rules))
    discard(ruled)
    return clean


def exact_pairs(clean: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """Pairs of the clean pings under the settings' pair rule and grid mode."""
    bound = max_abs_latitude(settings.area.center_lat, settings.area.radius_m)
    return proximity_join(clean, settings.pairs, bound, settings.grid, settings.hot_cell_rows)


def as_encounters(pairs: DataFrame, *keys: str) -> DataFrame:
    """Pair rows in report form: display names and the midpoint position, after the columns
    ``keys``."""
    return (with_midpoint(pairs)
            .withColumn("name_a", display_name("name_a", "mmsi_a"))
            .withColumn("name_b", display_name("name_b", "mmsi_b"))
            .select(*keys, *ENCOUNTER_COLUMNS))


def closest_encounter(clean: DataFrame, settings: SearchSettings = SearchSettings(),
                      k: int = 1) -> DataFrame:
    """The ``k`` closest pairs (default one) in report form; zero rows when none qualify."""
    return as_encounters(closest(exact_pairs(clean, settings), k))


def stage_counts(raw: DataFrame, clean: DataFrame,
                 settings: SearchSettings = SearchSettings()) -> DataFrame:
    """Row counts after loading, the period filter, the area filter and cleaning.

    One conditional aggregate over the typed lines and the kept clean table, so the raw input
    is scanned once. Repeated lines count every time.
    """
    typed = typed_lines(position_columns(raw))
    p = in_period(settings.area)
    no = F.lit(False)
    flags = (typed.select(F.lit(True).alias("s1"), p.alias("s2"),
                          (p & in_radius(settings.area)).alias("s3"), no.alias("s4"))
             .unionByName(clean.select(no.alias("s1"), no.alias("s2"), no.alias("s3"),
                                       F.lit(True).alias("s4"))))
    totals = flags.agg(*[F.count_if(F.coalesce(F.col(f"s{i}"), no)).alias(f"n{i}")
                         for i in range(1, 5)])
    rows = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("stage_no"),
                                       F.lit(name).alias("stage"),
                                       F.col(f"n{i + 1}").alias("n_rows"))
                              for i, name in enumerate(STAGES)]))
    return totals.select(rows)


def encounter_tracks(clean: DataFrame, encounter_pairs: DataFrame,
                     settings: SearchSettings = SearchSettings(), key: str = "rank"
                     ) -> DataFrame:
    """Both vessels' clean pings within ``window_min`` of each encounter's ts_a, numbered
    per side and with offsets in minutes (internal columns kept for annotation)."""
    from trackprox.operators.tracks import ordered_trajectories, trajectory_window
    window_s = int(round(settings.window_min * 60))
    rows = trajectory_window(clean, encounter_pairs, window_s, key)
    return ordered_trajectories(rows, key)


def run_closest_encounter(raw: DataFrame, settings: SearchSettings = SearchSettings(),
                          output_dir: str | None = None) -> DataFrame:
    """The whole search: clean pings kept once, exact pairs, the closest encounter.

    With ``output_dir``, also writes ``report`` (the report text, or the diagnostic text when
    nothing was found, replacing the previous file), ``tracks`` (both vessels' tracks as
    Parquet) and ``stage_counts`` (the funnel as Parquet) under that folder.
    """
    from trackprox.plans import report as rp
    clean = clean_table(raw, settings)
    pairs = exact_pairs(clean, settings)
    # One row, written so that the outputs do not search again.
    best = keep(closest(pairs, 1)) if output_dir else closest(pairs, 1)
    encounter = as_encounters(best)
    if output_dir:
        stages = keep(stage_counts(raw, clean, settings))
        lines = rp.report_lines(rp.report_fields(encounter)).unionByName(
            rp.diagnostic_lines(rp.diagnostic(stages, best, settings.area)))
        rp.write_text(lines, f"{output_dir.rstrip('/')}/report")
        tracks = encounter_tracks(clean, best.withColumn("rank", F.lit(1)), settings)
        (tracks.select("side", "seq", "mmsi", "report_id", "ts", "lat", "lon", "sog",
                       "offset_min")
               .write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/tracks"))
        stages.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/stage_counts")
    return encounter
