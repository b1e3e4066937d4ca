"""Row filters of the cleaning chain, each usable on its own.

Every filter keeps NULLs exactly where the rule says so; Spark orders NaN above every number,
so ``sog <= max`` drops NaN while ``sog >= min`` keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprox.functions.geo import box_half_sizes, circle_bounds, great_circle_m
from trackprox.functions.timefmt import utc_literal
from trackprox.params import DEFAULT_AREA, DEFAULT_RULES, CleaningRules, StudyArea


def in_period(area: StudyArea = DEFAULT_AREA, ts: str = "ts") -> Column:
    return F.col(ts).isNotNull() & F.col(ts).between(utc_literal(area.start),
                                                      utc_literal(area.end))


def time_range_filter(df: DataFrame, area: StudyArea = DEFAULT_AREA) -> DataFrame:
    """Keep lines whose report time is non-NULL and within the closed period."""
    return df.filter(in_period(area))


def in_box(area: StudyArea = DEFAULT_AREA) -> Column:
    half_h, half_w = box_half_sizes(area.center_lat, area.radius_km)
    return (F.col("lat").between(area.center_lat - half_h, area.center_lat + half_h)
            & F.col("lon").between(area.center_lon - half_w, area.center_lon + half_w))


def bounding_box_filter(df: DataFrame, area: StudyArea = DEFAULT_AREA) -> DataFrame:
    """Keep lines inside the latitude-longitude box around the circle (a superset of it).

    The box is a pair of literal ranges, so it pushes down to typed Parquet columns and saves
    the trigonometry of the exact test for most far-away lines.
    """
    return df.filter(in_box(area))


def distance_to_center_m(area: StudyArea = DEFAULT_AREA) -> Column:
    return great_circle_m(F.lit(area.center_lat), F.lit(area.center_lon), "lat", "lon")


def in_radius(area: StudyArea = DEFAULT_AREA) -> Column:
    """Within the circle, ends included. An exact degree box around the circle is tested first:
    it is cheap, pushes down to typed Parquet columns and never drops a point of the circle."""
    lat_lo, lat_hi, lon_lo, lon_hi = circle_bounds(area.center_lat, area.center_lon,
                                                   area.radius_m)
    return (F.col("lat").between(lat_lo, lat_hi) & F.col("lon").between(lon_lo, lon_hi)
            & ((distance_to_center_m(area) / 1000.0) <= area.radius_km))


def radius_filter(df: DataFrame, area: StudyArea = DEFAULT_AREA,
                  with_distance: bool = False) -> DataFrame:
    """Keep lines within the great-circle radius of the centre, ends included.

    The cheap exact box test runs first, so the distance is computed only inside the box.
    """
    kept = df.filter(in_radius(area))
    if with_distance:
        kept = kept.withColumn("dist_km", distance_to_center_m(area) / 1000.0)
    return kept


def valid_position(df_cols: None = None) -> Column:
    return (F.col("mmsi").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))


def valid_position_filter(df: DataFrame) -> DataFrame:
    """Drop lines with a NULL id, a NULL or NaN position, or a position off the globe."""
    return df.filter(valid_position())


def not_sentinel(rules: CleaningRules = DEFAULT_RULES) -> Column:
    cond = F.lit(True)
    if rules.lat_sentinels:
        cond = cond & ~F.col("lat").isin(*rules.lat_sentinels)
    if rules.lon_sentinels:
        cond = cond & ~F.col("lon").isin(*rules.lon_sentinels)
    return cond


def sentinel_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop lines at the not-available sentinels (latitude 91, longitude 0 by default).

    A NULL coordinate makes the test unknown, so such lines are dropped as well.
    """
    return df.filter(not_sentinel(rules))


def speed_at_most(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return F.col("sog").isNull() | (F.col("sog") <= rules.max_sog_kn)


def speed_outlier_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop lines reporting more than the maximum speed; lines without a speed stay."""
    return df.filter(speed_at_most(rules))


def speed_at_least(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return F.col("sog").isNull() | (F.col("sog") >= rules.min_sog_kn)


def moving_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop lines of vessels slower than the minimum speed; lines without a speed stay."""
    return df.filter(speed_at_least(rules))


def _not_listed(col: str, values: tuple[str, ...]) -> Column:
    # Lower-cased but not trimmed: ' Moored' is not 'moored'. NULL passes.
    return ~F.lower(F.coalesce(F.col(col), F.lit(""))).isin(*values) if values else F.lit(True)


def status_allowed(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return _not_listed("nav_status", rules.excluded_statuses)


def nav_status_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop anchored, moored, aground and not-under-command lines (case-blind, untrimmed)."""
    return df.filter(status_allowed(rules))


def transmitter_allowed(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return _not_listed("mobile_type", rules.excluded_transmitters)


def transmitter_type_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop lines from base stations and aids to navigation."""
    return df.filter(transmitter_allowed(rules))


def name_allowed(rules: CleaningRules = DEFAULT_RULES) -> Column:
    if not rules.exclude_names or not rules.name_terms:
        return F.lit(True)
    low = F.lower(F.coalesce(F.col("name"), F.lit("")))
    hit = F.lit(False)
    for term in rules.name_terms:
        hit = hit | low.contains(term.lower())
    return ~hit


def name_exclusion_filter(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Optionally drop lines whose name contains one of the terms (any case). NULL names stay."""
    return df.filter(name_allowed(rules))


def row_rules(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """All per-line cleaning rules as one predicate (the jump rule is separate)."""
    return (valid_position() & not_sentinel(rules) & speed_at_most(rules)
            & speed_at_least(rules) & status_allowed(rules) & transmitter_allowed(rules)
            & name_allowed(rules))


def ruled_lines(typed: DataFrame, area: StudyArea = DEFAULT_AREA,
                rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typed lines that pass the period, the area and every row rule."""
    return typed.filter(in_period(area) & in_radius(area) & row_rules(rules))
