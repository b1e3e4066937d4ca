"""Reference SQL for DuckDB over the same Parquet tables (registered as views by table name).

Each ``*_SQL`` constant states what one job returns, written independently of the Spark
operators: plain window functions, and for pairs a plain inequality join with no grid, so the
tests that compare the two engines also check the grid logic. Shared steps are CTE fragments.
"""

from __future__ import annotations

from trackprox.params import DEFAULT_AREA, DEFAULT_RULES, EARTH_RADIUS_M

# Unicode white space, as an RE2 character class.
_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_NUM = (r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|infinity))")


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def id_sql(x: str) -> str:
    t = strip_sql(x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS BIGINT) END")


def double_sql(x: str) -> str:
    t = strip_sql(x)
    return (f"CASE WHEN regexp_full_match({t}, '{_NUM}') "
            f"THEN TRY_CAST(regexp_replace({t}, '^[+-]([nN])', '\\1') AS DOUBLE) END")


def time_sql(x: str) -> str:
    d2, d4 = "[0-9]{2}", "[0-9]{4}"
    hms = f"{d2}:{d2}:{d2}"
    forms = [(f"{d2}/{d2}/{d4} {hms}", "%d/%m/%Y %H:%M:%S"),
             (f"{d4}-{d2}-{d2} {hms}", "%Y-%m-%d %H:%M:%S"),
             (f"{d4}/{d2}/{d2} {hms}", "%Y/%m/%d %H:%M:%S")]
    parts = [f"CASE WHEN regexp_full_match({x}, '{rx}') THEN try_strptime({x}, '{fmt}') END"
             for rx, fmt in forms]
    return "CAST(coalesce(" + ", ".join(parts) + ") AS TIMESTAMP)"


def hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine metres, asin argument capped at 1 (NaN passes through)."""
    h = (f"(sin(radians(({lat2}) - ({lat1})) / 2) * sin(radians(({lat2}) - ({lat1})) / 2)"
         f" + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * sin(radians(({lon2}) - ({lon1})) / 2) * sin(radians(({lon2}) - ({lon1})) / 2))")
    r = f"sqrt{h}"
    return f"({2 * EARTH_RADIUS_M!r} * asin(CASE WHEN {r} > 1 AND NOT isnan({r}) THEN 1.0 ELSE {r} END))"


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


A = DEFAULT_AREA
R = DEFAULT_RULES
CENTER = f"{A.center_lat!r}e0, {A.center_lon!r}e0".replace("e0e0", "e0")
PERIOD = f"ts IS NOT NULL AND ts BETWEEN TIMESTAMP '{A.start}' AND TIMESTAMP '{A.end}'"
RADIUS = f"{hav_sql(repr(A.center_lat), repr(A.center_lon), 'lat', 'lon')} / 1000.0 <= {A.radius_km!r}"
VALID = ("mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL "
         "AND lat BETWEEN -90.0 AND 90.0 AND lon BETWEEN -180.0 AND 180.0")
SENTINEL = "lat <> 91.0 AND lon <> 0.0"
SPEED_MAX = f"(sog IS NULL OR sog <= {R.max_sog_kn!r})"
SPEED_MIN = f"(sog IS NULL OR sog >= {R.min_sog_kn!r})"
STATUS = f"lower(coalesce(nav_status, '')) NOT IN ({_in_list(R.excluded_statuses)})"
TRANSMITTER = f"lower(coalesce(mobile_type, '')) NOT IN ({_in_list(R.excluded_transmitters)})"
RESCUE = "NOT contains(lower(coalesce(name, '')), 'rescue')"

TYPED = f"""typed AS (
  SELECT report_id, src_file, received_at, ts_raw, mobile_type,
         {id_sql('mmsi')} AS mmsi,
         {double_sql('lat')} AS lat, {double_sql('lon')} AS lon,
         nav_status, {double_sql('sog')} AS sog, {double_sql('cog')} AS cog,
         heading, name, ship_type, destination,
         {time_sql('ts_raw')} AS ts,
         mmsi AS mmsi_raw
  FROM ais_positions)"""


def ruled_cte(rescue: bool = True, period: str = PERIOD, radius: str = RADIUS) -> str:
    rules = [period, radius, VALID, SENTINEL, SPEED_MAX, SPEED_MIN, STATUS, TRANSMITTER]
    if rescue:
        rules.append(RESCUE)
    return ("ruled AS (SELECT report_id, mmsi, name, ts, lat, lon, sog, cog FROM typed WHERE "
            + " AND ".join(rules) + ")")


MOTION = f"""motion AS (
  SELECT *, coalesce({hav_sql('prev_lat', 'prev_lon', 'lat', 'lon')}, 0.0) AS step_m,
         (epoch(ts) - epoch(prev_ts)) / 3600.0 AS gap_h
  FROM (SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat,
               lag(lon) OVER w AS prev_lon, row_number() OVER w = 1 AS is_first
        FROM ruled WINDOW w AS (PARTITION BY mmsi ORDER BY ts, report_id))),
speed AS (
  SELECT *, CASE WHEN gap_h > 0 THEN (step_m / 1852.0) / gap_h ELSE 0.0 END AS implied_kn
  FROM motion)"""

CLEAN = f"""clean AS (
  SELECT report_id, mmsi, name, ts, lat, lon, sog, cog FROM speed
  WHERE is_first OR gap_h <= 0 OR gap_h > {R.max_gap_h!r} OR implied_kn <= {R.max_implied_kn!r})"""


def pairs_cte(max_s: int = 120, min_m: float = 0.5, max_m: float = 500.0,
              extra: str = "", source: str = "clean", name: str = "pairs") -> str:
    """Exact pairs by a plain inequality join, then one row per key (closest, lowest ids)."""
    # 500 m is under 0.0045 degrees of latitude anywhere; the bound only speeds the join.
    lat_gap = max_m / EARTH_RADIUS_M * 57.29577951308232 * 1.001
    return f"""pp_{name} AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b,
         a.report_id AS report_id_a, b.report_id AS report_id_b, a.name AS name_a,
         b.name AS name_b, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
         a.sog AS sog_a, b.sog AS sog_b,
         CAST(abs(epoch(a.ts) - epoch(b.ts)) AS BIGINT) AS time_diff_s,
         make_timestamp(CAST(floor((epoch(a.ts) + epoch(b.ts)) / 2) AS BIGINT) * 1000000)
           AS event_ts,
         {hav_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_m
  FROM {source} a JOIN {source} b
    ON a.mmsi < b.mmsi
   AND epoch(b.ts) BETWEEN epoch(a.ts) - {max_s} AND epoch(a.ts) + {max_s}
   AND b.lat BETWEEN a.lat - {lat_gap!r} AND a.lat + {lat_gap!r} {extra}),
ppf_{name} AS (
  SELECT * FROM pp_{name} WHERE distance_m BETWEEN {min_m!r} AND {max_m!r}),
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b, ts_a, ts_b
                                 ORDER BY distance_m, report_id_a, report_id_b) AS rn
    FROM ppf_{name}) WHERE rn = 1)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CLEAN_CHAIN = (TYPED, ruled_cte(), MOTION, CLEAN)

DISPLAY_A = ("CASE WHEN name_a IS NULL OR {s} = '' OR lower({s}) IN ('unknown', 'nan', 'none') "
             "THEN 'MMSI ' || CAST(mmsi_a AS VARCHAR) ELSE {s} END").format(s=strip_sql("name_a"))
DISPLAY_B = DISPLAY_A.replace("name_a", "name_b").replace("mmsi_a", "mmsi_b")
ENCOUNTER_SELECT = (f"mmsi_a, {DISPLAY_A} AS name_a, mmsi_b, {DISPLAY_B} AS name_b, ts_a, ts_b,"
                    " time_diff_s, event_ts, (lat_a + lat_b) / 2 AS event_lat,"
                    " (lon_a + lon_b) / 2 AS event_lon, distance_m, sog_a, sog_b")
CLOSEST_ORDER = "distance_m, time_diff_s, mmsi_a, mmsi_b, ts_a, ts_b"

CLEAN_POSITIONS_SQL = with_ctes(*CLEAN_CHAIN) + "SELECT * FROM clean"

PROXIMITY_JOIN_SQL = with_ctes(*CLEAN_CHAIN, pairs_cte()) + "SELECT * FROM pairs"

CLOSEST_ENCOUNTER_SQL = (with_ctes(*CLEAN_CHAIN, pairs_cte())
                         + f"SELECT {ENCOUNTER_SELECT} FROM pairs ORDER BY {CLOSEST_ORDER} LIMIT 1")


# ---- raw lines, casts and single filters -------------------------------------------------

def _utc(x: str) -> str:
    return f"timezone('UTC', {x})"


LENIENT_CAST_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, src_file, {_utc('received_at')} AS received_at, ts_raw, mobile_type,"
    " mmsi, lat, lon, nav_status, sog, cog, heading, name, ship_type, destination FROM typed")

PARSE_TIMESTAMPS_SQL = with_ctes(TYPED) + "SELECT report_id, ts_raw, ts FROM typed"

TIME_RANGE_FILTER_SQL = with_ctes(TYPED) + f"SELECT report_id, mmsi, ts FROM typed WHERE {PERIOD}"

_HALF_H = A.radius_km / 111.0
_HALF_W = A.radius_km / (111.0 * __import__("math").cos(__import__("math").radians(A.center_lat)))
BOUNDING_BOX_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, lat, lon FROM typed WHERE lat BETWEEN {A.center_lat - _HALF_H!r} AND "
    f"{A.center_lat + _HALF_H!r} AND lon BETWEEN {A.center_lon - _HALF_W!r} AND "
    f"{A.center_lon + _HALF_W!r}")

_DIST_C = hav_sql(repr(A.center_lat), repr(A.center_lon), "lat", "lon")
RADIUS_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, lat, lon, {_DIST_C} / 1000.0 AS dist_km FROM typed WHERE {RADIUS}")

HAVERSINE_DISTANCE_SQL = with_ctes(TYPED) + f"SELECT report_id, lat, lon, {_DIST_C} AS dist_m FROM typed"

VALID_POSITION_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, mmsi, ts, lat, lon FROM typed WHERE {VALID}")
SENTINEL_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, mmsi, ts, lat, lon FROM typed WHERE {SENTINEL}")
SPEED_OUTLIER_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, mmsi, ts, sog FROM typed WHERE {SPEED_MAX}")
MOVING_FILTER_SQL = with_ctes(TYPED) + f"SELECT report_id, mmsi, ts, sog FROM typed WHERE {SPEED_MIN}"
NAV_STATUS_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, mmsi, ts, nav_status FROM typed WHERE {STATUS}")
TRANSMITTER_TYPE_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, mmsi, ts, mobile_type FROM typed WHERE {TRANSMITTER}")
NAME_EXCLUSION_FILTER_SQL = with_ctes(TYPED) + (
    f"SELECT report_id, mmsi, ts, name FROM typed WHERE {RESCUE}")

_DISPLAY = ("CASE WHEN name IS NULL OR {s} = '' OR lower({s}) IN ('unknown', 'nan', 'none') "
            "THEN 'MMSI ' || CAST(mmsi AS VARCHAR) ELSE {s} END").format(s=strip_sql("name"))
DISPLAY_NAME_SQL = with_ctes(TYPED) + (
    f"SELECT mmsi, name, {_DISPLAY} AS display_name FROM "
    "(SELECT DISTINCT mmsi, name FROM typed WHERE mmsi IS NOT NULL)")

# ---- per-vessel motion -------------------------------------------------------------------

PREVIOUS_FIX_SQL = with_ctes(TYPED, ruled_cte(), MOTION) + (
    "SELECT report_id, mmsi, ts, prev_ts, prev_lat, prev_lon FROM motion")
IMPLIED_SPEED_SQL = with_ctes(TYPED, ruled_cte(), MOTION) + (
    "SELECT report_id, mmsi, ts, step_m, gap_h, implied_kn FROM speed")
GPS_JUMP_FILTER_SQL = with_ctes(*CLEAN_CHAIN) + "SELECT report_id, mmsi, ts, lat, lon FROM clean"
GPS_JUMP_REPORT_SQL = with_ctes(TYPED, ruled_cte(), MOTION) + (
    "SELECT report_id, mmsi, ts, prev_ts, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS gap_s,"
    " step_m, implied_kn FROM speed WHERE NOT (is_first OR gap_h <= 0 OR gap_h > "
    f"{R.max_gap_h!r} OR implied_kn <= {R.max_implied_kn!r})")

TRACK_SEGMENTS_SQL = with_ctes(*CLEAN_CHAIN) + f"""
, seq AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon
  FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY ts, report_id)),
flagged AS (
  SELECT *, CASE WHEN p_ts IS NULL OR epoch(ts) - epoch(p_ts) > 1800 THEN 1 ELSE 0 END AS st
  FROM seq),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY mmsi ORDER BY ts, report_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS seg,
         CASE WHEN st = 1 THEN 0.0 ELSE {hav_sql('p_lat', 'p_lon', 'lat', 'lon')} END AS step
  FROM flagged)
SELECT mmsi, CAST(seg AS INTEGER) AS segment_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_pings, sum(step) AS length_m
FROM numbered GROUP BY mmsi, seg"""

VESSEL_DAILY_SUMMARY_SQL = with_ctes(*CLEAN_CHAIN) + f"""
, d AS (SELECT *, CAST(ts AS DATE) AS day FROM clean),
s AS (SELECT *, coalesce({hav_sql('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')}, 0.0)
             AS step FROM d WINDOW w AS (PARTITION BY mmsi, day ORDER BY ts, report_id))
SELECT mmsi, day, count(*) AS n_pings, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(step) AS distance_m, max(CASE WHEN NOT isnan(sog) THEN sog END) AS max_sog
FROM s GROUP BY mmsi, day"""

# ---- pairs and encounters ----------------------------------------------------------------

_Q = 500.0 / 1000.0 / 111.0 * 1.5


def _bounded_extra(cell: float, q: float = _Q) -> str:
    return (f" AND abs(floor(epoch(a.ts) / 60) - floor(epoch(b.ts) / 60)) <= 1"
            f" AND abs(floor(a.lat / {cell!r}) - floor(b.lat / {cell!r})) <= 1"
            f" AND abs(floor(a.lon / {cell!r}) - floor(b.lon / {cell!r})) <= 1"
            f" AND abs(a.lat - b.lat) <= {q!r} AND abs(a.lon - b.lon) <= {q!r}")


PAIRS_CHAIN = CLEAN_CHAIN + (pairs_cte(),)
PROXIMITY_JOIN_BOUNDED_SQL = (with_ctes(*CLEAN_CHAIN, pairs_cte(extra=_bounded_extra(0.01)))
                              + "SELECT * FROM pairs")
DEDUPE_PAIRS_SQL = with_ctes(*CLEAN_CHAIN, pairs_cte()) + """
, cnt AS (SELECT mmsi_a, mmsi_b, ts_a, ts_b, count(*) AS n_ping_pairs FROM ppf_pairs
          GROUP BY ALL)
SELECT p.mmsi_a, p.mmsi_b, p.ts_a, p.ts_b, c.n_ping_pairs, p.report_id_a, p.report_id_b,
       p.distance_m
FROM pairs p JOIN cnt c USING (mmsi_a, mmsi_b, ts_a, ts_b)"""
CLOSEST_APPROACH_SQL = (with_ctes(*PAIRS_CHAIN)
                        + f"SELECT * FROM pairs ORDER BY {CLOSEST_ORDER} LIMIT 1")
EVENT_TIME_MIDPOINT_SQL = (with_ctes(*PAIRS_CHAIN)
                           + "SELECT mmsi_a, mmsi_b, ts_a, ts_b, event_ts FROM pairs")
EVENT_POSITION_MIDPOINT_SQL = with_ctes(*PAIRS_CHAIN) + (
    "SELECT mmsi_a, mmsi_b, ts_a, ts_b, (lat_a + lat_b) / 2 AS event_lat,"
    " (lon_a + lon_b) / 2 AS event_lon FROM pairs")

CLOSEST_ENCOUNTER_DEPLOYED_SQL = (
    with_ctes(*CLEAN_CHAIN, pairs_cte(max_s=60, extra=_bounded_extra(0.002)))
    + f"SELECT {ENCOUNTER_SELECT} FROM pairs ORDER BY {CLOSEST_ORDER} LIMIT 1")
_ALL_CHAIN = (TYPED, ruled_cte(rescue=False), MOTION, CLEAN)
CLOSEST_ENCOUNTER_ALL_VESSELS_SQL = (
    with_ctes(*_ALL_CHAIN, pairs_cte())
    + f"SELECT {ENCOUNTER_SELECT} FROM pairs ORDER BY {CLOSEST_ORDER} LIMIT 1")

TOP_K_ENCOUNTERS_SQL = with_ctes(*PAIRS_CHAIN) + f"""
, per_pair AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b
                 ORDER BY distance_m, time_diff_s, ts_a, ts_b) AS r FROM pairs) WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY {CLOSEST_ORDER}) AS INTEGER) AS rank, {ENCOUNTER_SELECT}
FROM per_pair ORDER BY {CLOSEST_ORDER} LIMIT 10"""

VESSEL_PAIR_ENCOUNTERS_SQL = with_ctes(*PAIRS_CHAIN) + """
SELECT mmsi_a, mmsi_b, count(*) AS n_pairs, min(distance_m) AS min_distance_m,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       max(time_diff_s) AS max_time_diff_s
FROM pairs GROUP BY mmsi_a, mmsi_b"""

DAILY_CLOSEST_ENCOUNTER_SQL = with_ctes(*PAIRS_CHAIN) + f"""
SELECT day, {ENCOUNTER_SELECT} FROM (
  SELECT *, CAST(event_ts AS DATE) AS day,
         row_number() OVER (PARTITION BY CAST(event_ts AS DATE) ORDER BY {CLOSEST_ORDER}) AS r
  FROM pairs) WHERE r = 1"""


def _episodes(source: str, extra_cols: str = "") -> str:
    return f"""
, ep_seq AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR epoch(event_ts) - epoch(lag(event_ts) OVER w) > 600 THEN 1 ELSE 0 END AS st
  FROM (SELECT mmsi_a, mmsi_b, event_ts, count(*) AS n, min(distance_m) AS d,
               bool_or(contains(lower(coalesce(name_a, '')), 'rescue')
                       OR contains(lower(coalesce(name_b, '')), 'rescue')) AS hit
        FROM {source} GROUP BY mmsi_a, mmsi_b, event_ts)
  WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts)),
episodes AS (
  SELECT mmsi_a, mmsi_b, CAST(ep AS INTEGER) AS episode_no, min(event_ts) AS start_ts,
         max(event_ts) AS end_ts, sum(n) AS n_pairs, min(d) AS min_distance_m,
         bool_or(hit) AS any_rescue
  FROM (SELECT *, sum(st) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS ep
        FROM ep_seq)
  GROUP BY mmsi_a, mmsi_b, ep)"""


ENCOUNTER_EPISODES_SQL = with_ctes(*PAIRS_CHAIN) + _episodes("pairs") + (
    "SELECT mmsi_a, mmsi_b, episode_no, start_ts, end_ts, CAST(n_pairs AS BIGINT) AS n_pairs,"
    " min_distance_m FROM episodes")
SUSTAINED_ENCOUNTERS_SQL = with_ctes(*_ALL_CHAIN, pairs_cte()) + _episodes("pairs") + (
    "SELECT mmsi_a, mmsi_b, episode_no, start_ts, end_ts, CAST(n_pairs AS BIGINT) AS n_pairs,"
    " min_distance_m, CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT) AS duration_s,"
    " any_rescue FROM episodes WHERE epoch(end_ts) - epoch(start_ts) >= 1800")

VESSEL_ENCOUNTER_COUNTS_SQL = with_ctes(*PAIRS_CHAIN) + """
SELECT mmsi, count(DISTINCT other) AS n_partners, count(*) AS n_pairs,
       min(distance_m) AS min_distance_m
FROM (SELECT mmsi_a AS mmsi, mmsi_b AS other, distance_m FROM pairs
      UNION ALL SELECT mmsi_b, mmsi_a, distance_m FROM pairs)
GROUP BY mmsi"""

TRAFFIC_DENSITY_GRID_SQL = with_ctes(*CLEAN_CHAIN) + """
SELECT CAST(ts AS DATE) AS day, CAST(floor(lat / 0.01) AS BIGINT) AS lat_cell,
       CAST(floor(lon / 0.01) AS BIGINT) AS lon_cell, count(*) AS n_pings,
       count(DISTINCT mmsi) AS n_vessels
FROM clean GROUP BY ALL"""

# ---- funnel, report and tracks -----------------------------------------------------------

STAGE_COUNTS_SQL = with_ctes(*CLEAN_CHAIN) + f"""
SELECT * FROM (VALUES
  (1, 'raw input', (SELECT count(*) FROM typed)),
  (2, 'after time filter', (SELECT count(*) FROM typed WHERE {PERIOD})),
  (3, 'after geographic filter', (SELECT count(*) FROM typed WHERE {PERIOD} AND {RADIUS})),
  (4, 'after cleaning', (SELECT count(*) FROM clean))) t(stage_no, stage, n_rows)"""

_TOP10 = f"""
, per_pair AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b
                 ORDER BY distance_m, time_diff_s, ts_a, ts_b) AS r FROM pairs) WHERE r = 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY {CLOSEST_ORDER}) AS INTEGER) AS rank, *
        FROM (SELECT * FROM per_pair ORDER BY {CLOSEST_ORDER} LIMIT 10)),
win AS (
  SELECT t.rank, s.side, c.report_id, c.mmsi, c.ts, c.lat, c.lon, c.sog, t.ts_a
  FROM top t
  CROSS JOIN (VALUES ('A'), ('B')) s(side)
  JOIN clean c ON c.mmsi = CASE WHEN s.side = 'A' THEN t.mmsi_a ELSE t.mmsi_b END
   AND epoch(c.ts) BETWEEN epoch(t.ts_a) - 600 AND epoch(t.ts_a) + 600)"""

TRAJECTORY_WINDOW_SQL = with_ctes(*PAIRS_CHAIN) + _TOP10 + (
    " SELECT rank, side, report_id, mmsi, ts, lat, lon, sog FROM win")
ORDERED_TRAJECTORIES_SQL = with_ctes(*PAIRS_CHAIN) + _TOP10 + """
SELECT rank, side, row_number() OVER w - 1 AS seq, count(*) OVER (PARTITION BY rank, side)
       AS n_points, report_id, ts, (epoch(ts) - epoch(ts_a)) / 60.0 AS offset_min
FROM win WINDOW w AS (PARTITION BY rank, side ORDER BY ts, report_id)"""

_TRACKS = f"""
, best AS (SELECT * FROM pairs ORDER BY {CLOSEST_ORDER} LIMIT 1),
tr AS (
  SELECT s.side, c.mmsi, c.report_id, c.ts, c.lat, c.lon, c.sog,
         (epoch(c.ts) - epoch(b.ts_a)) / 60.0 AS offset_min,
         CASE WHEN s.side = 'A' THEN b.name_a ELSE b.name_b END AS enc_name
  FROM best b CROSS JOIN (VALUES ('A'), ('B')) s(side)
  JOIN clean c ON c.mmsi = CASE WHEN s.side = 'A' THEN b.mmsi_a ELSE b.mmsi_b END
   AND epoch(c.ts) BETWEEN epoch(b.ts_a) - 600 AND epoch(b.ts_a) + 600),
tracks AS (
  SELECT *, row_number() OVER (PARTITION BY side ORDER BY ts, report_id) - 1 AS seq,
         count(*) OVER (PARTITION BY side) AS n FROM tr)"""

ENCOUNTER_TRACKS_SQL = with_ctes(*PAIRS_CHAIN) + _TRACKS + (
    " SELECT side, seq, mmsi, report_id, ts, lat, lon, sog, offset_min FROM tracks")

_ENC_DISPLAY = ("CASE WHEN enc_name IS NULL OR {s} = '' OR lower({s}) IN ('unknown', 'nan', 'none')"
                " THEN 'MMSI ' || CAST(mmsi AS VARCHAR) ELSE {s} END").format(
                    s=strip_sql("enc_name"))
TRAJECTORY_ANNOTATIONS_SQL = with_ctes(*PAIRS_CHAIN) + _TRACKS + f"""
SELECT side, seq, {_ENC_DISPLAY} || ' (' || CAST(mmsi AS VARCHAR) || ')' AS label,
       seq = 0 AS is_start, seq = n - 1 AS is_end,
       seq % greatest(1, n // 4) = 0 AS is_annotated,
       CASE WHEN seq % greatest(1, n // 4) = 0 THEN
         (CASE WHEN offset_min < 0 THEN '-' ELSE '+' END)
         || CAST(CAST(abs(round_even(offset_min, 0)) AS BIGINT) AS VARCHAR) || ' min' END
         AS offset_label
FROM tracks"""

ENCOUNTER_REPORT_TEXT_SQL = with_ctes(*PAIRS_CHAIN) + f"""
, e AS (SELECT {ENCOUNTER_SELECT} FROM pairs ORDER BY {CLOSEST_ORDER} LIMIT 1)
SELECT f.field_no, f.label, f.value FROM e, LATERAL (VALUES
  (1, 'Vessel A MMSI', CAST(e.mmsi_a AS VARCHAR)),
  (2, 'Vessel A Name', e.name_a),
  (3, 'Vessel B MMSI', CAST(e.mmsi_b AS VARCHAR)),
  (4, 'Vessel B Name', e.name_b),
  (5, 'Timestamp A', strftime(e.ts_a, '%Y-%m-%d %H:%M:%S')),
  (6, 'Timestamp B', strftime(e.ts_b, '%Y-%m-%d %H:%M:%S')),
  (7, 'Time difference', CAST(e.time_diff_s AS VARCHAR) || ' s'),
  (8, 'Collision latitude', printf('%.6f', e.event_lat)),
  (9, 'Collision longitude', printf('%.6f', e.event_lon)),
  (10, 'Closest approach', printf('%.2f', e.distance_m) || ' m'),
  (11, 'SOG A', coalesce(CAST(e.sog_a AS VARCHAR), 'None') || ' kn'),
  (12, 'SOG B', coalesce(CAST(e.sog_b AS VARCHAR), 'None') || ' kn')) f(field_no, label, value)"""

# ---- data quality ------------------------------------------------------------------------

QUARANTINE_BAD_REPORTS_SQL = with_ctes(TYPED) + """
SELECT report_id, src_file, ts_raw, mmsi_raw, reason FROM (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_time' WHEN mmsi IS NULL THEN 'bad_id'
    WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
      OR NOT lat BETWEEN -90.0 AND 90.0 OR NOT lon BETWEEN -180.0 AND 180.0 OR lon = 0.0
    THEN 'bad_position' END AS reason FROM typed) WHERE reason IS NOT NULL"""

DEDUPE_REPORTS_SQL = f"""
SELECT report_id, src_file, {_utc('received_at')} AS received_at, ts_raw, mobile_type, mmsi,
       lat, lon, nav_status, sog, cog, heading, name, ship_type, destination
FROM (SELECT *, row_number() OVER (
        PARTITION BY ts_raw, mobile_type, mmsi, lat, lon, nav_status, sog, cog, heading, name,
                     ship_type, destination
        ORDER BY received_at, report_id) AS r FROM ais_positions) WHERE r = 1"""

_RULE_CASE = f"""CASE WHEN ts IS NULL THEN 1 WHEN NOT ({PERIOD}) THEN 2
  WHEN NOT coalesce({RADIUS}, false) THEN 3 WHEN NOT coalesce({VALID}, false) THEN 4
  WHEN NOT coalesce({SENTINEL}, false) THEN 5 WHEN NOT coalesce({SPEED_MAX}, false) THEN 6
  WHEN NOT coalesce({STATUS}, false) THEN 7 WHEN NOT coalesce({TRANSMITTER}, false) THEN 8
  WHEN NOT coalesce({RESCUE}, false) THEN 9 WHEN NOT coalesce({SPEED_MIN}, false) THEN 10
  END"""
REJECT_REASON_COUNTS_SQL = with_ctes(*CLEAN_CHAIN) + f"""
, tagged AS (SELECT {_RULE_CASE} AS rule FROM typed),
names(rule_no, rule) AS (VALUES (1, 'no_time'), (2, 'outside_period'), (3, 'outside_area'),
  (4, 'invalid_id_or_position'), (5, 'sentinel'), (6, 'speed_above_max'), (7, 'status'),
  (8, 'transmitter_type'), (9, 'rescue_name'), (10, 'speed_below_min'), (11, 'gps_jump'))
SELECT n.rule_no, n.rule,
       CASE WHEN n.rule_no = 11 THEN (SELECT count(*) FROM tagged WHERE rule IS NULL)
                                     - (SELECT count(*) FROM clean)
            ELSE (SELECT count(*) FROM tagged t WHERE t.rule = n.rule_no) END AS n_rows
FROM names n"""

LATE_REPORT_SUMMARY_SQL = with_ctes(TYPED) + f"""
SELECT src_file, count(*) AS n_lines, count(*) FILTER (WHERE ts IS NULL) AS n_no_time,
       count(*) FILTER (WHERE ts IS NOT NULL
                        AND CAST(ts AS DATE) < CAST({_utc('received_at')} AS DATE))
         AS n_from_earlier_days,
       max((epoch_us({_utc('received_at')}) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM typed GROUP BY src_file"""

# ---- static reports ----------------------------------------------------------------------

_CLEAN_STATIC_NAME = (f"nullif(regexp_replace(regexp_replace(name, '^{_WS}+', ''), "
                      f"'(@|{_WS})+$', ''), '')")

STATIC_LATEST_PER_VESSEL_SQL = f"""
SELECT mmsi, static_id, {_utc('reported_at')} AS reported_at, imo, callsign,
       {_CLEAN_STATIC_NAME} AS name, ship_type, length_m, width_m, draught_m, destination
FROM (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY reported_at DESC,
                                   static_id DESC) AS r FROM vessel_static) WHERE r = 1"""

VESSEL_NAME_HISTORY_SQL = f"""
WITH n AS (SELECT mmsi, static_id, {_utc('reported_at')} AS reported_at,
                  {_CLEAN_STATIC_NAME} AS name FROM vessel_static),
s AS (SELECT *, CASE WHEN lag(name) OVER w IS NULL OR lag(name) OVER w <> name THEN 1 ELSE 0
                END AS st
      FROM n WHERE name IS NOT NULL WINDOW w AS (PARTITION BY mmsi ORDER BY reported_at, static_id)),
r AS (SELECT *, sum(st) OVER (PARTITION BY mmsi ORDER BY reported_at, static_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS run_no
      FROM s),
g AS (SELECT mmsi, run_no, arg_min(name, reported_at) AS name, min(reported_at) AS valid_from
      FROM r GROUP BY mmsi, run_no)
SELECT mmsi, CAST(run_no AS INTEGER) AS run_no, name, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY mmsi ORDER BY run_no)"""

POSITIONS_WITH_STATIC_SQL = with_ctes(*CLEAN_CHAIN) + f"""
, st AS (SELECT mmsi, {_utc('reported_at')} AS reported_at, static_id, ship_type, length_m, imo
         FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, reported_at
                                            ORDER BY static_id DESC) AS r FROM vessel_static)
         WHERE r = 1)
SELECT c.report_id, c.mmsi, c.ts, s.static_id, s.ship_type, s.length_m, s.imo
FROM clean c ASOF LEFT JOIN st s ON c.mmsi = s.mmsi AND c.ts >= s.reported_at"""

_IMO_OK = ("(imo BETWEEN 1000000 AND 9999999 AND ((imo // 1000000 % 10) * 7 + "
           "(imo // 100000 % 10) * 6 + (imo // 10000 % 10) * 5 + (imo // 1000 % 10) * 4 + "
           "(imo // 100 % 10) * 3 + (imo // 10 % 10) * 2) % 10 = imo % 10)")
STATIC_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT mmsi, count(DISTINCT lower({strip_sql('ship_type')})) AS n_types,
         count(DISTINCT CASE WHEN length_m > 0 THEN length_m END) AS n_lengths,
         count(DISTINCT imo) AS n_imos,
         coalesce(bool_or(imo IS NOT NULL AND NOT {_IMO_OK}), false) AS bad_imo
  FROM vessel_static GROUP BY mmsi)
WHERE n_types > 1 OR n_lengths > 1 OR n_imos > 1 OR bad_imo"""

CLEAN_TABLE_REFRESH_SQL = (with_ctes(*CLEAN_CHAIN)
                           + "SELECT CAST(ts AS DATE) AS day, * FROM clean")

# ---- simultaneous positions, moorings, motion and reviewed pairs --------------------------

_CELL = "CAST(floor(lat / 0.01) AS BIGINT) AS y, CAST(floor(lon / 0.01) AS BIGINT) AS x"

SYNCHRONIZED_ENCOUNTERS_SQL = with_ctes(*CLEAN_CHAIN, f"""one AS (
  SELECT mmsi, CAST(epoch(ts) AS BIGINT) AS s, arg_min(lat, report_id) AS lat,
         arg_min(lon, report_id) AS lon FROM clean GROUP BY mmsi, ts)""", """step AS (
  SELECT *, lead(s) OVER w - s AS gap, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
  FROM one WINDOW w AS (PARTITION BY mmsi ORDER BY s))""", """at_second AS (
  SELECT mmsi, s, lat, lon FROM step WHERE gap IS NULL OR gap > 120
  UNION ALL
  SELECT mmsi, s + k, lat + (lat2 - lat) * (k / gap), lon + (lon2 - lon) * (k / gap)
  FROM (SELECT *, unnest(range(gap)) AS k FROM step WHERE gap <= 120))""", f"""close AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.s, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b,
         b.lon AS lon_b, floor({hav_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} * 1000 + 0.5) AS mm
  FROM at_second a JOIN at_second b ON a.s = b.s AND a.mmsi < b.mmsi
   AND b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005)""") + """
SELECT mmsi_a, mmsi_b, make_timestamp(arg_min(s, (mm, s)) * 1000000) AS meet_ts,
       min(mm) / 1000 AS distance_m, count(*) AS close_s, arg_min(lat_a, (mm, s)) AS lat_a,
       arg_min(lon_a, (mm, s)) AS lon_a, arg_min(lat_b, (mm, s)) AS lat_b,
       arg_min(lon_b, (mm, s)) AS lon_b
FROM close WHERE mm BETWEEN 500 AND 500000 GROUP BY mmsi_a, mmsi_b"""

DUPLICATE_TRACKS_SQL = with_ctes(*CLEAN_CHAIN, f"""met AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts,
         min({hav_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')}) < 0.5 AS same
  FROM clean a JOIN clean b ON a.ts = b.ts AND a.mmsi < b.mmsi GROUP BY ALL)""") + """
SELECT mmsi_a, mmsi_b, count(*) FILTER (same) AS n_same, count(*) AS n_common,
       count(*) FILTER (same) / count(*) AS same_share, min(ts) FILTER (same) AS first_ts,
       max(ts) FILTER (same) AS last_ts
FROM met GROUP BY mmsi_a, mmsi_b HAVING count(*) FILTER (same) > 0"""

MOORING_AREAS_SQL = "WITH RECURSIVE " + ",\n".join((TYPED, f"""still AS (
  SELECT mmsi, lat, lon, {_CELL} FROM typed
  WHERE {VALID} AND {SENTINEL} AND {TRANSMITTER}
    AND (lower(nav_status) IN ('moored', 'at anchor') OR (sog >= 0 AND sog < 0.5)))""",
    "used AS (SELECT DISTINCT y, x FROM still)", """reached AS (
  SELECT y, x, y AS from_y, x AS from_x FROM used
  UNION
  SELECT u.y, u.x, r.from_y, r.from_x FROM reached r
  JOIN used u ON abs(u.y - r.y) <= 1 AND abs(u.x - r.x) <= 1)""", """area AS (
  SELECT y, x, min((from_y, from_x)) AS a FROM reached GROUP BY y, x)""")) + """
SELECT a[1] AS lat_cell, a[2] AS lon_cell, count(DISTINCT (y, x)) AS n_cells, count(*) AS n_lines,
       count(DISTINCT mmsi) AS n_vessels, avg(lat) AS center_lat, avg(lon) AS center_lon
FROM still JOIN area USING (y, x) GROUP BY a"""


def _quantile(value: str, percent: int) -> str:
    return (f"min({value}) FILTER ({value} IS NOT NULL AND 100 * {value}_no >= {percent} * "
            f"{value}_all)")


VESSEL_MOTION_PROFILE_SQL = with_ctes(*CLEAN_CHAIN, f"""step AS (
  SELECT *, {hav_sql('lat0', 'lon0', 'lat', 'lon')} AS step_m FROM (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM (SELECT DISTINCT * FROM clean)
    WINDOW w AS (PARTITION BY mmsi ORDER BY ts, report_id)))""", """numbered AS (
  SELECT *, count(sog) OVER (PARTITION BY mmsi) AS sog_all,
         count(step_m) OVER (PARTITION BY mmsi) AS step_m_all,
         row_number() OVER (PARTITION BY mmsi ORDER BY sog NULLS LAST) AS sog_no,
         row_number() OVER (PARTITION BY mmsi ORDER BY step_m NULLS LAST) AS step_m_no
  FROM step)""") + f"""
SELECT mmsi, count(*) AS n_pings, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       {_quantile('sog', 10)} AS p10_sog, {_quantile('sog', 50)} AS p50_sog,
       {_quantile('sog', 90)} AS p90_sog, {_quantile('sog', 75)} - {_quantile('sog', 25)} AS iqr_sog,
       {_quantile('step_m', 50)} AS median_step_m,
       {hav_sql('min(lat)', 'min(lon)', 'max(lat)', 'max(lon)')} AS range_m
FROM numbered GROUP BY mmsi"""

ENCOUNTER_PAIR_LABELS_SQL = with_ctes(TYPED, ruled_cte(rescue=False), MOTION, CLEAN,
                                      pairs_cte(min_m=0.0), f"""reviewed AS (
  SELECT r.review_id, least(mmsi_a, mmsi_b) AS mmsi_lo, greatest(mmsi_a, mmsi_b) AS mmsi_hi,
         timezone('UTC', arg_max(m.event_ts, (m.noted_at, m.moment_id))) AS moment_ts,
         lower({strip_sql('verdict')}) AS verdict
  FROM encounter_reviews r JOIN review_moments m USING (review_id)
  WHERE m.event_ts IS NOT NULL GROUP BY ALL)""") + """
SELECT review_id, mmsi_lo, mmsi_hi, moment_ts, verdict, ts_a, ts_b, distance_m
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
                                   floor(distance_m * 1000 + 0.5), time_diff_s, ts_a, ts_b) AS no
      FROM reviewed LEFT JOIN pairs ON mmsi_a = mmsi_lo AND mmsi_b = mmsi_hi
       AND abs(epoch(event_ts) - epoch(moment_ts)) <= 600)
WHERE no = 1"""

AREA_CLOSEST_ENCOUNTER_SQL = with_ctes(
    TYPED, f"""ruled AS (
  SELECT area_id, report_id, mmsi, name, ts, lat, lon, sog, cog FROM typed JOIN study_areas
    ON ts BETWEEN {_utc('period_start')} AND {_utc('period_end')}
   AND {hav_sql('center_lat', 'center_lon', 'lat', 'lon')} / 1000.0 <= radius_nm * 1852.0 / 1000.0
  WHERE {' AND '.join((VALID, SENTINEL, SPEED_MAX, SPEED_MIN, STATUS, TRANSMITTER, RESCUE))})""",
    MOTION.replace("PARTITION BY", "PARTITION BY area_id,"),
    CLEAN.replace("SELECT", "SELECT area_id,"),
    pairs_cte(extra="AND a.area_id = b.area_id").replace(
        "SELECT a.mmsi", "SELECT a.area_id, a.mmsi")) + f"""
SELECT area_id, {ENCOUNTER_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY {CLOSEST_ORDER}, report_id_a,
                               report_id_b) AS no FROM ppf_pairs)
WHERE no = 1"""

_COURSE = "CASE WHEN {c} >= 0 AND {c} < 360 THEN {c} END"
PAIR_SPEED_GAP_SQL = with_ctes(*PAIRS_CHAIN, f"""course AS (
  SELECT report_id, any_value({_COURSE.format(c='cog')}) AS cog FROM clean GROUP BY report_id)""") + """
SELECT mmsi_a, mmsi_b, ts_a, ts_b, abs(sog_a - sog_b) AS speed_gap_kn, a.cog AS cog_a, b.cog AS cog_b,
       least(abs(a.cog - b.cog), 360 - abs(a.cog - b.cog)) AS course_gap_deg
FROM pairs JOIN course a ON a.report_id = report_id_a JOIN course b ON b.report_id = report_id_b"""


# Job name -> reference SQL, for every job whose result SQL can state exactly.
BY_JOB = {
    "lenient_cast": LENIENT_CAST_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "time_range_filter": TIME_RANGE_FILTER_SQL,
    "bounding_box_filter": BOUNDING_BOX_FILTER_SQL,
    "radius_filter": RADIUS_FILTER_SQL,
    "haversine_distance": HAVERSINE_DISTANCE_SQL,
    "valid_position_filter": VALID_POSITION_FILTER_SQL,
    "sentinel_filter": SENTINEL_FILTER_SQL,
    "speed_outlier_filter": SPEED_OUTLIER_FILTER_SQL,
    "moving_filter": MOVING_FILTER_SQL,
    "nav_status_filter": NAV_STATUS_FILTER_SQL,
    "transmitter_type_filter": TRANSMITTER_TYPE_FILTER_SQL,
    "name_exclusion_filter": NAME_EXCLUSION_FILTER_SQL,
    "display_name": DISPLAY_NAME_SQL,
    "previous_fix": PREVIOUS_FIX_SQL,
    "implied_speed": IMPLIED_SPEED_SQL,
    "gps_jump_filter": GPS_JUMP_FILTER_SQL,
    "gps_jump_report": GPS_JUMP_REPORT_SQL,
    "clean_positions": CLEAN_POSITIONS_SQL,
    "track_segments": TRACK_SEGMENTS_SQL,
    "vessel_daily_summary": VESSEL_DAILY_SUMMARY_SQL,
    "proximity_join": PROXIMITY_JOIN_SQL,
    "proximity_join_bounded": PROXIMITY_JOIN_BOUNDED_SQL,
    "dedupe_pairs": DEDUPE_PAIRS_SQL,
    "closest_approach": CLOSEST_APPROACH_SQL,
    "event_time_midpoint": EVENT_TIME_MIDPOINT_SQL,
    "event_position_midpoint": EVENT_POSITION_MIDPOINT_SQL,
    "closest_encounter": CLOSEST_ENCOUNTER_SQL,
    "closest_encounter_deployed": CLOSEST_ENCOUNTER_DEPLOYED_SQL,
    "closest_encounter_all_vessels": CLOSEST_ENCOUNTER_ALL_VESSELS_SQL,
    "top_k_encounters": TOP_K_ENCOUNTERS_SQL,
    "vessel_pair_encounters": VESSEL_PAIR_ENCOUNTERS_SQL,
    "daily_closest_encounter": DAILY_CLOSEST_ENCOUNTER_SQL,
    "encounter_episodes": ENCOUNTER_EPISODES_SQL,
    "sustained_encounters": SUSTAINED_ENCOUNTERS_SQL,
    "vessel_encounter_counts": VESSEL_ENCOUNTER_COUNTS_SQL,
    "traffic_density_grid": TRAFFIC_DENSITY_GRID_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "trajectory_window": TRAJECTORY_WINDOW_SQL,
    "ordered_trajectories": ORDERED_TRAJECTORIES_SQL,
    "encounter_tracks": ENCOUNTER_TRACKS_SQL,
    "trajectory_annotations": TRAJECTORY_ANNOTATIONS_SQL,
    "encounter_report_text": ENCOUNTER_REPORT_TEXT_SQL,
    "quarantine_bad_reports": QUARANTINE_BAD_REPORTS_SQL,
    "dedupe_reports": DEDUPE_REPORTS_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "late_report_summary": LATE_REPORT_SUMMARY_SQL,
    "static_latest_per_vessel": STATIC_LATEST_PER_VESSEL_SQL,
    "vessel_name_history": VESSEL_NAME_HISTORY_SQL,
    "positions_with_static": POSITIONS_WITH_STATIC_SQL,
    "static_conflicts": STATIC_CONFLICTS_SQL,
    "clean_table_refresh": CLEAN_TABLE_REFRESH_SQL,
    "synchronized_encounters": SYNCHRONIZED_ENCOUNTERS_SQL,
    "duplicate_tracks": DUPLICATE_TRACKS_SQL,
    "mooring_areas": MOORING_AREAS_SQL,
    "vessel_motion_profile": VESSEL_MOTION_PROFILE_SQL,
    "encounter_pair_labels": ENCOUNTER_PAIR_LABELS_SQL,
    "area_closest_encounter": AREA_CLOSEST_ENCOUNTER_SQL,
    "pair_speed_gap": PAIR_SPEED_GAP_SQL,
}
