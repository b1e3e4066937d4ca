"""Space-time proximity self-join: pairs of pings of two vessels close in space and time.

A distance condition alone plans as a nested-loop join, so the join is rewritten as an
equi-join on a space-time grid. Each ping gets a home cell (time bucket, latitude cell,
longitude cell) sized so that any two pings within the thresholds lie in the same or adjacent
cells. A pair is a candidate when the second ping lies in the first one's cell or in one of the 13
neighbour cells in the lexicographically positive half around it, so every unordered pair counts
exactly once.

Pings are sent around by blocks of cells. A pair meets in the block of its lower time, latitude and
longitude cells, so a ping goes to its own block and, from the first cells of a block, also to the one
before. This makes fewer than 1.5 copies of a ping on average, where sending it to each of the cells
would make 14. Both sides of the join are the same copies, so Spark shuffles them once.

Blocks that hold more than ``hot_cell_rows`` pings are split into parts, and each two parts meet in a
group of their own, so one crowded block never lands in a single task.
The exact distance is then tested on every candidate; no pair is dropped to save time.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprox.functions.geo import cell_index, exact_cell_sizes, great_circle_m
from trackprox.params import DEFAULT_PAIRS, EARTH_RADIUS_M, BoundedGrid, PairRules

# Pair columns, in output order.
PAIR_COLUMNS = ("mmsi_a", "mmsi_b", "ts_a", "ts_b", "report_id_a", "report_id_b", "name_a",
                "name_b", "lat_a", "lon_a", "lat_b", "lon_b", "sog_a", "sog_b", "time_diff_s",
                "event_ts", "distance_m")
PAIR_KEY = ("mmsi_a", "mmsi_b", "ts_a", "ts_b")
# Total order for "closest first".
CLOSEST_ORDER = ("distance_m", "time_diff_s", "mmsi_a", "mmsi_b", "ts_a", "ts_b")

_PING = ("report_id", "mmsi", "name", "ts", "lat", "lon", "sog")
# Join key of a block, by the cell index that it comes from.
BLOCK_KEYS = {"kt": "t_cell", "ky": "lat_cell", "kx": "lon_cell"}
# Cells along each side of a block.
BLOCK_CELLS = 8
# Default: blocks with more pings than this are split across tasks.
DEFAULT_HOT_CELL_ROWS = 20_000
# Hot-block tables up to this many rows are broadcast; larger ones are shuffle-joined.
HOT_BROADCAST_ROWS = 200_000

# Offsets (dt, dlat, dlon) probed from a ping's home cell: its own cell and the
# lexicographically positive half of the 26 neighbours.
PROBE_OFFSETS = [(0, 0, 0)] + [o for o in itertools.product((-1, 0, 1), repeat=3)
                               if o > (0, 0, 0)]


def grid_for(rules: PairRules, max_abs_lat: float) -> tuple[int, float, float]:
    """Exact grid for a pair rule: bucket width (s), cell height and width (degrees)."""
    h, w = exact_cell_sizes(rules.max_m, max_abs_lat)
    return max(1, int(math.ceil(rules.max_s))), h, w


def with_cell_keys(pings: DataFrame, bucket_s: int, cell_h: float, cell_w: float) -> DataFrame:
    """Add the home cell: ``t_cell`` = floor(epoch s / bucket_s), ``lat_cell``, ``lon_cell``."""
    return pings.select(
        *[F.col(c) for c in pings.columns],
        F.floor(F.unix_seconds("ts") / F.lit(bucket_s)).cast("long").alias("t_cell"),
        cell_index("lat", cell_h).alias("lat_cell"),
        cell_index("lon", cell_w).alias("lon_cell"))


def _in_blocks(keyed: DataFrame) -> DataFrame:
    """Pings once for each block where they can meet others: ``kt``, ``ky``, ``kx``. The cells become
    places in that block, from 0; those of the next block's first cells are ``BLOCK_CELLS``."""
    # Written as text: stored tables plan this search for every arrival, and a call for each of the many
    # small expressions takes longer than a small search itself.
    n, cells = BLOCK_CELLS, list(BLOCK_KEYS.values())
    rest = [f"`{c}`" for c in keyed.columns if c not in cells]
    steps = ", ".join(f"struct({', '.join(f'{x} AS d{k}' for k, x in zip(BLOCK_KEYS, o))})"
                      for o in itertools.product((0, 1), repeat=3))
    return keyed.selectExpr(
        *rest, *[f"pmod({c}, {n}) AS {c}" for c in cells],
        *[f"CAST(floor({c} / {n}) AS BIGINT) AS {k}" for k, c in BLOCK_KEYS.items()],
        f"inline(array({steps}))").filter(
        " AND ".join(f"(d{k} = 0 OR {c} = 0)" for k, c in BLOCK_KEYS.items())).selectExpr(
        *rest, *[f"{c} + {n} * d{k} AS {c}" for k, c in BLOCK_KEYS.items()],
        *[f"{k} - d{k} AS {k}" for k in BLOCK_KEYS])


def _side(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.selectExpr(*[f"`{c}` AS `{c}{suffix}`" for c in rows.columns])


def block_probes(keyed: DataFrame) -> DataFrame:
    """Pings with their places in each block where they can meet others (columns renamed to ``<c>_p``):
    ``kt_p``, ``ky_p``, ``kx_p``."""
    return _side(_in_blocks(keyed), "_p")


def block_homes(keyed: DataFrame) -> DataFrame:
    """The other side of the join: the same rows with columns renamed to ``<c>_h``."""
    return _side(_in_blocks(keyed), "_h")


def adjacent_once() -> Column:
    """Whether two pings that meet in a block are of two vessels and in the same or adjacent cells, and
    this is the block of the pair's lower cells; of the two orders of a pair, one passes."""
    gaps = [f"({c}_h - {c}_p)" for c in BLOCK_KEYS.values()]
    # With gaps of -1 to 1, the sign of this sum is that of the first gap that isn't 0.
    order = f"(9 * {gaps[0]} + 3 * {gaps[1]} + {gaps[2]})"
    return F.expr(" AND ".join([
        *[f"{gap} BETWEEN -1 AND 1" for gap in gaps],
        *[f"least({c}_p, {c}_h) < {BLOCK_CELLS}" for c in BLOCK_KEYS.values()],
        f"CASE WHEN {order} = 0 THEN mmsi_p < mmsi_h ELSE {order} > 0 AND mmsi_p <> mmsi_h END"]))


def _hot_blocks(placed: DataFrame, hot_cell_rows: int | None) -> DataFrame | None:
    """Blocks with more than ``hot_cell_rows`` pings and the number of their parts, or None if none."""
    if not hot_cell_rows:
        return None
    hot = (placed.groupBy(*BLOCK_KEYS).count().filter(F.col("count") > hot_cell_rows)
                 .select(*BLOCK_KEYS, F.ceil(F.col("count") / F.lit(hot_cell_rows)).cast("int").alias("parts")))
    n = hot.count()
    if n == 0:
        return None
    return F.broadcast(hot) if n <= HOT_BROADCAST_ROWS else hot


def _in_parts(placed: DataFrame, hot: DataFrame) -> DataFrame:
    """Give each ping of a hot block a ``part``, and a copy for each two parts ``k1``, ``k2`` of the block
    that include it."""
    split = placed.join(hot, list(BLOCK_KEYS), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    paired = split.select(*placed.columns, F.pmod(F.xxhash64("report_id"), "parts").alias("part"),
                          F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return paired.select(*placed.columns, "part", F.least("part", "other").alias("k1"),
                         F.greatest("part", "other").alias("k2"))


def candidate_ping_pairs(pings: DataFrame, bucket_s: int, cell_h: float, cell_w: float,
                         max_s: int, hot_cell_rows: int | None = DEFAULT_HOT_CELL_ROWS,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Ping pairs of different vessels in the same or adjacent cells, each unordered pair once,
    within ``max_s`` seconds. Columns ``<c>_p`` (probe) and ``<c>_h`` (home) per ping column, those
    named in ``carry`` included."""
    placed = _in_blocks(with_cell_keys(pings.select(*_PING, *carry), bucket_s, cell_h, cell_w))
    hot = _hot_blocks(placed, hot_cell_rows)
    keys, once = list(BLOCK_KEYS), adjacent_once()
    if hot is not None:
        placed = _in_parts(placed, hot)
        keys += ["k1", "k2"]
        # Two pings of one part meet in each of its groups, and count in that of the part with itself.
        once = once & F.expr("part_p + part_h = k1_p + k2_p")
    same = [F.col(k + "_p") == F.col(k + "_h") for k in keys]
    in_time = F.abs(F.unix_seconds("ts_p") - F.unix_seconds("ts_h")) <= max_s
    # Broadcasting a small side would leave the search to the few tasks that read a small table.
    joined = _side(placed, "_p").hint("merge").join(_side(placed, "_h"),
                                                    reduce(Column.__and__, [*same, in_time, once]), "inner")
    return joined.select(*[F.col(c + s) for s in ("_p", "_h") for c in (*_PING, *carry)])


def _orient(cand: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Turn probe/home pairs into a/b pairs with the lower vessel id on side a."""
    sides = {"a": ("p", "h"), "b": ("h", "p")}
    return cand.selectExpr(*[f"CASE WHEN mmsi_p < mmsi_h THEN `{c}_{x}` ELSE `{c}_{y}` END AS `{c}_{side}`"
                             for c in (*_PING, *carry) for side, (x, y) in sides.items()])


def _times_of_pair() -> dict[str, Column]:
    """The pair columns that follow from the two report times."""
    ea, eb = F.unix_seconds("ts_a"), F.unix_seconds("ts_b")
    return {"time_diff_s": F.abs(ea - eb), "event_ts": F.timestamp_seconds(F.floor((ea + eb) / 2))}


def _pair_columns(pairs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return pairs.withColumns(_times_of_pair()).select(
        *PAIR_COLUMNS, *[c + side for c in carry for side in ("_a", "_b")])


def coordinate_prefilter(pings: DataFrame, grid: BoundedGrid, max_s: float = DEFAULT_PAIRS.max_s,
                         hot_cell_rows: int | None = DEFAULT_HOT_CELL_ROWS,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Candidate ping pairs of the coarse grid whose latitudes and longitudes each differ by at
    most ``grid.degree_bound``: what is left to measure before the distance test."""
    cand = _orient(candidate_ping_pairs(pings, grid.bucket_s, grid.cell_deg, grid.cell_deg,
                                        int(max_s), hot_cell_rows, carry), carry)
    return cand.filter((F.abs(F.col("lat_a") - F.col("lat_b")) <= grid.degree_bound)
                       & (F.abs(F.col("lon_a") - F.col("lon_b")) <= grid.degree_bound))


def near_ping_pairs(pings: DataFrame, rules: PairRules = DEFAULT_PAIRS,
                    max_abs_lat: float = 60.0, grid: BoundedGrid | None = None,
                    hot_cell_rows: int | None = DEFAULT_HOT_CELL_ROWS,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Every qualifying ping pair before deduplication (repeated lines multiply). Further columns of
    the pings named in ``carry`` follow as ``<c>_a`` and ``<c>_b``.

    Exact mode (``grid`` None): all pairs of pings of two vessels within ``rules.max_s``
    seconds and ``rules.min_m`` to ``rules.max_m`` metres. ``max_abs_lat`` bounds the absolute
    latitude of every ping (take it from the study area); a ping beyond it fails the job.

    Bounded mode (``grid`` given): the coarse candidate rule of the deployed search, which also
    requires neighbouring one-minute buckets, neighbouring ``grid.cell_deg`` cells and
    coordinate gaps within ``grid.degree_bound``; it returns a subset of the exact pairs.
    """
    if grid is None:
        bucket_s, cell_h, cell_w = grid_for(rules, max_abs_lat)
        src = pings.withColumn(
            "lat", F.when(F.abs("lat") <= max_abs_lat, F.col("lat"))
                    .otherwise(F.raise_error(F.lit(
                        f"ping latitude beyond the grid bound {max_abs_lat}")).cast("double")))
        cand = _orient(candidate_ping_pairs(src, bucket_s, cell_h, cell_w, int(rules.max_s),
                                            hot_cell_rows, carry), carry)
    else:
        cand = coordinate_prefilter(pings, grid, rules.max_s, hot_cell_rows, carry)
    # The distance comes out of a one-element ``inline`` so it is computed once per
    # candidate: a plain column would be copied into each side of the band test.
    dist = F.inline(F.array(F.struct(
        great_circle_m("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_m"))))
    within = cand.select("*", dist) \
                 .filter(F.col("distance_m").between(rules.min_m, rules.max_m))
    return _pair_columns(within, carry)


def dedupe_pairs(ping_pairs: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per (mmsi_a, mmsi_b, ts_a, ts_b): the ping pair with the smallest distance, then
    the smallest report ids. With ``with_count``, ``n_ping_pairs`` counts the combinations.

    Written as a grouped ``min`` over a struct led by the tie order, so Spark aggregates
    partially before the shuffle and a key with many copies never gathers in one task. What follows
    from the key is worked out after it.
    """
    times = _times_of_pair()
    rest = [c for c in PAIR_COLUMNS if c not in (*PAIR_KEY, *times, "distance_m", "report_id_a", "report_id_b")]
    best = F.min(F.struct("distance_m", "report_id_a", "report_id_b", *rest)).alias("__best")
    aggs = [best] + ([F.count(F.lit(1)).alias("n_ping_pairs")] if with_count else [])
    grouped = ping_pairs.groupBy(*PAIR_KEY).agg(*aggs)
    cols = [F.col(c) if c in PAIR_KEY else times[c].alias(c) if c in times else F.col("__best." + c).alias(c)
            for c in PAIR_COLUMNS]
    if with_count:
        cols.append(F.col("n_ping_pairs"))
    return grouped.select(*cols)


def proximity_join(pings: DataFrame, rules: PairRules = DEFAULT_PAIRS,
                   max_abs_lat: float = 60.0, grid: BoundedGrid | None = None,
                   hot_cell_rows: int | None = DEFAULT_HOT_CELL_ROWS) -> DataFrame:
    """Exact (or bounded) pairs, one row per pair key, keeping the closest ping pair."""
    return dedupe_pairs(near_ping_pairs(pings, rules, max_abs_lat, grid, hot_cell_rows))


def closest_order() -> list[Column]:
    return [F.col(c).asc() for c in CLOSEST_ORDER]


def closest(pairs: DataFrame, k: int = 1) -> DataFrame:
    """The first ``k`` pairs in closest order (a top-k without a full sort)."""
    return pairs.orderBy(*closest_order()).limit(k)


def with_midpoint(pairs: DataFrame) -> DataFrame:
    """Add ``event_lat`` and ``event_lon``: the arithmetic means of the two positions."""
    return pairs.withColumn("event_lat", (F.col("lat_a") + F.col("lat_b")) / 2) \
                .withColumn("event_lon", (F.col("lon_a") + F.col("lon_b")) / 2)


def max_abs_latitude(center_lat: float, radius_m: float) -> float:
    """Largest absolute latitude of any point of a circle (for sizing the exact grid)."""
    return abs(center_lat) + math.degrees(radius_m / EARTH_RADIUS_M) + 1e-6
