"""Static vessel reports: latest report per vessel, name history, as-of attachment to pings
and conflicting reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackprox.functions.names import static_clean_name
from trackprox.functions.parse import strip_space
from trackprox.operators.sequence import number_runs, with_previous

STATIC_COLUMNS = ("mmsi", "static_id", "reported_at", "imo", "callsign", "name", "ship_type",
                  "length_m", "width_m", "draught_m", "destination")


def latest_per_vessel(reports: DataFrame) -> DataFrame:
    """One row per vessel: the report with the latest reported_at (then largest static_id),
    with its name cleaned. A grouped ``max`` over a struct led by the recency order, so it
    pre-aggregates per task and merging batches in any order gives the same table."""
    rest = [c for c in STATIC_COLUMNS if c not in ("mmsi", "reported_at", "static_id")]
    best = reports.groupBy("mmsi").agg(
        F.max(F.struct("reported_at", "static_id", *rest)).alias("__r"))
    cols = [F.col("mmsi")] + [F.col("__r." + c).alias(c) for c in STATIC_COLUMNS[1:]]
    return best.select(*cols).withColumn("name", static_clean_name("name"))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of reports into a latest-per-vessel table: a newer (reported_at,
    static_id) replaces the held row; replaying a batch changes nothing."""
    return latest_per_vessel(current.select(*STATIC_COLUMNS)
                             .unionByName(batch.select(*STATIC_COLUMNS)))


def name_history(reports: DataFrame, slice_s: int = 86400) -> DataFrame:
    """Runs of consecutive reports with the same clean name per vessel, with validity
    intervals: valid_from is the run's first report, valid_to the next run's start (NULL for
    the current run). A name that returns later opens a new run."""
    named = (reports.select("mmsi", "static_id", "reported_at",
                            static_clean_name("name").alias("name"))
                    .filter(F.col("name").isNotNull())
                    .withColumn("__slice", F.floor(F.unix_seconds("reported_at") / slice_s)
                                .cast("long")))
    prev = with_previous(named, ["mmsi"], ["reported_at", "static_id"], ["name"], "__slice",
                         first_flag="__first")
    starts = prev.withColumn("__start", F.col("__first")
                             | (F.col("prev_name") != F.col("name")))
    runs = number_runs(starts, ["mmsi"], ["reported_at", "static_id"], "__start", "__slice",
                       "run_no")
    per_run = runs.groupBy("mmsi", "run_no").agg(
        F.min_by("name", F.struct("reported_at", "static_id")).alias("name"),
        F.min("reported_at").alias("valid_from"))
    w = Window.partitionBy("mmsi").orderBy("run_no")
    nxt = F.lead("valid_from").over(w)
    return per_run.select("mmsi", F.col("run_no").cast("int").alias("run_no"), "name",
                          "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def attach_static(pings: DataFrame, reports: DataFrame, carry=("static_id", "ship_type",
                                                              "length_m", "imo"),
                  slice_s: int = 86400) -> DataFrame:
    """As-of join: each ping gets the vessel's latest report with reported_at <= ts (ties: the
    largest static_id); NULLs when none. Reports after the ping are never used.

    Pings and reports are merged into one time-ordered stream per vessel and the last report
    seen is carried forward: within a (vessel, day) slice by a running ``last``; across slices
    from a small per-slice table. No join fans out, and a busy vessel spreads over days.
    """
    carry = list(carry)
    p = pings.select(*pings.columns, F.col("ts").alias("__t"), F.lit(1).alias("__kind"),
                     F.lit(None).cast("long").alias("__sid"),
                     F.lit(None).cast(_struct_type(reports, carry)).alias("__rep"))
    r = reports.select(*[F.lit(None).cast(pings.schema[c].dataType).alias(c)
                         for c in pings.columns if c != "mmsi"],
                       F.col("mmsi"), F.col("reported_at").alias("__t"),
                       F.lit(0).alias("__kind"), F.col("static_id").alias("__sid"),
                       F.struct(*carry).alias("__rep"))
    both = p.unionByName(r).withColumn(
        "__slice", F.floor(F.unix_seconds("__t") / slice_s).cast("long"))
    both = both.repartition("mmsi", "__slice")
    order = ["__t", "__kind", "__sid"]
    in_slice = (Window.partitionBy("mmsi", "__slice").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Every (vessel, slice) that holds a ping or a report, with its last report if any.
    is_rep = F.col("__kind") == 0
    last_rep = (both.groupBy("mmsi", "__slice")
                    .agg(F.max_by(F.when(is_rep, F.col("__rep")),
                                  F.when(is_rep, F.struct(*order))).alias("__end")))
    across = (Window.partitionBy("mmsi").orderBy("__slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = last_rep.select("mmsi", "__slice",
                              F.last("__end", ignorenulls=True).over(across).alias("__before"))
    joined = both.join(carried, ["mmsi", "__slice"], "left")
    cur = F.coalesce(F.last("__rep", ignorenulls=True).over(in_slice), F.col("__before"))
    out = joined.withColumn("__cur", cur).filter(F.col("__kind") == 1)
    return out.select(*pings.columns, *[F.col("__cur." + c).alias(c) for c in carry])


def _struct_type(df: DataFrame, cols):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c, df.schema[c].dataType) for c in cols])


def imo_valid(imo) -> F.Column:
    """IMO check: seven digits; the digits one to six weighted 7..2 sum to a number whose last
    digit is the seventh digit."""
    x = F.col(imo) if isinstance(imo, str) else imo
    digit = [F.floor(x / (10 ** (6 - i))) % 10 for i in range(7)]
    weighted = sum(digit[i] * (7 - i) for i in range(6))
    return x.between(1_000_000, 9_999_999) & ((weighted % 10) == digit[6])


def static_conflicts(reports: DataFrame) -> DataFrame:
    """Vessels whose reports disagree on ship type, length (above 0) or IMO number, or carry
    an IMO number that fails its check digit. Distinct values are counted from per-value
    partial aggregates, so frequent values collapse before the shuffle."""
    t = F.lower(strip_space("ship_type"))
    return (reports.groupBy("mmsi")
                   .agg(F.count_distinct(t).alias("n_types"),
                        F.count_distinct(F.when(F.col("length_m") > 0, F.col("length_m")))
                         .alias("n_lengths"),
                        F.count_distinct("imo").alias("n_imos"),
                        F.max(F.col("imo").isNotNull() & ~imo_valid("imo")).alias("bad_imo"))
                   .withColumn("bad_imo", F.coalesce("bad_imo", F.lit(False)))
                   .filter((F.col("n_types") > 1) | (F.col("n_lengths") > 1)
                           | (F.col("n_imos") > 1) | F.col("bad_imo")))
