"""Manual verdicts on encounters, tied to the recorded pairs they judge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.functions.parse import strip_space


def reviewed_moments(reviews: DataFrame, moments: DataFrame) -> DataFrame:
    """Reviews that have a moment: (review_id, mmsi_lo, mmsi_hi, moment_ts, verdict). Of several
    moments of a review, the one noted last counts, then the largest id."""
    last = moments.filter(F.col("event_ts").isNotNull()).groupBy("review_id").agg(
        F.max(F.struct("noted_at", "moment_id", "event_ts")).alias("last"))
    return reviews.join(last, "review_id").select(
        "review_id", F.least("mmsi_a", "mmsi_b").alias("mmsi_lo"),
        F.greatest("mmsi_a", "mmsi_b").alias("mmsi_hi"), F.col("last.event_ts").alias("moment_ts"),
        F.lower(strip_space("verdict")).alias("verdict"))


def reviewed_vessels(reviewed: DataFrame) -> DataFrame:
    """The distinct vessels of reviews, to leave out all others before pairs are searched."""
    return reviewed.select(F.explode(F.array("mmsi_lo", "mmsi_hi")).alias("mmsi")).distinct()


def judged_pairs(reviewed: DataFrame, pairs: DataFrame, within_s: int = 600) -> DataFrame:
    """Each review with the closest pair of its vessels within ``within_s`` seconds of its moment, or
    NULLs. Distances are compared in whole millimetres; ties go to the smallest time difference, then
    the earliest times. Pairs are matched by periods of ``within_s``, so a review of two vessels that
    sailed together for weeks meets only the pairs around its moment."""
    span = within_s * 1_000_000
    period = lambda ts: F.floor(F.unix_micros(ts) / F.lit(span))
    around = reviewed.select("review_id", "mmsi_lo", "mmsi_hi", "moment_ts", F.explode(F.sequence(
        period("moment_ts") - 1, period("moment_ts") + 1)).alias("period"))
    timed = pairs.select(F.col("mmsi_a").alias("mmsi_lo"), F.col("mmsi_b").alias("mmsi_hi"),
                         period("event_ts").alias("period"), "event_ts", "distance_m",
                         "time_diff_s", "ts_a", "ts_b")
    near = around.join(timed, ["mmsi_lo", "mmsi_hi", "period"]).filter(
        F.abs(F.unix_micros("event_ts") - F.unix_micros("moment_ts")) <= span)
    best = near.groupBy("review_id").agg(F.min(F.struct(
        F.floor(F.col("distance_m") * 1000 + 0.5).alias("mm"), "time_diff_s", "ts_a", "ts_b",
        "distance_m")).alias("best"))
    return reviewed.join(best, "review_id", "left").select(
        "review_id", "mmsi_lo", "mmsi_hi", "moment_ts", "verdict", "best.ts_a", "best.ts_b",
        "best.distance_m")
