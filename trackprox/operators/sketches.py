"""Approximate aggregates with stated error bounds: quantile and distinct-count sketches
merge per task before the shuffle, so their cost grows with groups, not rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.functions.parse import strip_space
from trackprox.functions.timefmt import micros_between, utc_day

# Quantile sketch accuracy: rank error at most 1 / ACCURACY of the group size.
ACCURACY = 10_000


def feed_latency_quantiles(typed: DataFrame) -> DataFrame:
    """Per UTC report day: exact line count and approximate 50th, 90th and 99th percentile of
    the delay between report time and arrival, in seconds."""
    d = typed.filter(F.col("ts").isNotNull()).select(
        utc_day("ts").alias("day"), micros_between("received_at", "ts").alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], ACCURACY)
    return (d.groupBy("day").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
             .select("day", "n_lines", F.col("q")[0].alias("p50_delay_s"),
                     F.col("q")[1].alias("p90_delay_s"), F.col("q")[2].alias("p99_delay_s")))


def approx_distinct_vessels_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct vessels (HyperLogLog++ with relative error ``rsd``)."""
    return (clean.groupBy(utc_day("ts").alias("day"))
                 .agg(F.approx_count_distinct("mmsi", rsd).alias("n_vessels")))


def ship_type_group(c: str = "ship_type") -> F.Column:
    t = F.lower(strip_space(c))
    return F.when(F.col(c).isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def approx_speed_quantiles(clean_with_type: DataFrame) -> DataFrame:
    """Per ship type of the ping's own line: exact ping count and approximate median and 90th
    percentile of speed over ground (NULL and NaN speeds left out)."""
    d = clean_with_type.filter(F.col("sog").isNotNull() & ~F.isnan("sog"))
    q = F.percentile_approx("sog", [0.5, 0.9], ACCURACY)
    return (d.groupBy(ship_type_group().alias("ship_type"))
             .agg(F.count(F.lit(1)).alias("n_pings"), q.alias("q"))
             .select("ship_type", "n_pings", F.col("q")[0].alias("p50_sog"),
                     F.col("q")[1].alias("p90_sog")))
