"""Models learned from labels: encounter verdicts from manual reviews and ship types from
motion. Features are aggregates computed by Spark; the models are Spark ML random forests,
trained and applied on the cluster."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackprox.functions.geo import great_circle_m
from trackprox.functions.parse import strip_space
from trackprox.functions.timefmt import utc_day
from trackprox.plans.materialize import keep

# Verdicts a review can give.
VERDICTS = ("coordinated", "accidental", "artefact")


def encounter_features(pairs: DataFrame) -> DataFrame:
    """One row per (mmsi_lo, mmsi_hi, day of event_ts) with features of its pairs."""
    dist = F.col("distance_m")
    rescue = (F.lower(F.coalesce("name_a", F.lit(""))).contains("rescue")
              | F.lower(F.coalesce("name_b", F.lit(""))).contains("rescue"))
    return (pairs.withColumn("day", utc_day("event_ts"))
                 .groupBy(F.col("mmsi_a").alias("mmsi_lo"), F.col("mmsi_b").alias("mmsi_hi"),
                          "day")
                 .agg(F.log1p(F.count(F.lit(1))).alias("f_n"),
                      F.min(dist).alias("f_min_d"), F.avg(dist).alias("f_mean_d"),
                      F.avg((dist < 5).cast("double")).alias("f_share_5m"),
                      F.avg((F.col("time_diff_s") == 0).cast("double")).alias("f_same_s"),
                      F.avg("time_diff_s").alias("f_mean_dt"),
                      ((F.unix_seconds(F.max("event_ts")) - F.unix_seconds(F.min("event_ts")))
                       / 60.0).alias("f_span_min"),
                      F.coalesce(F.avg(F.abs(F.col("sog_a") - F.col("sog_b"))), F.lit(-1.0))
                       .alias("f_sog_gap"),
                      F.max(rescue.cast("double")).alias("f_rescue")))


def review_labels(reviews: DataFrame) -> DataFrame:
    """Majority verdict per (mmsi_lo, mmsi_hi, day); keys whose reviews tie are dropped."""
    v = F.lower(strip_space("verdict"))
    keyed = reviews.select(F.least("mmsi_a", "mmsi_b").alias("mmsi_lo"),
                           F.greatest("mmsi_a", "mmsi_b").alias("mmsi_hi"),
                           F.col("event_day").alias("day"), v.alias("label"))
    counts = keyed.filter(F.col("label").isin(*VERDICTS)) \
                  .groupBy("mmsi_lo", "mmsi_hi", "day", "label").count()
    w = Window.partitionBy("mmsi_lo", "mmsi_hi", "day")
    return (counts.withColumn("top", F.max("count").over(w))
                  .filter(F.col("count") == F.col("top"))
                  .withColumn("n_top", F.count(F.lit(1)).over(w))
                  .filter(F.col("n_top") == 1).select("mmsi_lo", "mmsi_hi", "day", "label"))


def _forest(features: list[str], seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip"),
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label_idx", featuresCol="features", numTrees=60,
                               maxDepth=6, seed=seed),
    ])


def _fit_or_constant(train: DataFrame, rows: DataFrame, features: list[str], out_col: str,
                     fallback: str) -> DataFrame:
    """Fit the forest when the training rows hold at least two labels; otherwise label every
    row with the most common training label (or ``fallback``) and its share as the score."""
    # One row per label: a handful of rows reach the driver.
    counts = train.groupBy("label").count().orderBy(F.desc("count"), "label").collect()
    if len(counts) >= 2:
        return _predict(_forest(features).fit(train), rows, out_col)
    label = counts[0]["label"] if counts else fallback
    return rows.withColumn(out_col, F.lit(label)).withColumn(
        "score", F.lit(1.0 if counts else 0.0))


def _predict(model, rows: DataFrame, out_col: str) -> DataFrame:
    # The label indexer is a training stage only; rows to label have no label column.
    labels = model.stages[0].labels
    scored = model.stages[2].transform(model.stages[1].transform(rows))
    back = IndexToString(inputCol="prediction", outputCol=out_col, labels=labels)
    return back.transform(scored).withColumn(
        "score", F.array_max(vector_to_array("probability")))


def classify_encounters(pairs: DataFrame, reviews: DataFrame,
                        holdout=lambda c: F.col(c) % 5 == 0) -> DataFrame:
    """Label every candidate encounter key with a verdict and a confidence score, training on
    reviewed keys except the held-out ones."""
    # The fit reads them in many passes; kept, they need one search for pairs.
    feats = keep(encounter_features(pairs))
    cols = [c for c in feats.columns if c.startswith("f_")]
    labelled = feats.join(review_labels(reviews), ["mmsi_lo", "mmsi_hi", "day"])
    train = labelled.filter(~holdout("mmsi_lo"))
    return _fit_or_constant(train, feats, cols, "verdict", "accidental").select(
        "mmsi_lo", "mmsi_hi", "day", "verdict", "score")


def motion_features(clean: DataFrame, min_pings: int = 20) -> DataFrame:
    """Per vessel with at least ``min_pings`` clean pings: speed statistics, activity and
    step lengths."""
    w = Window.partitionBy("mmsi", F.col("__day")).orderBy("ts", "report_id")
    step = great_circle_m(F.lag("lat").over(w), F.lag("lon").over(w), "lat", "lon")
    sog = F.when(~F.isnan("sog"), F.col("sog"))
    base = clean.withColumn("__day", utc_day("ts")).withColumn("__step", step)
    q = F.percentile_approx(sog, [0.1, 0.5, 0.9], 1000)
    return (base.groupBy("mmsi")
                .agg(F.count(F.lit(1)).alias("n"), F.avg(sog).alias("f_mean_sog"),
                     F.coalesce(F.stddev(sog), F.lit(0.0)).alias("f_sd_sog"), q.alias("q"),
                     F.max(sog).alias("f_max_sog"),
                     F.countDistinct("__day").alias("f_days"),
                     F.coalesce(F.avg("__step"), F.lit(0.0)).alias("f_mean_step"),
                     (F.max("lat") - F.min("lat")).alias("f_lat_range"),
                     (F.max("lon") - F.min("lon")).alias("f_lon_range"))
                .filter(F.col("n") >= min_pings)
                .select("mmsi", F.log1p("n").alias("f_n"), "f_mean_sog", "f_sd_sog",
                        F.col("q")[0].alias("f_p10_sog"), F.col("q")[1].alias("f_p50_sog"),
                        F.col("q")[2].alias("f_p90_sog"), "f_max_sog", "f_days",
                        "f_mean_step", "f_lat_range", "f_lon_range"))


def static_type_labels(reports: DataFrame) -> DataFrame:
    """Ship type of each vessel's latest report that has one, trimmed and lower-cased,
    without 'undefined'."""
    t = F.lower(strip_space("ship_type"))
    latest = (reports.filter(F.col("ship_type").isNotNull())
                     .groupBy("mmsi")
                     .agg(F.max(F.struct("reported_at", "static_id", t.alias("t"))).alias("r")))
    return latest.select("mmsi", F.col("r.t").alias("label")) \
                 .filter((F.col("label") != "undefined") & (F.col("label") != ""))


def classify_ship_types(clean: DataFrame, reports: DataFrame,
                        holdout=lambda c: F.col(c) % 5 == 0) -> DataFrame:
    """Predict each active vessel's ship type from its motion, training on labelled vessels
    except the held-out ones."""
    feats = keep(motion_features(clean))
    cols = [c for c in feats.columns if c.startswith("f_")]
    labelled = feats.join(static_type_labels(reports), "mmsi")
    train = labelled.filter(~holdout("mmsi"))
    return _fit_or_constant(train, feats, cols, "ship_type", "unknown").select(
        "mmsi", "ship_type", "score")
