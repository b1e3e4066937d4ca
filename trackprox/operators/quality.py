"""Data-quality views of a raw position feed: quarantine, duplicates, rule funnel, profile,
late delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackprox.functions.parse import lenient_whole, strip_space
from trackprox.functions.timefmt import micros_between, utc_day
from trackprox.operators import filters as fl
from trackprox.params import DEFAULT_AREA, DEFAULT_RULES, CleaningRules, StudyArea

# Raw columns whose text two deliveries of one report share exactly.
REPORT_CONTENT = ("ts_raw", "mobile_type", "mmsi", "lat", "lon", "nav_status", "sog", "cog",
                  "heading", "name", "ship_type", "destination")

# Cleaning rules in the order a line is charged to the first one it fails.
REJECT_RULES = ("no_time", "outside_period", "outside_area", "invalid_id_or_position",
                "sentinel", "speed_above_max", "status", "transmitter_type", "rescue_name",
                "speed_below_min", "gps_jump")


def _rows(cols: list[tuple], schema: tuple[str, ...]) -> Column:
    """An ``inline`` over literal-shaped structs: one output row per tuple."""
    return F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(vals, schema)])
                              for vals in cols]))


def quarantine_reason(typed_with_raw: DataFrame) -> Column:
    """First reason a typed line cannot be used at all, or NULL."""
    bad_pos = (F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon")
               | ~F.col("lat").between(-90.0, 90.0) | ~F.col("lon").between(-180.0, 180.0)
               | (F.col("lon") == 0.0))
    return (F.when(F.col("ts").isNull(), "bad_time")
             .when(F.col("mmsi").isNull(), "bad_id")
             .when(bad_pos, "bad_position"))


def split_quarantine(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with their reason, every other typed line unchanged)."""
    flagged = typed.withColumn("__reason", quarantine_reason(typed))
    bad = flagged.filter(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    good = flagged.filter(F.col("__reason").isNull()).drop("__reason")
    return bad, good


def quarantine_bad_reports(raw_typed: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines that cannot be used at all, each with the first check it fails, to the
    table ``quarantine`` in ``output_dir`` and all others to ``accepted``; return the former.

    ``raw_typed`` is the typed table with the raw id text kept as ``mmsi_raw``.
    """
    bad, good = split_quarantine(raw_typed)
    tables = {"quarantine": bad.select("report_id", "src_file", "ts_raw", "mmsi_raw", "reason"),
              "accepted": good.drop("mmsi_raw")}
    for name, lines in tables.items():
        lines.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{name}")
    return raw_typed.sparkSession.read.parquet(f"{output_dir.rstrip('/')}/quarantine")


def dedupe_reports(raw: DataFrame) -> DataFrame:
    """One line per distinct report: equal raw text in every content column (NULL equal to
    NULL); the earliest received_at, then the smallest report_id, wins.

    A grouped ``min`` over a struct led by (received_at, report_id) aggregates partially before
    the shuffle, so a report delivered many times never gathers in one task.
    """
    rest = [c for c in raw.columns if c not in REPORT_CONTENT
            and c not in ("received_at", "report_id")]
    best = F.min(F.struct("received_at", "report_id", *rest)).alias("__w")
    grouped = raw.groupBy(*REPORT_CONTENT).agg(best)
    cols = [F.col("__w." + c).alias(c) if c not in REPORT_CONTENT else F.col(c)
            for c in raw.columns]
    return grouped.select(*cols)


def first_failing_rule(area: StudyArea = DEFAULT_AREA,
                       rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Number (1-10) of the first row rule a typed line fails, or NULL when it passes all."""
    checks = [F.col("ts").isNull(), ~fl.in_period(area), ~fl.in_radius(area),
              ~fl.valid_position(), ~fl.not_sentinel(rules), ~fl.speed_at_most(rules),
              ~fl.status_allowed(rules), ~fl.transmitter_allowed(rules),
              ~fl.name_allowed(rules), ~fl.speed_at_least(rules)]
    out = None
    for i, fails in enumerate(checks, start=1):
        cond = F.coalesce(fails, F.lit(True))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def reject_reason_counts(typed: DataFrame, clean: DataFrame, area: StudyArea = DEFAULT_AREA,
                         rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Lines charged to the first cleaning rule that drops them, one row per rule.

    Rules 1-10 come from one aggregate over the typed lines; the jump rule's count is the
    lines passing rules 1-10 minus the clean pings. Counts add up to the line count minus the
    clean pings.
    """
    tagged = typed.select(first_failing_rule(area, rules).alias("rule"), F.lit(0).alias("c"))
    marks = tagged.unionByName(clean.select(F.lit(None).cast("int").alias("rule"),
                                            F.lit(1).alias("c")))
    aggs = [F.count_if((F.col("rule") == i) & (F.col("c") == 0)).alias(f"r{i}")
            for i in range(1, 11)]
    aggs.append(F.count_if(F.col("rule").isNull() & (F.col("c") == 0)).alias("passed"))
    aggs.append(F.count_if(F.col("c") == 1).alias("clean"))
    totals = marks.agg(*aggs)
    rows = [(F.lit(i), F.lit(name),
             F.col(f"r{i}") if i <= 10 else F.col("passed") - F.col("clean"))
            for i, name in enumerate(REJECT_RULES, start=1)]
    return totals.select(_rows(rows, ("rule_no", "rule", "n_rows")))


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column (all but report_id): lines, NULLs, blanks, unreadable values and exact
    distinct values.

    Columns are stacked into (column, value) rows and aggregated twice: first per distinct
    value (partial aggregation collapses frequent values before the shuffle), then per column.
    """
    parsed_by = {
        "ts_raw": lambda c: F.col("__ts"),
        "mmsi": lambda c: _parsed_id(c),
        "lat": _parsed_double, "lon": _parsed_double, "sog": _parsed_double,
        "cog": _parsed_double, "heading": lambda c: lenient_whole(c),
    }
    from trackprox.functions.parse import report_time
    base = raw.withColumn("__ts", report_time("ts_raw"))
    cols = [c for c in raw.columns if c != "report_id"]
    items = []
    for c in cols:
        if c == "received_at":
            value = F.unix_micros(F.col(c)).cast("string")
            blank = F.lit(False)
        else:
            value = F.col(c).cast("string")
            blank = F.col(c).isNotNull() & (strip_space(F.col(c).cast("string")) == "")
        if c in parsed_by:
            bad = (F.col(c).isNotNull() & ~blank & parsed_by[c](c).isNull()).cast("long")
        else:
            bad = F.lit(None).cast("long")
        items.append(F.struct(F.lit(c).alias("column_name"), value.alias("value"),
                              blank.cast("long").alias("blank"), bad.alias("bad")))
    stacked = base.select(F.inline(F.array(*items)))
    per_value = (stacked.groupBy("column_name", "value")
                        .agg(F.count(F.lit(1)).alias("n"), F.sum("blank").alias("blank"),
                             F.sum("bad").alias("bad")))
    return (per_value.groupBy("column_name")
                     .agg(F.sum("n").alias("n_rows"),
                          F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
                           .alias("n_null"),
                          F.sum("blank").alias("n_blank"), F.sum("bad").alias("n_bad"),
                          F.count("value").alias("n_distinct"))
                     .select("column_name", "n_rows", "n_null", "n_blank", "n_bad",
                             "n_distinct"))


def _parsed_id(c):
    from trackprox.functions.parse import lenient_id
    return lenient_id(c)


def _parsed_double(c):
    from trackprox.functions.parse import lenient_double
    return lenient_double(c)


def late_report_summary(typed: DataFrame) -> DataFrame:
    """Per delivered file: lines, lines without a time, lines reporting earlier UTC days than
    their arrival, and the largest delay in seconds (microseconds kept)."""
    has_ts = F.col("ts").isNotNull()
    return (typed.groupBy("src_file")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.count_if(~has_ts).alias("n_no_time"),
                      F.count_if(has_ts & (utc_day("ts") < utc_day("received_at")))
                       .alias("n_from_earlier_days"),
                      F.max(F.when(has_ts, micros_between("received_at", "ts")))
                       .alias("max_delay_s")))
