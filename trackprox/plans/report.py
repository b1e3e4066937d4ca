"""The encounter report and the empty-result diagnostic, as tables and as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.functions.timefmt import utc_text
from trackprox.params import StudyArea

# Report title and rule line.
TITLE = "Closest encounter of two moving vessels"
RULE = "=" * 55
# Field labels of the report, in order.
REPORT_LABELS = ("Vessel A MMSI", "Vessel A Name", "Vessel B MMSI", "Vessel B Name",
                 "Timestamp A", "Timestamp B", "Time difference", "Collision latitude",
                 "Collision longitude", "Closest approach", "SOG A", "SOG B")
LABEL_WIDTH = 21


def _speed_text(c: str) -> F.Column:
    # Shortest decimal with at least one fraction digit ('1.6', '12.0'); 'None' when missing.
    return F.concat(F.coalesce(F.col(c).cast("string"), F.lit("None")), F.lit(" kn"))


def report_fields(encounter: DataFrame) -> DataFrame:
    """The twelve labelled report fields of each encounter row (zero rows for none)."""
    values = [
        F.col("mmsi_a").cast("string"), F.col("name_a"),
        F.col("mmsi_b").cast("string"), F.col("name_b"),
        utc_text("ts_a"), utc_text("ts_b"),
        F.concat(F.col("time_diff_s").cast("string"), F.lit(" s")),
        F.format_string("%.6f", "event_lat"), F.format_string("%.6f", "event_lon"),
        F.concat(F.format_string("%.2f", "distance_m"), F.lit(" m")),
        _speed_text("sog_a"), _speed_text("sog_b"),
    ]
    items = [F.struct(F.lit(i).alias("field_no"), F.lit(lbl).alias("label"), v.alias("value"))
             for i, (lbl, v) in enumerate(zip(REPORT_LABELS, values), start=1)]
    return encounter.select(F.inline(F.array(*items)))


def report_lines(fields: DataFrame) -> DataFrame:
    """Lines of the report file: title, rule, one padded line per field, rule (line_no order).
    Empty when there are no fields."""
    body = fields.select((F.col("field_no") + 2).alias("line_no"),
                         F.concat(F.rpad("label", LABEL_WIDTH, " "), F.lit(": "),
                                  F.col("value")).alias("value"))
    frame = fields.filter(F.col("field_no") == 1).select(F.inline(F.array(
        F.struct(F.lit(1).alias("line_no"), F.lit(TITLE).alias("value")),
        F.struct(F.lit(2).alias("line_no"), F.lit(RULE).alias("value")),
        F.struct(F.lit(15).alias("line_no"), F.lit(RULE).alias("value")))))
    return body.unionByName(frame)


def diagnostic(stages: DataFrame, pairs: DataFrame, area: StudyArea) -> DataFrame:
    """One row saying why the search returned nothing: ``empty_stage`` with the first stage
    that emptied, ``no_pair`` when no pair is within the thresholds, else ``ok``."""
    has_pair = pairs.select(F.lit(1).alias("one")).limit(1)
    marks = stages.select("stage_no", "stage", "n_rows").unionByName(
        has_pair.select(F.lit(99).alias("stage_no"), F.lit("pairs").alias("stage"),
                        F.lit(1).cast("long").alias("n_rows")))
    agg = marks.agg(
        F.min_by(F.when(F.col("n_rows") == 0, F.col("stage")),
                 F.when((F.col("n_rows") == 0) & (F.col("stage_no") < 99), F.col("stage_no"))
                 ).alias("empty"),
        F.min(F.when((F.col("n_rows") == 0) & (F.col("stage_no") < 99), F.col("stage_no")))
         .alias("empty_no"),
        F.count_if(F.col("stage_no") == 99).alias("pairs"))
    where = (f"period {area.start} to {area.end} UTC, centre ({area.center_lat}, "
             f"{area.center_lon}), radius {area.radius_m / 1852.0:g} nm "
             f"({area.radius_m:g} m)")
    status = (F.when(F.col("empty_no").isNotNull(), F.lit("empty_stage"))
               .when(F.col("pairs") == 0, F.lit("no_pair")).otherwise(F.lit("ok")))
    stage = F.when(F.col("empty_no").isNotNull(), F.col("empty"))
    message = (F.when(F.col("empty_no").isNotNull(),
                      F.concat(F.lit("The search ran out of position reports at this stage: "), F.col("empty"),
                               F.lit(". Searched " + where + ".")))
                .when(F.col("pairs") == 0,
                      F.lit("No pair of moving vessels within the distance and time "
                            "thresholds (" + where + ")."))
                .otherwise(F.lit("Closest encounter found.")))
    return agg.select(status.alias("status"), stage.alias("stage"), message.alias("message"))


def diagnostic_lines(diag: DataFrame) -> DataFrame:
    """Lines of the diagnostic file; empty when the status is ``ok``."""
    return diag.filter(F.col("status") != "ok").select(F.inline(F.array(
        F.struct(F.lit(1).alias("line_no"), F.lit("NO CLOSEST ENCOUNTER").alias("value")),
        F.struct(F.lit(2).alias("line_no"), F.concat(F.lit("status: "), F.col("status"))
                 .alias("value")),
        F.struct(F.lit(3).alias("line_no"), F.col("message").alias("value")))))


def write_text(lines: DataFrame, path: str) -> None:
    """Write ordered text lines (``line_no``, ``value``) as one UTF-8 text file in folder
    ``path``, replacing what was there. The lines are few (a report), so one task writes."""
    (lines.coalesce(1).sortWithinPartitions("line_no").select("value")
          .write.mode("overwrite").text(path))
