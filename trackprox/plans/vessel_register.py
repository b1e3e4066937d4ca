"""Persistent tables of the vessels' static reports: the latest report of each, and their names.

A table is a folder with a folder for each version. A merge writes a new version beside the one it
reads; readers take the newest that is complete, so they never see a half-written table, and a merge
that broke off can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprox.functions.names import static_clean_name
from trackprox.operators.static import STATIC_COLUMNS, merge_latest, name_history

_LATEST = ("mmsi long, static_id long, reported_at timestamp, imo long, callsign string, name string, "
           "ship_type string, length_m double, width_m double, draught_m double, destination string")
_REPORTS = "mmsi long, static_id long, reported_at timestamp, name string"
_HISTORY = ("mmsi long, run_no int, name string, valid_from timestamp, valid_to timestamp, "
            "is_current boolean")


class VersionedTable:
    """A table that is replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _newest(self) -> int:
        """The number of the newest complete version, 0 if there is none."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        done = at.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(at) or []
        return max((int(f.getPath().getParent().getName()) for f in done), default=0)

    def read(self) -> DataFrame:
        version = self._newest()
        if not version:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{version}")

    def replace(self, rows: DataFrame) -> None:
        """Write the next version. What is left of one that broke off is overwritten."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{self._newest() + 1}")


class VesselRegister:
    """Latest reports and name histories in ``folder``. Reports may be merged in any batches and
    order, and again; the tables come out the same."""

    def __init__(self, spark: SparkSession, folder: str):
        table = lambda name, schema: VersionedTable(spark, f"{folder.rstrip('/')}/{name}", schema)
        self._latest, self._reports, self._names = (
            table("latest", _LATEST), table("named_reports", _REPORTS), table("names", _HISTORY))

    def latest(self) -> DataFrame:
        """One row per vessel: its latest report."""
        return self._latest.read()

    def names(self) -> DataFrame:
        """One row for each run of reports with the same name, with the time it was valid."""
        return self._names.read()

    def merge_latest(self, batch: DataFrame) -> None:
        """Upsert a batch of static reports by vessel; the newer report stays."""
        self._latest.replace(merge_latest(self.latest(), batch.select(*STATIC_COLUMNS)))

    def merge_names(self, batch: DataFrame) -> None:
        """Bring the histories of the batch's vessels up to date: a new name closes the open row, and a
        late report may split an earlier one. Rows of other vessels are carried over."""
        held = self._reports.read()
        named = batch.select("mmsi", "static_id", "reported_at",
                             static_clean_name("name").alias("name")).filter("name is not null")
        new = named.dropDuplicates(["static_id"]).join(held, "static_id", "left_anti")
        self._reports.replace(held.unionByName(new.select(*held.columns)))
        # From the batch, not from what was new: an earlier run may have stored only the reports.
        vessels = named.select("mmsi").distinct()
        changed = name_history(self._reports.read().join(vessels, "mmsi", "left_semi"))
        self._names.replace(self.names().join(vessels, "mmsi", "left_anti").unionByName(changed))
