"""Tables kept for the length of a run in the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

_made: dict[str, SparkSession] = {}


def checkpoint_dir_of(df: DataFrame) -> str:
    """The checkpoint folder the session names (``spark.checkpoint.dir``); fail if unset."""
    return shared_dir(df.sparkSession)


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: the session's checkpoint folder; fail if unset."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder of this run under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/trackprox-{purpose}/{uuid.uuid4().hex}"


def keep(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialise ``df`` once as a Parquet table under the session's checkpoint folder and
    return that table, with a folder for each value of the ``partition_columns``, if any.

    Used for tables read several times in one job (the clean pings feed both sides of the
    self-join, the tracks and the counts): they are computed once, survive the loss of
    executors without recomputing a deep lineage, and are read back with column pruning,
    filter pushdown and real size statistics for join planning. Each call writes a new folder
    of its own, removed by :func:`discard` or when the program ends.
    """
    path = new_folder(df.sparkSession, "kept")
    df.write.partitionBy(*partition_columns).parquet(path, compression="zstd")
    _made[path] = df.sparkSession
    kept = df.sparkSession.read.schema(df.schema).parquet(path)
    kept._kept_at = path
    return kept


def discard(kept: DataFrame) -> None:
    """Remove the files of a table that :func:`keep` returned; nothing may read it afterwards."""
    path = getattr(kept, "_kept_at", None)
    if path in _made:
        _remove(path, _made.pop(path))


def _remove(path: str, spark: SparkSession) -> None:
    jvm = spark._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)


@atexit.register
def _remove_all() -> None:
    """Remove this program's kept tables, where its Spark gateway still answers."""
    while _made:
        try:
            _remove(*_made.popitem())
        except Exception:
            return
