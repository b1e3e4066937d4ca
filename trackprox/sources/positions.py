"""Raw position feeds: Parquet tables or folders of daily CSV files.

Raw lines are read with an all-text schema: numbers and times stay strings until the lenient
casts of ``trackprox.operators.typed`` so that no bad value can fail the read.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names (after normalising) that a raw position file must have.
REQUIRED_HEADERS = ("Timestamp", "MMSI", "Latitude", "Longitude")
# Optional headers, added as NULL text when absent.
OPTIONAL_HEADERS = ("Name", "SOG", "COG", "Navigational_status", "Type_of_mobile")

# Normalised header -> column name used by the operators.
HEADER_TO_COLUMN = {
    "Report_id": "report_id",
    "Timestamp": "ts_raw",
    "MMSI": "mmsi",
    "Latitude": "lat",
    "Longitude": "lon",
    "Name": "name",
    "SOG": "sog",
    "COG": "cog",
    "Navigational_status": "nav_status",
    "Type_of_mobile": "mobile_type",
    "Heading": "heading",
    "Ship_type": "ship_type",
    "Destination": "destination",
}

# Columns every position table must carry before casting.
REQUIRED_COLUMNS = ("ts_raw", "mmsi", "lat", "lon")


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; lists the missing and the found names."""


class ColumnCollisionError(ValueError):
    """Raised when two raw headers normalise to the same name (ignoring case)."""


def normalize_header(raw: str) -> str:
    """Stable column name for a raw header.

    Removes byte-order marks and '#', strips white space, turns spaces, '/' and '-' into '_',
    collapses runs of '_' and strips '_' at both ends. Case is kept.
    """
    s = raw.replace("\ufeff", "").replace("#", "").strip()
    s = re.sub(r"[ /-]", "_", s)
    s = re.sub(r"_+", "_", s)
    return s.strip("_")


def normalize_header_col(raw) -> F.Column:
    """The same rule as :func:`normalize_header`, as a Spark expression over a column of names."""
    c = F.col(raw) if isinstance(raw, str) else raw
    s = F.regexp_replace(F.regexp_replace(c, "\ufeff", ""), "#", "")
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r"[ /-]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`; fail on case-insensitive collisions."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        key = new.lower()
        if key in seen:
            raise ColumnCollisionError(
                f"columns {seen[key]!r} and {raw!r} both normalise to {new!r}")
        seen[key] = raw
    return df.toDF(*names)


def conform(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project a normalised raw table onto the position schema, as text.

    Required headers are matched without regard to case; a missing one raises
    :class:`MissingColumnsError` naming the missing and the found columns. Absent optional
    headers become NULL text. ``extra`` names further headers to carry (also case-blind);
    all other columns are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [h for h in REQUIRED_HEADERS if h.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(
            f"missing required columns {missing}; found {list(df.columns)}")
    out = []
    for h in REQUIRED_HEADERS + OPTIONAL_HEADERS + tuple(extra):
        src = by_lower.get(h.lower())
        col = F.col(f"`{src}`").cast("string") if src else F.lit(None).cast("string")
        out.append(col.alias(h))
    return df.select(*out)


def to_operator_names(df: DataFrame) -> DataFrame:
    """Rename conformed headers to the operator column names (``Timestamp`` -> ``ts_raw``...)."""
    return df.select(*[F.col(f"`{c}`").alias(HEADER_TO_COLUMN.get(c, c)) for c in df.columns])


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail early, naming the missing columns, when a position table lacks required columns."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise MissingColumnsError(
            f"missing required columns {missing}; found {list(df.columns)}")
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer partitions than the cluster has task slots.

    Parsing raw text is the costliest per-line step; a small file with one row group would
    otherwise be parsed by one task. Large inputs already arrive in many partitions and pass
    unchanged (no shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


# Optional operator columns, added as NULL text when a table lacks them.
OPTIONAL_COLUMNS = ("name", "sog", "cog", "nav_status", "mobile_type")


def position_columns(df: DataFrame) -> DataFrame:
    """Check the required columns (failing with their names) and add absent optional ones
    as NULL text, so every rule can be applied to any position table."""
    require_columns(df)
    have = {c.lower() for c in df.columns}
    extra = [F.lit(None).cast("string").alias(c) for c in OPTIONAL_COLUMNS if c not in have]
    return df.select("*", *extra) if extra else df


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw position lines (text columns, as delivered)."""
    return spread(position_columns(spark.read.parquet(path)))


def read_csv_feed(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read every CSV file under ``path`` as raw text lines with normalised, conformed headers.

    All values are read as strings (no inference), malformed lines are kept, and an empty field
    reads as NULL. Quoted fields may hold line breaks, so one task reads a file. Each file's header is checked against the first one, so a file whose columns
    are in another order fails instead of silently swapping values. ``src_file`` is the name of
    the file a line came from.
    """
    raw = (spark.read
           .option("header", True)
           .option("inferSchema", False)
           .option("escape", '"')
           .option("multiLine", True)
           .option("mode", "PERMISSIVE")
           .option("encoding", "UTF-8")
           .option("enforceSchema", False)
           .option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.csv")
           .csv(path))
    if not raw.columns:
        raise MissingColumnsError(f"no columns found in {path}")
    with_file = raw.withColumn("__src_file", F.col("_metadata.file_name"))
    named = normalize_columns(with_file.drop("__src_file")).columns
    conformed = conform(with_file.toDF(*named, "src_file"), extra=tuple(extra) + ("src_file",))
    return to_operator_names(conformed)


def scan_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files in ``folder`` as one table of text, every value as delivered.

    Each value belongs to the column that its own file's header names, so files may order their
    columns differently or lack some. Names are normalised; an empty field is NULL, and so are
    those that a short line lacks. Quoted fields may hold commas, quotes and line breaks. Only the
    header lines are read outside Spark's tasks.
    """
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in (f.getPath() for f in fs.globStatus(pattern) or []):
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        header = next(csv.reader([reader.readLine() or ""]), [])
        reader.close()
        by_header.setdefault(tuple(header), []).append(path.toString())
    if not by_header:
        raise FileNotFoundError(f"no CSV file in {folder}")
    tables = []
    for header, paths in by_header.items():
        schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
        lines = normalize_columns(spark.read.schema(schema).options(
            header=True, multiLine=True, escape='"', mode="PERMISSIVE").csv(paths))
        tables.append(lines.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c)
                                    for c in lines.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def normalized_names(names: DataFrame, column: str = "raw_name") -> DataFrame:
    """For a table of raw header names: one row per distinct name with its normalised form
    and whether another name of the table normalises to the same name (ignoring case)."""
    from pyspark.sql import Window
    d = names.select(column).distinct().withColumn("normalized", normalize_header_col(column))
    same = Window.partitionBy(F.lower("normalized"))
    return d.withColumn("collides", F.count(F.lit(1)).over(same) > 1) \
            .select(F.col(column).alias("raw_name"), "normalized", "collides")
