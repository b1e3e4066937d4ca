"""From raw text lines to typed lines.

Typed lines keep every raw line (repeated lines included) and add numeric and time columns
parsed leniently: a value that cannot be read becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.functions.parse import lenient_double, lenient_id, report_time

# Raw columns cast to double.
DOUBLE_COLUMNS = ("lat", "lon", "sog", "cog")


def lenient_cast(raw: DataFrame) -> DataFrame:
    """Cast ``mmsi`` to bigint and ``lat``, ``lon``, ``sog``, ``cog`` to double, in place.

    Bad text becomes NULL; all other columns pass unchanged and the column order is kept.
    """
    out = []
    for c in raw.columns:
        if c == "mmsi":
            out.append(lenient_id("mmsi").alias("mmsi"))
        elif c in DOUBLE_COLUMNS:
            out.append(lenient_double(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def parse_timestamps(df: DataFrame, source: str = "ts_raw", target: str = "ts") -> DataFrame:
    """Add ``ts``: the report time parsed as UTC, NULL when no accepted spelling fits."""
    return df.withColumn(target, report_time(source))


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with lenient casts and the parsed report time: the input of all filters.

    The parsed values are produced by a one-element ``inline`` rather than a projection, so
    the optimizer cannot copy the regex-based parse into every predicate that reads a value:
    each line is parsed once, however many rules look at it.
    """
    parsed = {"mmsi": lenient_id("mmsi"), "ts": report_time("ts_raw")}
    parsed.update({c: lenient_double(c) for c in DOUBLE_COLUMNS})
    names = [c for c in raw.columns if c in parsed] + ["ts"]
    keep = [c for c in raw.columns if c not in parsed]
    one = F.inline(F.array(F.struct(*[parsed[c].alias(c) for c in names])))
    out = raw.select(*keep, one)
    return out.select(*[c for c in raw.columns], "ts")
