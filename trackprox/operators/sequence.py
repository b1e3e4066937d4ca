"""Ordered-sequence helpers that stay parallel when one key holds a large share of rows.

A window ``partitionBy(vessel).orderBy(time)`` puts every line of a vessel in one task, and a
single busy transmitter can hold a large share of a feed. These helpers split each key's
sequence into time slices, run the window per (key, slice), and stitch slice boundaries with a
small per-slice table (one row per key and slice). Results equal those of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default slice length for per-vessel sequences: one hour of report time.
DEFAULT_SLICE_S = 3600


def time_slice(ts: str, slice_s: int = DEFAULT_SLICE_S) -> Column:
    """Slice number of a timestamp: whole ``slice_s`` periods since the epoch."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(slice_s)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], slice_col: str, prefix: str = "prev_",
                  first_flag: str | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the row just before in
    ``order`` within ``keys`` (NULL on a key's first row).

    ``slice_col`` must be non-decreasing along ``order`` within a key (a time slice of the
    first order column). ``first_flag`` names an optional boolean column marking a key's first
    row. Rows that tie on every ``order`` column must be copies of each other.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    in_slice = Window.partitionBy(*keys, slice_col).orderBy(*order)
    # Last row of each (key, slice), then the previous non-empty slice's last row per key. They are
    # found before the rows are shuffled, so that only they are shuffled for it.
    last = (df.groupBy(*keys, slice_col)
              .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("__last")))
    across = Window.partitionBy(*keys).orderBy(slice_col)
    boundary = last.select(*keys, slice_col,
                           F.lag("__last").over(across).alias("__before"))
    # The boundary join and the window use the same partitioning.
    joined = df.repartition(*keys, slice_col).join(boundary, on=keys + [slice_col], how="left")
    rn = F.row_number().over(in_slice)
    cols = [F.col(c) for c in df.columns]
    for c in carry:
        cols.append(F.when(rn == 1, F.col("__before")[c])
                     .otherwise(F.lag(c).over(in_slice)).alias(prefix + c))
    if first_flag:
        cols.append(((rn == 1) & F.col("__before").isNull()).alias(first_flag))
    return joined.select(*cols)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              carry: Sequence[str], slice_col: str, prefix: str = "next_") -> DataFrame:
    """Mirror of :func:`with_previous`: values of the row just after in ``order``."""
    keys, order, carry = list(keys), list(order), list(carry)
    in_slice = Window.partitionBy(*keys, slice_col).orderBy(*[F.col(o).desc() for o in order])
    first = (df.groupBy(*keys, slice_col)
               .agg(F.min_by(F.struct(*carry), F.struct(*order)).alias("__first")))
    across = Window.partitionBy(*keys).orderBy(slice_col)
    boundary = first.select(*keys, slice_col,
                            F.lead("__first").over(across).alias("__after"))
    joined = df.repartition(*keys, slice_col).join(boundary, on=keys + [slice_col], how="left")
    rn = F.row_number().over(in_slice)
    cols = [F.col(c) for c in df.columns]
    for c in carry:
        cols.append(F.when(rn == 1, F.col("__after")[c])
                     .otherwise(F.lag(c).over(in_slice)).alias(prefix + c))
    return joined.select(*cols)


def number_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], starts: str,
                slice_col: str, out: str) -> DataFrame:
    """Number runs within each key: ``out`` counts the rows with ``starts`` true up to and
    including this row, minus one, in ``order`` over the key's whole sequence.

    The count within a slice is a running sum over (key, slice); the offset of a slice is the
    total of all earlier slices of the key, taken from a small per-slice table.
    """
    keys, order = list(keys), list(order)
    flag = F.col(starts).cast("long")
    df = df.repartition(*keys, slice_col)
    per_slice = df.groupBy(*keys, slice_col).agg(F.sum(flag).alias("__n"))
    across = (Window.partitionBy(*keys).orderBy(slice_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_slice.select(*keys, slice_col,
                               F.coalesce(F.sum("__n").over(across), F.lit(0)).alias("__off"))
    in_slice = (Window.partitionBy(*keys, slice_col).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = df.join(offsets, on=keys + [slice_col], how="left")
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("__off") + F.sum(flag).over(in_slice) - 1).alias(out))
