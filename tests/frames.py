"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    """A comparable plain value: timestamps and dates as UTC nanoseconds, numpy scalars as
    Python scalars, NaN as a marker."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        t = pd.Timestamp(v)
        if t is pd.NaT:
            return None
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return ("t", t.value)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    return v


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame keeping NULL and NaN apart (``toPandas`` turns NULLs of
    integer columns into NaN)."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def duck_frame(con, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL keeping NULL and NaN apart (``.df()`` turns NULL doubles into NaN)."""
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns, dtype=object)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in rec)
            for rec in df.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, f"{round(v, 3):.3f}") if isinstance(v, float)
                 else (1, str(v)) for v in row)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
              abs_tol: float = 1e-6) -> str | None:
    """None when both hold the same rows (any order, floats within tolerance), else a reason."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a, b = sorted(rows_of(spark_pdf), key=_key), sorted(rows_of(duck_pdf), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y, col in zip(ra, rb, spark_pdf.columns):
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) \
                    and not isinstance(x, bool) and not isinstance(y, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"{col}: {x} vs {y} in {ra} / {rb}"
            elif x != y:
                return f"{col}: {x!r} vs {y!r} in {ra} / {rb}"
    return None
