"""Vessel name handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackprox.functions.parse import WHITE_SPACE, strip_space

# Name values that stand for "no name" (compared after stripping, lower-cased).
PLACEHOLDER_NAMES = ("unknown", "nan", "none")


def display_name(name, mmsi) -> Column:
    """The name stripped of white space at both ends, or ``'MMSI <id>'`` when the name is
    NULL, empty or a placeholder. Inner characters and case are kept."""
    n = F.col(name) if isinstance(name, str) else name
    m = F.col(mmsi) if isinstance(mmsi, str) else mmsi
    s = strip_space(n)
    fallback = F.concat(F.lit("MMSI "), m.cast("string"))
    return F.when(n.isNull() | (s == "") | F.lower(s).isin(*PLACEHOLDER_NAMES),
                  fallback).otherwise(s)


def static_clean_name(name) -> Column:
    """Static-report name: white space removed at the start, any mix of '@' and white space
    removed at the end; case kept; empty becomes NULL."""
    n = F.col(name) if isinstance(name, str) else name
    s = F.regexp_replace(n, rf"^{WHITE_SPACE}+", "")
    s = F.regexp_replace(s, rf"(@|{WHITE_SPACE})+$", "")
    return F.when(s != "", s)
