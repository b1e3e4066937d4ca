"""A filter of fixed size for the keys of a table, to drop rows before a join.

It may let through keys that the table lacks, never the other way round, so an exact join has to
follow. Its size is a parameter and does not grow with the table, so every task can hold it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2**BITS bits: half a megabyte.
BITS = 22


def key_filter(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The filter of a column of 64-bit keys. Spark sets the bits; the result is collected."""
    bit = F.col(column).bitwiseAND((1 << bits) - 1)
    rows = (keys.select(bit.alias("bit")).filter("bit is not null")
                .groupBy(F.shiftright("bit", 6).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("set"))
                .toArrow())
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[rows["word"].to_numpy()] = rows["set"].to_numpy().view(np.uint64)
    return out


def may_contain(kept: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter lets it through."""
    bit = keys & np.uint64(len(kept) * 64 - 1)
    return (kept[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
