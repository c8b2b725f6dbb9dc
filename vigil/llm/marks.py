"""A bitmap of bounded size that tells which hashes may belong to a set.

It leaves out rows before a shuffle.  Hashes that share a bit let a few more rows through, so what
depends on the set itself is decided afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, MOST = 1 << 20, 1 << 30  # bits
BITS_PER_CODE = 16
PART = 15  # bits of a place within the 4,096 bytes that one row holds


def bitmap(codes: DataFrame, count: int) -> np.ndarray:
    """The bitmap of the 64-bit numbers ``code`` of ``codes``, which has about ``count`` rows."""
    bits = LEAST
    while bits < min(MOST, BITS_PER_CODE * count):
        bits *= 2
    part = F.shiftright(F.col("code").bitwiseAND(F.lit(bits - 1)), PART).alias("part")
    rows = codes.groupBy(part).agg(F.expr(f"bitmap_construct_agg(code & {(1 << PART) - 1})").alias("bits")).collect()
    marks = np.zeros(bits // 8, np.uint8)
    for row in rows:
        marks[row["part"] << PART - 3 : (row["part"] + 1) << PART - 3] = np.frombuffer(row["bits"], np.uint8)
    return marks


def holds(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code's bit is set; always true for codes of the set."""
    codes = codes.view(np.uint64)
    bit = (codes & np.uint64(7)).astype(np.uint8)
    return (marks[(codes & np.uint64(len(marks) * 8 - 1)) >> np.uint64(3)] >> bit & 1).astype(bool)
