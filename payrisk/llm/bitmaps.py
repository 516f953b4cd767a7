"""Fixed-size bitmaps of 64-bit keys, to leave out most rows before a shuffle.

A bitmap has the same size however many keys it holds.  It never misses a key; with very many
keys it lets more other rows pass, which the join behind it drops.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 22


def bitmap_of(keys: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a long column: 2**22 cells, made on the executors and read as at most 65,536 rows."""
    cell = F.shiftrightunsigned(column, 64 - BITS)
    rows = (keys.select(F.shiftright(cell, 6).alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"),
                                                                             (cell % 64).cast("int")).alias("bit"))
            .groupBy("place").agg(F.bit_or("bit").alias("bits")).collect())
    words = np.zeros(1 << (BITS - 6), np.int64)
    for row in rows:
        words[row["place"]] = row["bits"]
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the uint64 ``keys`` may be in the bitmap."""
    return bitmap[(keys >> np.uint64(64 - BITS)).astype(np.int64)]
