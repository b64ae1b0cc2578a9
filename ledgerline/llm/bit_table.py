"""A table of fixed size that tells tasks which 64-bit hashes to look at.

A hash that was put in is always found; others are found now and then, so the
reader must not rely on it for more than leaving work out.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(hashes: DataFrame, bits: int) -> Broadcast:
    """Send a table of 2**bits bits with the values of the only column to all tasks."""
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    words = (hashes.select(F.shiftright(place, 5).alias("word"), F.expr("1L").alias("one"),
                           (place % 32).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return hashes.sparkSession.sparkContext.broadcast(table)


def present(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the table may hold."""
    place = hashes.view(np.uint64) & np.uint64(32 * len(table) - 1)
    return (table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 == 1
