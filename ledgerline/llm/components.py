"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared_tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all ends of the links ``a``, ``b``.

    Every node's larger neighbours are hung on its smallest one, then every
    node's smaller neighbours are, in turns, until nothing moves. Each turn
    handles rows by key only, and the number of turns grows with the logarithm
    of the graph. Links of a node with itself and repeated links do no harm;
    without links there are no rows.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("down"))
                   .distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("up", "down").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.union(stars.select(F.col("down").alias("up"), F.col("up").alias("down")))
        least = both.groupBy("up").agg(F.least("up", F.min("down")).alias("least"))
        stars = (both.join(least, "up").where("down > up")
                 .select(F.col("down").alias("up"), F.col("least").alias("down")).distinct())
        least = stars.groupBy("up").agg(F.min("down").alias("least"))
        moved = stars.join(least, "up").where("down > least").select(F.col("down").alias("up"), "least")
        stars = stored(moved.union(least).distinct().toDF("up", "down"), "links")
    return stars.select(F.col("up").alias("node"), F.col("down").alias("component")).union(
        stars.select("down", "down").distinct())
