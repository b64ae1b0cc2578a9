"""Keeping one row per key, and collapsing repeated keys.

Each is one hash aggregate with map-side partial aggregation, so a hot
key is combined before the shuffle. ``max_by``/``min_by`` over a struct
make "first" and "last" explicit; nothing depends on row order after a
shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    payload = "struct(" + ", ".join(f"`{c}`" for c in rest) + ")"
    # Every column takes part in the order after the stated one, so ties pick the same row each run.
    ordered = df.withColumn("_order", F.struct(*order))
    fn = "max_by" if latest else "min_by"
    agg = F.expr(f"{fn}({payload}, struct(_order, {payload}))").alias("_row")
    return ordered.groupBy(*keys).agg(agg).select(*keys, "_row.*")


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by all other columns)."""
    return _pick(df, keys, order, latest=True)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the smallest by ``order`` (then by all other columns)."""
    return _pick(df, keys, order, latest=False)


def nulls_greatest(c: str) -> list:
    """Order terms that rank a NULL above every value."""
    return [F.col(c).isNull(), F.col(c)]


def consolidate(df: DataFrame, keys: Sequence[str], sums: Sequence[str], first: str = "row_number",
                count_as: str = "rows") -> DataFrame:
    """Sum ``sums`` per key, keep the smallest ``first`` and count the rows.

    SQL ``SUM`` semantics: NULLs are skipped and an all-NULL group sums to NULL.
    The sums keep their input type.
    """
    dtypes = dict(df.dtypes)
    aggs = [F.sum(c).cast(dtypes[c]).alias(c) for c in sums]
    return df.groupBy(*keys).agg(F.min(first).alias(first), *aggs, F.count(F.lit(1)).alias(count_as))
