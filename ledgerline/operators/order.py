"""Ordered listings for reading."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered(df: DataFrame, cols: Sequence[str], n: Optional[int] = None) -> DataFrame:
    """Ascending order with NULLs last (text by code point); the first ``n`` rows if given."""
    out = df.orderBy(*[F.asc_nulls_last(c) for c in cols])
    return out.limit(n) if n is not None else out
