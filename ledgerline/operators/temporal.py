"""Versioned dimensions and interval lookups.

Versions and rate intervals are closed at both ends. A fact joins the
version whose interval holds its date: an equality on the key plus a
range test, which Spark runs as a hash or sort-merge join with a
residual condition (never a nested loop). A NULL interval end holds no
date unless ``open_end`` names a date to read it as.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(at: Column, start: Column, end: Column, open_end: Optional[str] = None) -> Column:
    """``start <= at <= end``; a NULL end is read as ``open_end`` if given, else holds nothing."""
    if open_end is not None:
        end = F.coalesce(end, F.lit(open_end).cast("date"))
    return (at >= start) & (at <= end)
