"""Column expressions shared by the jobs: money, dates and text rules.

All are native Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from .money import is_local, thousands, to_local, round8
from .dates import previous_month_end, month_start, month_end

__all__ = ["is_local", "thousands", "to_local", "round8",
           "previous_month_end", "month_start", "month_end"]
