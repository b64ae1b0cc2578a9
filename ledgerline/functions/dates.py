"""Calendar expressions for reporting periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def previous_month_end(d: Column) -> Column:
    """The last day of the month before ``d``'s month."""
    return F.date_sub(F.trunc(d, "month"), 1)


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def prev_month_end(value) -> _dt.date:
    d = as_date(value)
    return d.replace(day=1) - _dt.timedelta(days=1)


def days_between(lo, hi) -> list:
    """Every day from ``lo`` to ``hi``, both included."""
    lo, hi = as_date(lo), as_date(hi)
    return [lo + _dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def calendar_months(first, last) -> list:
    """(first day, last day) of every calendar month from ``first``'s month to ``last``'s."""
    d = as_date(first).replace(day=1)
    end = as_date(last)
    out = []
    while d <= end:
        nxt = (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        out.append((d, nxt - _dt.timedelta(days=1)))
        d = nxt
    return out
