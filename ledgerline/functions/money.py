"""Exact decimal money arithmetic.

Spark widens decimal results to keep them exact: an amount (18,2) times
a rate (14,8) is (33,10), times 0.001 is exact again. Rounding happens
only where the ledger rules say (8 places, half away from zero) and the
result is then stored at the mart's (23,8); a day's turnover of an account
can be larger and is stored at (33,8).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..specs import LOCAL_CURRENCY_CODES, MART, RATE



def to_local(amount: Column, rate: Column) -> Column:
    """amount × rate in local currency; a missing rate counts as 1. Exact, not rounded."""
    return amount * F.coalesce(rate, F.lit(Decimal("1")).cast(RATE))


def round8(x: Column, dtype: DecimalType = MART) -> Column:
    """Round to 8 places, half away from zero, stored as ``dtype``."""
    return F.round(x, 8).cast(dtype)


def thousands(x: Column) -> Column:
    """x / 1000 rounded to 8 places, as decimal(23,8)."""
    return round8(x * F.lit(Decimal("0.001")))


def is_local(code: Column, local=LOCAL_CURRENCY_CODES) -> Column:
    """True when a numeric currency code is one of the local currency's codes."""
    return code.isin(*local)


def zero() -> Column:
    return F.lit(Decimal("0")).cast(MART)
