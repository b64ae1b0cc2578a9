"""Text normalisation rules used before joins and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form(c: Column) -> Column:
    """Outer white space removed, inner runs of white space made one space, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def strip_all_space(c: Column) -> Column:
    return F.regexp_replace(c, r"\s+", "")


def ledger_code(account_number: Column) -> Column:
    """The ledger account of an account number: its first five characters."""
    return F.substring(account_number, 1, 5)
