"""Splitting double-entry postings into their two legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def posting_legs(postings: DataFrame, keep=("credit_account_rk", "debet_account_rk")) -> DataFrame:
    """One row per leg: side 'D' for the debit account and amount, 'C' for the credit.

    Built with ``inline(array(...))`` so the posting table is scanned once
    (instead of a union of two scans). Legs with NULL amounts are kept.
    """
    debit = F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("D").alias("side"),
                     F.col("debet_amount").alias("amount"))
    credit = F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("C").alias("side"),
                      F.col("credit_amount").alias("amount"))
    return postings.select("oper_date", *keep, F.inline(F.array(debit, credit)))
