"""Approximate reports against exact answers computed here."""

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerline.plans import reports
from ledgerline.plans.load import DetailTables


def test_active_accounts_within_five_percent(spark):
    postings = DetailTables(spark, data_dir("sf0.01")).postings
    approx = {r.month: (r.accounts, r.postings) for r in reports.active_accounts(postings).collect()}
    legs = postings.select(F.trunc("oper_date", "month").alias("month"),
                           F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("k"))
    exact = {r.month: r.n for r in legs.groupBy("month").agg(F.count_distinct("k").alias("n")).collect()}
    counts = {r.month: r.n for r in postings.groupBy(F.trunc("oper_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for m, (a, p) in approx.items():
        assert abs(a - exact[m]) <= 0.05 * exact[m]
        assert p == counts[m]


def test_quantile_ranks_within_one_percent(spark):
    postings = DetailTables(spark, data_dir("sf0.01")).postings
    got = {r.month: r for r in reports.amount_quantiles(postings).collect()}
    amounts = {}
    for r in postings.where("debet_amount IS NOT NULL").select(
            F.trunc("oper_date", "month").alias("month"), "debet_amount").collect():
        amounts.setdefault(r.month, []).append(r.debet_amount)
    for m, values in amounts.items():
        values.sort()
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[m][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
