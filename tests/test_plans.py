"""Physical plan checks: one posting scan, pushed filters, no nested loops, no Python UDFs."""

import contextlib
import io

import pytest

from conftest import data_dir
from ledgerline.plans import marts, prepare, reports
from ledgerline.plans.load import DetailTables


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def pushed_filters(text, table):
    """The filters that the scan of ``table`` hands to Parquet."""
    scan = text.split(f"{table}.parquet]")[1]
    return scan.split("PushedFilters: [")[1].split("]")[0]


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def test_turnover_plan(spark):
    d = DetailTables(spark, data_dir())
    df = marts.account_turnover(d.postings, d.accounts, d.rates, "2018-01-01", "2018-01-31")
    p = plan(df)
    assert p.count("ft_posting_f.parquet]") == 1, "postings must be scanned once for both legs"
    assert "Generate" in p
    for wanted in ("IsNotNull(oper_date)", "IsNotNull(credit_account_rk)", "IsNotNull(debet_account_rk)",
                   "GreaterThanOrEqual(oper_date,2018-01-01)", "LessThanOrEqual(oper_date,2018-01-31)"):
        assert wanted in pushed_filters(p, "ft_posting_f")
    assert not any(f in p for f in FORBIDDEN)


def test_trial_balance_plan(spark):
    d = DetailTables(spark, data_dir())
    df = marts.trial_balance(d, [("2018-01-01", "2018-01-31")])
    p = plan(df)
    assert not any(f in p for f in FORBIDDEN)
    for wanted in ("IsNotNull(on_date)", "IsNotNull(account_rk)", "EqualTo(on_date,2017-12-31)"):
        assert wanted in pushed_filters(p, "ft_balance_f")


def test_top_accounts_limits_before_shuffle(spark):
    d = DetailTables(spark, data_dir())
    df = reports.top_accounts(marts.account_turnover(d.postings, d.accounts, d.rates))
    assert "WindowGroupLimit" in plan(df)


@pytest.mark.parametrize("job", [prepare.run_posting_calendar, prepare.run_split_account_number,
                                 prepare.run_standardize_account_text])
def test_preparation_stays_in_jvm(spark, job):
    p = plan(job(spark, data_dir()))
    assert not any(f in p for f in FORBIDDEN)
