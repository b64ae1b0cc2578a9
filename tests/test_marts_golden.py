"""The turnover mart and Form 101 on a hand-computed ledger, and its variants."""

from decimal import Decimal as D

import pytest

from ledger_fixture import ACCOUNTS, POSTINGS, RATES, d, write_source
from ledgerline.plans import load, marts
from ledgerline.plans.load import DetailTables
from ledgerline.specs import REPORT_COLUMNS

PERIOD = ("2018-01-01", "2018-01-31")


def turnover_rows(spark, folder, lo="2018-01-01", hi="2018-01-31"):
    t = DetailTables(spark, folder)
    rows = marts.account_turnover(t.postings, t.accounts, t.rates, lo, hi).collect()
    return {(r.on_date.isoformat(), r.account_id): (r.debet_amount, r.credit_amount) for r in rows}


def report(spark, folder, period=PERIOD, versions="latest"):
    rows = marts.trial_balance(DetailTables(spark, folder), [period], versions).collect()
    return {(r.ledger_account, r.char_type): r for r in rows}


def triple(r, m):
    return (r[f"{m}_rub"], r[f"{m}_curr"], r[f"{m}_total"])


def test_daily_turnover(spark, scratch):
    folder = write_source(spark, scratch)
    got = turnover_rows(spark, folder)
    assert got == {
        ("2018-01-09", 1): (D("150"), None),
        ("2018-01-09", 2): (D("570"), None),
        ("2018-01-09", 3): (None, D("720")),
        ("2018-01-10", 1): (None, D("30")),
        ("2018-01-10", 2): (None, D("1130")),
        ("2018-01-10", 4): (D("17"), None),
        ("2018-01-31", 3): (D("40"), None),
        ("2018-01-31", 6): (None, D("40")),
    }


def test_thousands_are_rounded_amounts(spark, scratch):
    folder = write_source(spark, scratch)
    t = DetailTables(spark, folder)
    for r in marts.account_turnover(t.postings, t.accounts, t.rates).collect():
        if r.debet_amount is not None:
            assert r.debet_amount_ths == (r.debet_amount / 1000).quantize(D("0.00000001"))
        else:
            assert r.debet_amount_ths is None


def test_form101(spark, scratch):
    folder = write_source(spark, scratch)
    rep = report(spark, folder)
    assert set(rep) == {("30102", "A"), ("30126", "P"), ("30220", "P")}
    a = rep[("30102", "A")]
    assert triple(a, "bal_in") == (D("1"), D("5.76"), D("6.76"))
    assert triple(a, "deb_amt") == (D("0.15"), D("0.57"), D("0.72"))
    assert triple(a, "cre_amt") == (D("0.03"), D("1.13"), D("1.16"))
    assert triple(a, "bal_out") == (D("1.12"), D("5.2"), D("6.32"))
    idle = rep[("30126", "P")]
    assert all(idle[m] == 0 for m in REPORT_COLUMNS[5:])
    p = rep[("30220", "P")]
    assert triple(p, "bal_in") == (D("5"), D("0.2"), D("5.2"))
    assert triple(p, "deb_amt") == (D("0.04"), D("0.017"), D("0.057"))
    assert triple(p, "cre_amt") == (D("0.72"), D("0"), D("0.72"))
    assert triple(p, "bal_out") == (D("5.68"), D("0.183"), D("5.863"))
    assert a.chapter == "А" and a.from_date == d("2018-01-01") and a.to_date == d("2018-01-31")


def test_split_account_versions(spark, scratch):
    accounts = [r for r in ACCOUNTS if r[4] != 1] + [
        (10, 1, d("2018-01-01"), d("2018-01-15"), 1, "30102810000000000001", "A", 1, "810"),
        (11, 1, d("2018-01-16"), d("2018-01-31"), 1, "30102810000000000001", "A", 1, "810"),
    ]
    folder = write_source(spark, scratch, accounts=accounts)
    latest = report(spark, folder)[("30102", "A")]
    assert triple(latest, "bal_out") == (D("1.12"), D("5.2"), D("6.32"))
    every = report(spark, folder, versions="all")[("30102", "A")]
    assert (every.bal_in_rub, every.deb_amt_rub, every.cre_amt_rub, every.bal_out_rub) == (
        D("4"), D("1.2"), D("0.24"), D("4.96"))


def test_overlapping_rate_duplicates_leg(spark, scratch):
    rates = RATES + [(5, d("2018-01-05"), d("2018-01-09"), 2, D("1"), "840")]
    folder = write_source(spark, scratch, rates=rates)
    assert turnover_rows(spark, folder)[("2018-01-09", 2)] == (D("580"), None)


def test_mid_month_period(spark, scratch):
    folder = write_source(spark, scratch)
    a = report(spark, folder, period=("2018-01-10", "2018-01-31"))[("30102", "A")]
    assert (a.bal_in_rub, a.deb_amt_rub, a.cre_amt_rub, a.bal_out_rub) == (D("1"), D("0"), D("0.03"), D("0.97"))


def test_other_side_letter_closes_at_zero(spark, scratch):
    accounts = [r if r[4] != 1 else r[:6] + ("X",) + r[7:] for r in ACCOUNTS]
    folder = write_source(spark, scratch, accounts=accounts)
    x = report(spark, folder)[("30102", "X")]
    assert (x.bal_in_rub, x.deb_amt_rub, x.cre_amt_rub, x.bal_out_rub) == (D("1"), D("0.15"), D("0.03"), D("0"))


def test_reload_replaces_key_total(spark, scratch):
    later = POSTINGS + [(0, 2, POSTINGS[0][2], d("2018-01-09"), 3, 1, D("50.00"), D("50.00"))]
    folder = write_source(spark, scratch, postings=later)
    rows = {(r.oper_date, r.credit_account_rk, r.debet_account_rk): r.debet_amount
            for r in DetailTables(spark, folder).postings.collect()}
    assert rows[(d("2018-01-09"), 3, 1)] == D("50.00")
    assert rows[(d("2018-01-09"), 3, 2)] == D("10.00")


def test_rejected_rows_leave_results_unchanged(spark, scratch):
    dirty = POSTINGS + [(8, 1, POSTINGS[0][2], None, 3, 1, D("1.00"), D("1.00")),
                        (9, 1, POSTINGS[0][2], d("2018-01-12"), None, 1, D("1.00"), D("1.00"))]
    folder = write_source(spark, scratch, postings=dirty)
    good, bad = load.posting_rows(DetailTables(spark, folder).raw("ft_posting_f"))
    assert bad.count() == 2
    assert {r.error_code for r in bad.collect()} == {"NOT_NULL:oper_date", "NOT_NULL:credit_account_rk"}
    assert turnover_rows(spark, folder)[("2018-01-09", 1)] == (D("150"), None)


def test_backfill_clears_emptied_day_and_repeats(spark, scratch):
    folder = write_source(spark, scratch)
    first = sorted(map(tuple, marts.run_backfill(spark, folder).collect()))
    again = sorted(map(tuple, marts.run_backfill(spark, folder).collect()))
    assert first == again
    # Posting row 6 is withdrawn: 31 January has no turnover any more.
    write_source(spark, folder, postings=[p for p in POSTINGS if p[0] != 6])
    marts.run_backfill(spark, folder)
    from ledgerline.warehouse import Warehouse
    mart = Warehouse.for_source(spark, folder).read("dm", "dm_account_turnover_f")
    assert mart.where("on_date = DATE'2018-01-31'").count() == 0
    assert mart.where("on_date = DATE'2018-01-09'").count() == 3


def test_turnover_for_day_replaces_only_that_day(spark, scratch):
    folder = write_source(spark, scratch)
    marts.run_backfill(spark, folder)
    day = marts.run_turnover_for_day(spark, folder, "2018-01-10").collect()
    assert {r.account_id for r in day} == {1, 2, 4}
    from ledgerline.warehouse import Warehouse
    mart = Warehouse.for_source(spark, folder).read("dm", "dm_account_turnover_f")
    assert mart.count() == 8


def test_monthly_series_equals_single_months(spark, scratch):
    folder = write_source(spark, scratch)
    detail = DetailTables(spark, folder)
    months = [("2017-12-01", "2017-12-31"), ("2018-01-01", "2018-01-31"), ("2018-02-01", "2018-02-28")]
    together = sorted(map(tuple, marts.trial_balance(detail, months).collect()), key=repr)
    apart = sorted((tuple(r) for m in months for r in marts.trial_balance(detail, [m]).collect()), key=repr)
    assert together == apart


def test_open_ended_rates_opt_in(spark, scratch):
    folder = write_source(spark, scratch)
    rows = marts.trial_balance(DetailTables(spark, folder), [PERIOD], open_ended_rates=True).collect()
    p = {(r.ledger_account, r.char_type): r for r in rows}[("30220", "P")]
    assert (p.bal_in_curr, p.deb_amt_curr, p.cre_amt_curr, p.bal_out_curr) == (
        D("13.6"), D("1.156"), D("0"), D("12.444"))


def test_report_invariants_hold(spark, scratch):
    from ledgerline.plans.checks import report_invariants
    folder = write_source(spark, scratch)
    rows = report_invariants(marts.trial_balance(DetailTables(spark, folder), [PERIOD])).collect()
    assert rows and all(r.totals_ok and r.roll_forward_ok for r in rows)
