"""Account history, daily balances, subtotals and restatement on small ledgers made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from ledger_fixture import ACCOUNTS, POSTINGS, A, d, ledger_row, write_source
from ledgerline.plans import balances, marts
from ledgerline.plans.history import account_history, run_rebuild_account_history
from ledgerline.plans.load import DetailTables
from ledgerline.specs import ACCOUNT, REPORT_MEASURES


def _days(rows):
    """(account, day) -> values of the version that holds and started last."""
    held = {}
    for start, end, account, *values in sorted(rows):
        for k in range((end - start).days + 1):
            held[account, start + dt.timedelta(days=k)] = values
    return held


def test_history_has_no_overlaps(spark):
    rng = random.Random(4)
    first = d("2018-01-01")
    rows = {}
    for _ in range(60):
        start = first + dt.timedelta(days=rng.randrange(40))
        account = rng.randrange(6)
        rows[start, account] = (start, start + dt.timedelta(days=rng.randrange(-2, 25)), account,
                                rng.choice(["1", "2"]), "A", 1, "810")
    versions = spark.createDataFrame(list(rows.values()), ACCOUNT.schema)
    history = account_history(versions)
    got = [tuple(r) for r in history.select(*ACCOUNT.columns).collect()]
    want = _days(rows.values())
    assert _days(got) == want
    assert sum((end - start).days + 1 for start, end, *_ in got) == len(want)
    for start, end, account, *values in got:  # a neighbouring day with the same values would be in the row
        assert want.get((account, start - dt.timedelta(days=1))) != values
        assert want.get((account, end + dt.timedelta(days=1))) != values
    again = account_history(history).select(*ACCOUNT.columns)
    assert sorted(map(tuple, again.collect())) == sorted(got)


def test_history_job(spark, scratch):
    version = (9, 2, d("2018-01-10"), d("2018-01-20"), 1, "30102810000000000009", "A", 1, "810")
    folder = write_source(spark, scratch, accounts=ACCOUNTS + [version])
    rows = run_rebuild_account_history(spark, folder).where("account_rk = 1").orderBy("data_actual_date").collect()
    assert [(str(r.data_actual_date), str(r.data_actual_end_date), r.account_number[-1]) for r in rows] == [
        ("2018-01-01", "2018-01-09", "1"), ("2018-01-10", "2018-01-20", "9"), ("2018-01-21", "2018-01-31", "1")]


def test_daily_balances(spark, scratch):
    folder = write_source(spark, scratch)
    rows = {(r.account_rk, r.on_date.day): r for r in balances.run_daily_account_balances(spark, folder).collect()}
    assert len(rows) == 5 * 31
    # Account 1: 1,000.00 at first, 150.00 debited on the 9th and 30.00 credited on the 10th.
    steps = {(1, 1): "1", (1, 8): "1", (1, 9): "1.15", (1, 10): "1.12", (1, 31): "1.12"}
    assert {k: rows[k].bal_out for k in steps} == {k: D(v) for k, v in steps.items()}
    assert (rows[1, 9].bal_in, rows[1, 9].deb_amt, rows[1, 9].cre_amt) == (D(1), D("0.15"), D(0))
    assert rows[1, 10].bal_in == D("1.15")
    report = marts.run_trial_balance(spark, folder).collect()
    assert sum(r.bal_out for (_, day), r in rows.items() if day == 31) == sum(r.bal_out_total for r in report)


def test_daily_balances_of_another_side(spark, scratch):
    accounts = [(*a[:6], "a", *a[7:]) if a[4] == 1 else a for a in ACCOUNTS]
    rows = balances.run_daily_account_balances(spark, write_source(spark, scratch, accounts=accounts)).where("account_rk = 1")
    found = {r.on_date.day: (r.bal_in, r.bal_out) for r in rows.collect()}
    assert found == {day: (D(1 if day == 1 else 0), D(0)) for day in range(1, 32)}


def test_subtotals_add_up_to_the_report(spark, scratch):
    earlier = list(ledger_row(30102, "2010-01-01"))
    earlier[2] = 7  # an earlier chart row puts the account into another section
    folder = write_source(spark, scratch, ledger=[tuple(earlier), ledger_row(30102), ledger_row(30126), ledger_row(30220)])
    report = marts.run_trial_balance(spark, folder).collect()
    rows = balances.run_f101_subtotals(spark, folder).collect()
    assert {(r.section_number, r.ledger1_account) for r in rows} == {(1, 301), (1, 302), (1, None), (None, None)}
    totals = defaultdict(lambda: defaultdict(D))
    for r in rows:
        assert r.chapter == A
        for m in REPORT_MEASURES:
            totals[r.section_number is None, r.ledger1_account is None][m] += r[m]
    assert len(totals) == 3
    for level in totals.values():
        assert level == {m: sum(r[m] for r in report) for m in REPORT_MEASURES}


def test_restatement(spark, scratch):
    """A late posting and a correction each change one row of the report; early ones change none."""
    early = dt.datetime(2018, 1, 15)
    postings = [(*p[:2], early, *p[3:]) for p in POSTINGS]
    assert balances.run_f101_restatement(spark, write_source(spark, scratch + "/early", postings=postings)).count() == 0
    late = dt.datetime(2018, 2, 1)
    postings += [(0, 2, late, d("2018-01-20"), 5, 5, D("7.00"), D("7.00")),  # both legs on account 5, ledger 30126
                 (1, 2, late, d("2018-01-10"), 1, 7, D("40.00"), D("30.00"))]  # 40.00 instead of 30.00 for account 1
    rows = balances.run_f101_restatement(spark, write_source(spark, scratch + "/late", postings=postings)).collect()
    found = {r.ledger_account: tuple(r)[3:] for r in rows}
    assert found["30126"] == (D(0), D("0.007"), D(0), D("0.007"), D(0), D(0))
    deb, deb_now, cre, cre_now, out, out_now = found["30102"]
    assert (deb_now - deb, cre_now - cre, out_now - out) == (0, D("0.01"), D("-0.01"))
    assert len(found) == 2
