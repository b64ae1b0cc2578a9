"""Jobs without an SQL statement, against answers worked out by hand."""

from decimal import Decimal as D

from ledger_fixture import BALANCES, d, write_source
from ledgerline.plans import checks
from ledgerline.plans.load import DetailTables


def test_balance_reconciliation(spark, scratch):
    # Month-end snapshots for January, made up so that account 1 is off by -20 and account 3 agrees.
    balances = BALANCES + [(10, 2, d("2018-01-31"), 1, 1, D("1100.00")),
                           (11, 2, d("2018-01-31"), 3, 1, D("5680.00"))]
    folder = write_source(spark, scratch, balances=balances)
    t = DetailTables(spark, folder)
    rows = {r.account_rk: r for r in checks.balance_reconciliation(t.postings, t.balances, t.accounts).collect()}
    assert set(rows) == {1, 3}
    a = rows[1]
    assert (a.previous_balance, a.debit, a.credit, a.expected_balance, a.difference) == (
        D("1000.00"), D("150.00"), D("30.00"), D("1120.00"), D("-20.00"))
    p = rows[3]
    assert (p.debit, p.credit, p.expected_balance, p.difference) == (D("40.00"), D("720.00"), D("5680.00"), D("0.00"))
