"""A day's turnover of an account that needs more digits than decimal(23,8) has."""

from decimal import Decimal as D

import pytest

from ledger_fixture import ARRIVED, POSTINGS, d, write_source
from ledgerline.plans import checks, marts, prepare, reports, tables
from ledgerline.streaming import postings as streaming

# An amount made up for the tests: 57 roubles a dollar make it 5.7e16 in local currency.
LARGE = (8, 1, ARRIVED, d("2018-01-08"), 3, 2, D("1.00"), D("1000000000000000.01"))
LOCAL, THOUSANDS = D("57000000000000000.57"), D("57000000000000.00057")


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("large")), postings=[*POSTINGS, LARGE])


def day_rows(df):
    return {r["account_id"]: r for r in df.collect() if r["on_date"] == d("2018-01-08")}


def test_turnover_mart_keeps_large_amounts(spark, large):
    rows = day_rows(marts.run_account_turnover(spark, large))
    assert (rows[2]["debet_amount"], rows[2]["debet_amount_ths"], rows[3]["credit_amount"]) == (LOCAL, THOUSANDS, 1)


def test_turnover_mart_is_narrow_when_amounts_fit(spark, tmp_path):
    types = dict(marts.run_account_turnover(spark, write_source(spark, str(tmp_path))).dtypes)
    assert types["debet_amount"] == types["credit_amount"] == "decimal(23,8)"

def test_daily_gap_of_large_amounts(spark, large):
    gaps = {r["on_date"]: r["gap"] for r in checks.run_daily_debit_credit_gap(spark, large).collect()}
    assert gaps[d("2018-01-08")] == LOCAL - 1

def test_feed_of_large_amounts(spark, large):
    lines = [r["line"] for r in prepare.run_format_turnover_feed(spark, large).collect()]
    assert "08.01.2018|30102840000000000002|57000000000000000.57|" in lines

def test_ledger_month_of_large_amounts(spark, large):
    rows = {(r["month"], r["ledger_account"]): r for r in tables.run_ledger_month_aggregate(spark, large).collect()}
    # Account 2 also has 10 dollars on the 9th, account 1 has 150 roubles.
    assert rows[d("2018-01-01"), "30102"]["debet_amount"] == LOCAL + 720

def test_monthly_reports_of_large_amounts(spark, large):
    rows = marts.run_monthly_series(spark, large, "2018-01-01", "2018-02-28").collect()
    january = [r for r in rows if r["from_date"] == d("2018-01-01") and r["ledger_account"] == "30102"]
    assert [r["deb_amt_curr"] for r in january] == [THOUSANDS + D("0.57")]

def test_streamed_turnover_of_large_amounts(spark, large):
    assert day_rows(streaming.run_streaming_daily_turnover(spark, large))[2]["debet_amount"] == LOCAL

def test_streamed_reports_of_large_amounts(spark, large):
    rows = streaming.run_streaming_report_refresh(spark, large).collect()
    assert THOUSANDS + D("0.57") in [r["deb_amt_curr"] for r in rows]

def test_top_accounts_of_large_amounts(spark, large):
    first = reports.run_top_accounts_by_turnover(spark, large).where("rank = 1 AND month = '2018-01-01'").first()
    # The account's other dollars: 10 in at 57, 20 out at 56.5.
    assert (first["account_id"], first["turnover"]) == (2, LOCAL + 570 + 20 * D("56.5"))
