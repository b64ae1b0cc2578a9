"""A small hand-computed ledger for January 2018, as delivered rows.

Six accounts: a local asset, a dollar asset whose rate changes on
10 January, a liability in the second local code, a euro liability whose
only rate interval has an open end (so it never matches), an idle
liability and an account outside the chart. Values are made up for the
tests.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import types as T

A = "А"  # Cyrillic capital A, the chart's chapter letter

POSTING_SCHEMA = ("row_number bigint, load_id bigint, received_at timestamp, oper_date date, "
                  "credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(18,2), "
                  "debet_amount decimal(18,2)")
ACCOUNT_SCHEMA = ("row_number bigint, load_id bigint, data_actual_date date, data_actual_end_date date, "
                  "account_rk bigint, account_number string, char_type string, currency_rk bigint, "
                  "currency_code string")
RATE_SCHEMA = ("row_number bigint, data_actual_date date, data_actual_end_date date, currency_rk bigint, "
               "reduced_cource decimal(14,8), code_iso_num string")
BALANCE_SCHEMA = ("row_number bigint, load_id bigint, on_date date, account_rk bigint, currency_rk bigint, "
                  "balance_out decimal(18,2)")


def d(s):
    return dt.date.fromisoformat(s)


ARRIVED = dt.datetime(2018, 2, 1, 9, 0, 0)

ACCOUNTS = [
    (0, 1, d("2018-01-01"), d("2018-01-31"), 1, "30102810000000000001", "A", 1, "810"),
    (1, 1, d("2018-01-01"), d("2018-01-31"), 2, "30102840000000000002", "A", 2, "840"),
    (2, 1, d("2018-01-01"), d("2018-01-31"), 3, "30220643000000000003", "P", 1, "643"),
    (3, 1, d("2018-01-01"), d("2018-01-31"), 4, "30220978000000000004", "P", 3, "978"),
    (4, 1, d("2018-01-01"), d("2018-01-31"), 5, "30126810000000000005", "P", 1, "810"),
    (5, 1, d("2018-01-01"), d("2018-01-31"), 6, "99999810000000000006", "A", 1, "810"),
]

RATES = [
    (0, d("2017-12-01"), d("2017-12-31"), 2, D("57.6"), "840"),
    (1, d("2018-01-01"), d("2018-01-09"), 2, D("57.0"), "840"),
    (2, d("2018-01-10"), d("2018-01-31"), 2, D("56.5"), "840"),
    (3, d("2018-01-10"), d("2018-01-31"), 2, D("99.0"), "840"),
    (4, d("2017-12-01"), None, 3, D("68.0"), "978"),
]

BALANCES = [
    (0, 1, d("2017-12-31"), 1, 1, D("1000.00")),
    (1, 1, d("2017-12-31"), 2, 2, D("100.00")),
    (2, 1, d("2017-12-31"), 3, 1, D("5000.00")),
    (3, 1, d("2017-12-31"), 4, 3, D("200.00")),
]

POSTINGS = [
    (0, 1, ARRIVED, d("2018-01-09"), 3, 1, D("100.00"), D("100.00")),
    (1, 1, ARRIVED, d("2018-01-09"), 3, 1, D("50.00"), D("50.00")),
    (2, 1, ARRIVED, d("2018-01-09"), 3, 2, D("570.00"), D("10.00")),
    (3, 1, ARRIVED, d("2018-01-10"), 2, 4, D("20.00"), D("17.00")),
    (4, 1, ARRIVED, d("2018-01-10"), 1, 7, D("30.00"), D("30.00")),
    (5, 1, ARRIVED, d("2018-01-11"), 1, 3, None, None),
    (6, 1, ARRIVED, d("2018-01-31"), 6, 3, D("40.00"), D("40.00")),
    (7, 1, ARRIVED, d("2018-02-01"), 3, 1, D("5.00"), D("5.00")),
]

LEDGER_COLUMNS = [
    ("chapter", "string"), ("chapter_name", "string"), ("section_number", "int"), ("section_name", "string"),
    ("subsection_name", "string"), ("ledger1_account", "int"), ("ledger1_account_name", "string"),
    ("ledger_account", "int"), ("ledger_account_name", "string"), ("characteristic", "string"),
    ("is_resident", "int"), ("is_reserve", "int"), ("is_reserved", "int"), ("is_loan", "int"),
    ("is_reserved_assets", "int"), ("is_overdue", "int"), ("is_interest", "int"), ("pair_account", "string"),
    ("start_date", "date"), ("end_date", "date"), ("is_rub_only", "int"), ("min_term", "string"),
    ("min_term_measure", "string"), ("max_term", "string"), ("max_term_measure", "string"),
    ("ledger_acc_full_name_translit", "string"), ("is_revaluation", "string"), ("is_correct", "string"),
]


def ledger_row(code: int, start="2014-01-01", end=None):
    values = {"chapter": A, "chapter_name": "Balance", "section_number": 1, "section_name": "S",
              "subsection_name": "SS", "ledger1_account": code // 100, "ledger1_account_name": "L1",
              "ledger_account": code, "ledger_account_name": f"account {code}", "characteristic": A,
              "start_date": d(start), "end_date": d(end) if end else None}
    return tuple(values.get(n) for n, _ in LEDGER_COLUMNS)


LEDGER = [ledger_row(30102), ledger_row(30126), ledger_row(30220)]


def write_source(spark, folder, postings=POSTINGS, accounts=ACCOUNTS, rates=RATES,
                 balances=BALANCES, ledger=LEDGER):
    """Write the tables as a source folder of Parquet files, like the delivered data."""
    ledger_schema = ", ".join(f"{n} {t}" for n, t in LEDGER_COLUMNS)
    for name, rows, schema in (("ft_posting_f", postings, POSTING_SCHEMA),
                               ("md_account_d", accounts, ACCOUNT_SCHEMA),
                               ("md_exchange_rate_d", rates, RATE_SCHEMA),
                               ("ft_balance_f", balances, BALANCE_SCHEMA),
                               ("md_ledger_account_s", ledger, ledger_schema)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
