"""Loading folders of delivered files. All files here are made up for the tests, faulty lines included."""

import os

import pytest

from ledgerline.plans import deliveries
from ledgerline.sources.files import delivered_lines
from ledgerline.warehouse import Warehouse

A = "А"  # Cyrillic capital A, the chart's chapter letter
CHART = f";{A};Balance;1;S;SS;301;L1;30102;Account;{A}" + ";" * 17 + "2014-01-01;"

FILES = {
    "posting_1.csv": ["﻿ROW_NUMBER;OPER_DATE;CREDIT;DEBET;CREDIT_AMOUNT;DEBET_AMOUNT",
                      "0;2018-01-09;3;1;100.00;100.00", "1;2018-01-09;3;1;50.5;", "2;2018-02-30;3;1;1.00;1.00", "",
                      "3;2018-01-10;2;4;20.00;17,00", "4;2018-01-10;2;4;20.00;17.00\r", "5;2018-01-10;2;4;20.00;17.00"],
    "posting_2.csv": ["header", "0;2018-01-10;2;4;7.00;", "1;2018-01-10;;4;7.00;7.00"],
    "balance_1.csv": ["header", "0;31.12.2017;1;1;10.00", "1;31.12.2017;1;2;-20.00", "2;31.12.2017;2;;", "3;31.12.2017;3"],
    "rate_1.csv": ["header", "0;2018-01-01;;2;57.0;840", "1;2018-01-01;2018-01-31;2;58.0;840", "2;2018-01-01;;x;1;840"],
    "rate_2.csv": ["header", "0;2018-01-01;2018-01-09;2;57.12345678;840", "1;2018-01-01;;2;60;840"],
    "account_1.csv": ["header", "0;2018-01-01;1;30102810000000000001;A;1;810;2018-01-31",
                      "1;2018-01-01;2;30102810000000000002;A;1;;2018-01-31",
                      "2;2018-01-01;3;301028100000;00000003;A;1;810;2018-01-31", "3;2018-01-01;4; x;A;1;810;2018-01-31"],
    "account_2.csv": ["header", "0;2018-01-01;1;30102810000000000001;P;1;810;2018-02-28"],
    "currency_1.csv": ["header", "0;1;2010-01-01;643;RUB;", "1;1;2010-01-01;643;RUR;2015-01-01", "2;2;2010-01-01;;usd;"],
    "ledger_1.csv": ["header", "0" + CHART, "1" + CHART.replace("SS", "S\rS"), "2" + CHART.replace("30102", "99999999999")],
    "report_1.csv": ["not;loaded"],
}


def test_load_delivered_files(spark, scratch):
    folder = scratch + "/landing"
    os.makedirs(folder)
    for name, lines in FILES.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
    wh = Warehouse(spark, scratch + "/wh")
    for _ in range(2):  # loading again empties the tables first
        log = deliveries.load_delivered_files(wh, folder)
    assert [r.action for r in log.collect()] == ["START"] + ["FINISH"] * 6
    assert len(wh.read("ds", "delivered_lines").inputFiles()) == 1  # however many small files were delivered
    records = {}
    for r in deliveries.stored_records(wh).collect():
        records.setdefault(r.table_name, []).append(r.record)
    assert {name: sorted(rows) for name, rows in records.items()} == {
        "ft_posting_f": ["2018-01-09;3;1;150.50;100.00", "2018-01-10;2;4;7.00;"],
        "ft_balance_f": ["2017-12-31;1;2;-20.00", "2017-12-31;2;;"],
        "md_exchange_rate_d": ["2018-01-01;2018-01-09;2;57.12345678;840"],
        "md_account_d": ["2018-01-01;2018-01-31;4; x;A;1;810", "2018-01-01;2018-02-28;1;30102810000000000001;P;1;810"],
        "md_currency_d": ["1;2010-01-01;;643;RUB", "2;2010-01-01;;;usd"],
        "md_ledger_account_s": [f"{A};Balance;1;S;SS;301;L1;30102;Account;{A}" + ";" * 9 + "2014-01-01" + ";" * 9],
    }
    bad = {(r.file_name, r.line_no): r.error_code for r in wh.read("quarantine", "delivered_lines").collect()}
    assert bad == {("posting_1.csv", 4): "BAD_DATE", ("posting_1.csv", 6): "BAD_NUMBER", ("posting_1.csv", 7): "BAD_NUMBER",
                   ("posting_2.csv", 3): "NULL_KEY", ("balance_1.csv", 5): "FIELD_COUNT", ("rate_1.csv", 4): "BAD_NUMBER",
                   ("account_1.csv", 4): "FIELD_COUNT", ("ledger_1.csv", 3): "BAD_NUMBER", ("ledger_1.csv", 4): "BAD_NUMBER"}
    rejected, = wh.read("quarantine", "md_account_d").collect()
    assert (rejected.account_rk, rejected.error_code) == (2, "NOT_NULL:currency_code")


def test_lines_are_numbered_across_blocks(spark, scratch):
    os.makedirs(scratch + "/files")
    written = {}
    for name, count in (("a.csv", 3000), ("b.csv", 1), ("c.csv", 500)):
        written[name] = [f"{name} {k} " + "x" * (k % 90) for k in range(count)]
        with open(f"{scratch}/files/{name}", "w") as file:
            file.write("\n".join(written[name]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = delivered_lines(spark, scratch + "/files")
        assert lines.rdd.getNumPartitions() > 1
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, k + 1): line for name, lines in written.items() for k, line in enumerate(lines)}


def test_file_schemas(spark):
    files = {
        "rate_1.csv": ["﻿\"DAY\";N;AMOUNT;TEXT;EMPTY\r", "2018-01-31;1;1.50;\"a\";\r", "31.01.2018;-2;3", "", "2018-01-31;007;4;5;;9"],
        "rate_2.csv": ["DAY;N;AMOUNT;TEXT", "2018-02-30;9223372036854775808;-1;\"6\""],
        "other.csv": ["N", "1,5", " "],
    }
    lines = spark.createDataFrame([(f, k + 1, x) for f, rows in files.items() for k, x in enumerate(rows)],
                                  "file_name string, line_no long, line string")
    got = {(r.file_name, r.position): (r.column_name, r.inferred_type, r.differs)
           for r in deliveries.infer_file_schemas(lines.union(lines.where("line_no > 1")).repartition(5)).collect()}
    assert got == {
        ("rate_1.csv", 1): ("DAY", "date", True), ("rate_1.csv", 2): ("N", "bigint", True),
        ("rate_1.csv", 3): ("AMOUNT", "decimal", True), ("rate_1.csv", 4): ("TEXT", "string", True),
        ("rate_1.csv", 5): ("EMPTY", "string", False),
        ("rate_2.csv", 1): ("DAY", "string", True), ("rate_2.csv", 2): ("N", "decimal", True),
        ("rate_2.csv", 3): ("AMOUNT", "bigint", True), ("rate_2.csv", 4): ("TEXT", "bigint", True),
        ("other.csv", 1): ("N", "string", False),
    }
