"""Operators on small rows built here, odd rows included, against brute-force answers."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.dedup import consolidate, keep_first, keep_latest, nulls_greatest
from ledgerline.operators.keys import assign_keys
from ledgerline.operators.merge import AmbiguousMatch, merge, merge_insert, merge_update, upsert
from ledgerline.plans.checks import overlapping_intervals
from ledgerline.plans.marts import open_intervals_closed
from ledgerline.plans.prepare import whole_months
from ledgerline.plans.tables import merge_corrections
from ledgerline.sources.extracts import bad_lines, parse_lines
from ledgerline.specs import BALANCE_FILE, POSTING_FILE, RATE_FILE
from ledgerline.warehouse import Warehouse


def d(s):
    return dt.date.fromisoformat(s)


def test_keep_latest_and_first_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, d("2018-01-01"), 5), (1, None, 3), (2, d("2018-01-02"), 1), (2, d("2018-01-03"), 2)],
        "k int, end date, v int")
    latest = {r.k: r.v for r in keep_latest(df, ["k"], nulls_greatest("end")).collect()}
    assert latest == {1: 3, 2: 2}
    first = {r.k: r.v for r in keep_first(df, ["k"], [F.col("v")]).collect()}
    assert first == {1: 3, 2: 1}


def test_consolidate_sums_like_sql(spark):
    df = spark.createDataFrame([(1, 0, D("1.00")), (1, 1, None), (2, 5, None), (2, 5, None), (1, 1, D("2.50"))],
                               "k int, row_number int, a decimal(18,2)")
    out = {r.k: (r.row_number, r.a, r.rows) for r in consolidate(df, ["k"], ["a"]).collect()}
    assert out == {1: (0, D("3.50"), 3), 2: (5, None, 2)}


def test_merges(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N"), (3, "C")], "k int, v string")
    assert sorted(map(tuple, upsert(target, source.where("k = 2"), ["k"]).collect())) == [(1, "a"), (2, "B")]
    ins = sorted(map(tuple, merge_insert(target, source, ["k"]).collect()), key=repr)
    assert ins == sorted([(1, "a"), (2, "b"), (3, "C"), (3, "C"), (None, "N")], key=repr)
    upd = sorted(map(tuple, merge_update(target, source, ["k"], ["v"]).collect()))
    assert upd == [(1, "a"), (2, "B")]
    both = sorted(map(tuple, merge(target, source.where("k IS NOT NULL").distinct(), ["k"], ["v"]).collect()))
    assert both == [(1, "a"), (2, "B"), (3, "C")]
    twice = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(AmbiguousMatch):
        merge_update(target, twice, ["k"], ["v"])


def test_assign_keys_gap_free_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(7)
    out = assign_keys(df, [F.col("x")], name="n").collect()
    assert sorted(r.n for r in out) == list(range(1, 1001))
    assert all(r.n == r.x + 1 for r in out)


def test_merge_conditions_and_assignments(spark):
    target = spark.createDataFrame([(1, "a", "-"), (2, "b", "-"), (3, "c", "-")], "k int, v string, note string")
    source = spark.createDataFrame([(1, "A", "new"), (2, None, "new"), (4, "D", "new"), (5, None, "new"),
                                    (None, "N", "new")], "k int, v string, note string")
    rules = {"update_when": "s.v IS NOT NULL", "insert_when": "s.v < 'M'", "assignments": {"note": "concat('was ', t.v)"}}

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    kept = [(2, "b", "-"), (3, "c", "-")]
    assert rows(merge(target, source, ["k"], ["v"], **rules)) == [(1, "A", "was a"), *kept, (4, "D", "new")]
    assert rows(merge(target, source, ["k"], ["v"], insert=False, **rules)) == [(1, "A", "was a"), *kept]
    assert rows(merge(target, source, ["k"], [], insert=False)) == rows(target)
    assert rows(merge(target, source, ["k"], [], insert_when="s.k = 4")) == [*rows(target), (4, "D", "new")]
    assert rows(merge_update(target, source, ["k"], ["v"], when="s.v IS NOT NULL",
                             assignments={"note": "s.v"})) == [(1, "A", "A"), *kept]


def test_posting_corrections(spark):
    schema = ("oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(18,2), "
              "debet_amount decimal(18,2)")
    day = d("2018-01-09")
    postings = spark.createDataFrame([(day, 1, 2, D(5), D(5)), (day, 2, 1, D(7), None), (day, 1, 1, D(1), D(1))], schema)
    delivery = spark.createDataFrame([(day, 1, 2, D(6), None), (day, 2, 1, D(8), D(8)), (day, 2, 2, None, None),
                                      (day, 2, 9, D(3), D(3))], schema)
    accounts = spark.createDataFrame([(1,), (2,), (2,)], "account_rk long")
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in merge_corrections(postings, delivery, accounts).collect()}
    assert got == {(1, 2): (D(5), D(5), "kept", None, None), (2, 1): (D(8), D(8), "updated", D(7), None),
                   (1, 1): (D(1), D(1), "kept", None, None), (2, 2): (None, None, "inserted", None, None)}


def test_open_rate_intervals_end_before_the_next(spark):
    rates = spark.createDataFrame([(1, d("2018-01-01"), None), (1, d("2018-02-01"), d("2018-02-05")),
                                   (1, d("2018-03-01"), None), (2, d("2018-01-15"), None)],
                                  "currency_rk int, data_actual_date date, data_actual_end_date date")
    got = sorted(map(tuple, open_intervals_closed(rates).collect()))
    assert [end for _, _, end in got] == [d("2018-01-31"), d("2018-02-05"), d("9999-12-31"), d("9999-12-31")]


def test_overlapping_intervals_brute_force(spark):
    rows = [(1, d("2018-01-01"), d("2018-03-31")), (1, d("2018-02-15"), d("2018-02-20")),
            (1, d("2018-03-31"), None), (1, d("2018-05-01"), d("2018-04-01")),
            (2, d("2017-01-01"), None), (2, d("2019-06-01"), None), (3, None, None)]
    df = spark.createDataFrame(rows, "rk long, s date, e date")
    got = sorted(map(tuple, overlapping_intervals(df, "rk", "s", "e", "rate").collect()), key=repr)
    far = d("9999-12-31")
    want = []
    for i, (k1, s1, e1) in enumerate(rows):
        for k2, s2, e2 in rows:
            if k1 != k2 or s1 is None or s2 is None or not s1 < s2:
                continue
            end = min(e1 or far, e2 or far)
            if s2 <= (e1 or far) and (e2 is None or e2 >= s2):
                days = None if e1 is None and e2 is None else (end - s2).days + 1
                want.append(("rate", k1, s1, s2, days))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("since,until,months", [
    ("2017-01-31", "2018-01-31", 12), ("2017-11-30", "2018-01-31", 2), ("2017-02-28", "2018-01-31", 11),
    ("2017-01-15", "2018-01-14", 11), ("2018-01-31", "2018-01-31", 0), ("2018-03-15", "2018-01-31", -1),
    ("2016-02-29", "2017-02-28", 12)])
def test_whole_months(spark, since, until, months):
    r = spark.range(1).select(whole_months(F.lit(d(since)), F.lit(d(until))).alias("m")).first()
    assert r.m == months


def test_parse_lines_odd_rows(spark):
    # Made-up delivered lines, several of them deliberately broken.
    lines = [
        ("posting_1.csv", 1, "ROW_NUMBER;OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"),
        ("posting_1.csv", 2, "0;2018-01-09;3;1;100.00;100.00"),
        ("posting_1.csv", 3, "1;2018-02-30;3;1;1.00;1.00"),
        ("posting_1.csv", 4, "2;2018-01-09;;1;1.00;1.00"),
        ("posting_1.csv", 5, "3;2018-01-09;3;1;abc;1.00"),
        ("posting_1.csv", 6, "4;2018-01-09;3;1;1,50;1.00"),
        ("posting_1.csv", 7, "5;2018-01-09;3;1;1.00;1.00\r"),
        ("posting_1.csv", 8, ""),
        ("posting_1.csv", 9, "6;2018-01-09;3;1;1.00"),
        ("posting_1.csv", 10, " 7;2018-01-09;3;1;;"),
        ("posting_1.csv", 11, "﻿8;2018-01-09;3;1;1.00;1.00"),
        ("posting_1.csv", 12, "9;2018-01-09;3;1;1.005;1.00"),
        ("balance_1.csv", 1, "ROW_NUMBER;ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"),
        ("balance_1.csv", 2, "0;31.12.2017;1;;-5.50"),
        ("balance_1.csv", 3, "1;2017-12-31;1;1;5.50"),
        ("rate_1.csv", 1, "ROW_NUMBER;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM"),
        ("rate_1.csv", 2, "0;2018-01-01;;2;57.12345678;840"),
        ("rate_1.csv", 3, "1;2018-01-01;2018-01-05;2;57.1;8400"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    posting = {r.line_no: r.error_code for r in parse_lines(df, POSTING_FILE).collect()}
    assert posting == {2: None, 3: "BAD_DATE", 4: "NULL_KEY", 5: "BAD_NUMBER", 6: "BAD_NUMBER",
                       7: "BAD_NUMBER", 9: "FIELD_COUNT", 10: "BAD_NUMBER", 11: "BAD_NUMBER", 12: "BAD_NUMBER"}
    balance = {r.line_no: (r.error_code, r.on_date) for r in parse_lines(df, BALANCE_FILE).collect()}
    assert balance == {2: (None, d("2017-12-31")), 3: ("BAD_DATE", None)}
    rate = {r.line_no: r.error_code for r in bad_lines(parse_lines(df, RATE_FILE)).collect()}
    assert rate == {3: "BAD_NUMBER"}


def test_replace_slices_touches_only_its_slices(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    rows = spark.createDataFrame([(1, d("2018-01-01")), (2, d("2018-01-02")), (3, d("2018-01-03"))], "v int, day date")
    wh.replace_slices("dm", "t", rows, ["day"], [(d("2018-01-01"),), (d("2018-01-02"),), (d("2018-01-03"),)])
    new = spark.createDataFrame([(20, d("2018-01-02"))], "v int, day date")
    wh.replace_slices("dm", "t", new, ["day"], [(d("2018-01-02"),), (d("2018-01-03"),)])
    assert sorted((r.v, r.day) for r in wh.read("dm", "t").collect()) == [(1, d("2018-01-01")), (20, d("2018-01-02"))]
