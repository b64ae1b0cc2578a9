"""Table specifications: schemas, keys, constraints and file layouts.

A ``TableSpec`` states what a detail table holds and which rules a row
must pass to be loaded (the database constraints of the warehouse,
re-expressed as a validation pass). An ``ExtractLayout`` states how a
delivered ``;`` file of that table is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
RATE = T.DecimalType(14, 8)
MART = T.DecimalType(23, 8)
TURNOVER = T.DecimalType(33, 8)
LOCAL_AMOUNT = T.DecimalType(33, 10)

# Numeric currency codes of the local currency (current and pre-1998 rouble).
LOCAL_CURRENCY_CODES = ("643", "810")

# An open ledger interval end reads as this date in period checks.
OPEN_END = "2050-12-31"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple
    not_null: tuple = ()
    max_length: dict = field(default_factory=dict)
    partition_by: tuple = ()

    @property
    def columns(self) -> list:
        return [f.name for f in self.schema.fields]


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BALANCE = TableSpec(
    name="ft_balance_f",
    schema=_schema(("on_date", T.DateType()), ("account_rk", T.LongType()),
                   ("currency_rk", T.LongType()), ("balance_out", AMOUNT)),
    key=("on_date", "account_rk"),
    not_null=("on_date", "account_rk"),
    partition_by=("on_date",),
)

POSTING = TableSpec(
    name="ft_posting_f",
    schema=_schema(("oper_date", T.DateType()), ("credit_account_rk", T.LongType()),
                   ("debet_account_rk", T.LongType()), ("credit_amount", AMOUNT),
                   ("debet_amount", AMOUNT)),
    key=("oper_date", "credit_account_rk", "debet_account_rk"),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
    partition_by=("oper_date",),
)

ACCOUNT = TableSpec(
    name="md_account_d",
    schema=_schema(("data_actual_date", T.DateType()), ("data_actual_end_date", T.DateType()),
                   ("account_rk", T.LongType()), ("account_number", T.StringType()),
                   ("char_type", T.StringType()), ("currency_rk", T.LongType()),
                   ("currency_code", T.StringType())),
    key=("data_actual_date", "account_rk"),
    not_null=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
    max_length={"account_number": 20, "char_type": 1, "currency_code": 3},
)

CURRENCY = TableSpec(
    name="md_currency_d",
    schema=_schema(("currency_rk", T.LongType()), ("data_actual_date", T.DateType()),
                   ("data_actual_end_date", T.DateType()), ("currency_code", T.StringType()),
                   ("code_iso_char", T.StringType())),
    key=("currency_rk", "data_actual_date"),
    not_null=("currency_rk", "data_actual_date"),
    max_length={"currency_code": 3, "code_iso_char": 3},
)

RATE_TABLE = TableSpec(
    name="md_exchange_rate_d",
    schema=_schema(("data_actual_date", T.DateType()), ("data_actual_end_date", T.DateType()),
                   ("currency_rk", T.LongType()), ("reduced_cource", RATE),
                   ("code_iso_num", T.StringType())),
    key=("data_actual_date", "currency_rk"),
    not_null=("data_actual_date", "currency_rk"),
    max_length={"code_iso_num": 3},
)

_LEDGER_COLUMNS = (
    ("chapter", T.StringType()), ("chapter_name", T.StringType()),
    ("section_number", T.IntegerType()), ("section_name", T.StringType()),
    ("subsection_name", T.StringType()), ("ledger1_account", T.IntegerType()),
    ("ledger1_account_name", T.StringType()), ("ledger_account", T.IntegerType()),
    ("ledger_account_name", T.StringType()), ("characteristic", T.StringType()),
    ("is_resident", T.IntegerType()), ("is_reserve", T.IntegerType()),
    ("is_reserved", T.IntegerType()), ("is_loan", T.IntegerType()),
    ("is_reserved_assets", T.IntegerType()), ("is_overdue", T.IntegerType()),
    ("is_interest", T.IntegerType()), ("pair_account", T.StringType()),
    ("start_date", T.DateType()), ("end_date", T.DateType()),
    ("is_rub_only", T.IntegerType()), ("min_term", T.StringType()),
    ("min_term_measure", T.StringType()), ("max_term", T.StringType()),
    ("max_term_measure", T.StringType()), ("ledger_acc_full_name_translit", T.StringType()),
    ("is_revaluation", T.StringType()), ("is_correct", T.StringType()),
)

# Length limits of the chart's text columns, in characters.
_LEDGER_LENGTHS = {
    "chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
    "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1,
    "pair_account": 5, "min_term": 1, "min_term_measure": 1, "max_term": 1,
    "max_term_measure": 1, "ledger_acc_full_name_translit": 1, "is_revaluation": 1,
    "is_correct": 1,
}

LEDGER = TableSpec(
    name="md_ledger_account_s",
    schema=_schema(*_LEDGER_COLUMNS),
    key=("ledger_account", "start_date"),
    not_null=("ledger_account", "start_date"),
    max_length=_LEDGER_LENGTHS,
)

DETAIL_SPECS = {s.name: s for s in (BALANCE, CURRENCY, RATE_TABLE, POSTING, ACCOUNT, LEDGER)}

TURNOVER_MART = TableSpec(
    name="dm_account_turnover_f",
    schema=_schema(("account_id", T.LongType()), ("account_number", T.StringType()),
                   ("debet_amount", TURNOVER), ("debet_amount_ths", MART),
                   ("credit_amount", TURNOVER), ("credit_amount_ths", MART),
                   ("on_date", T.DateType())),
    key=("on_date", "account_id", "account_number"),
    partition_by=("on_date",),
)

BALANCE_MART = TableSpec(
    name="dm_account_balance_f",
    schema=_schema(("account_rk", T.LongType()), ("bal_in", MART), ("deb_amt", MART), ("cre_amt", MART),
                   ("bal_out", MART), ("on_date", T.DateType())),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

REPORT_MEASURES = tuple(
    f"{m}_{part}"
    for m in ("bal_in", "deb_amt", "cre_amt", "bal_out")
    for part in ("rub", "curr", "total")
)

REPORT_COLUMNS = ("from_date", "to_date", "ledger_account", "chapter", "char_type") + REPORT_MEASURES

REPORT = TableSpec(
    name="dm_f101_round_f",
    schema=_schema(("ledger_account", T.StringType()), ("chapter", T.StringType()),
                   ("char_type", T.StringType()),
                   *[(m, MART) for m in REPORT_MEASURES],
                   ("from_date", T.DateType()), ("to_date", T.DateType())),
    key=("from_date", "to_date", "ledger_account", "chapter", "char_type"),
    partition_by=("from_date", "to_date"),
)


@dataclass(frozen=True)
class ExtractLayout:
    """How one delivered ``;`` file is written: field names, kinds and date pattern.

    Kinds: ``int`` (digits with optional sign; ``int32`` in 32 bits), ``date`` (a real calendar
    date in ``pattern``), ``dec:P,S`` (plain decimal with '.' and at most S
    places), ``text:N`` (at most N characters), ``text`` (no carriage return). A name in ``required``
    must not be empty; any other empty field is NULL.
    """

    prefix: str
    fields: tuple
    kinds: tuple
    required: tuple
    keys: tuple
    pattern: str = "yyyy-MM-dd"
    target: Optional[str] = None


POSTING_FILE = ExtractLayout(
    prefix="posting_",
    fields=("row_number", "oper_date", "credit_account_rk", "debet_account_rk",
            "credit_amount", "debet_amount"),
    kinds=("int", "date", "int", "int", "dec:18,2", "dec:18,2"),
    required=("row_number", "oper_date", "credit_account_rk", "debet_account_rk"),
    keys=("oper_date", "credit_account_rk", "debet_account_rk"),
    target="ft_posting_f",
)

BALANCE_FILE = ExtractLayout(
    prefix="balance_",
    fields=("row_number", "on_date", "account_rk", "currency_rk", "balance_out"),
    kinds=("int", "date", "int", "int", "dec:18,2"),
    required=("row_number", "on_date", "account_rk"),
    keys=("on_date", "account_rk"),
    pattern="dd.MM.yyyy",
    target="ft_balance_f",
)

RATE_FILE = ExtractLayout(
    prefix="rate_",
    fields=("row_number", "data_actual_date", "data_actual_end_date", "currency_rk",
            "reduced_cource", "code_iso_num"),
    kinds=("int", "date", "date", "int", "dec:14,8", "text:3"),
    required=("row_number", "data_actual_date", "currency_rk"),
    keys=("data_actual_date", "currency_rk"),
    target="md_exchange_rate_d",
)

EXTRACT_LAYOUTS = {lay.prefix: lay for lay in (POSTING_FILE, BALANCE_FILE, RATE_FILE)}


# Files of the dictionaries. They start with a number and end with a date, so a
# line break inside a text leaves no part that looks like a whole line.
ACCOUNT_FILE = ExtractLayout(
    prefix="account_",
    fields=("row_number", "data_actual_date", "account_rk", "account_number", "char_type", "currency_rk",
            "currency_code", "data_actual_end_date"),
    kinds=("int", "date", "int", "text", "text", "int", "text", "date"),
    required=("row_number", "data_actual_date", "account_rk"),
    keys=("data_actual_date", "account_rk"),
    target="md_account_d",
)

CURRENCY_FILE = ExtractLayout(
    prefix="currency_",
    fields=("row_number", "currency_rk", "data_actual_date", "currency_code", "code_iso_char", "data_actual_end_date"),
    kinds=("int", "int", "date", "text", "text", "date"),
    required=("row_number", "currency_rk", "data_actual_date"),
    keys=("currency_rk", "data_actual_date"),
    target="md_currency_d",
)

_LEDGER_KINDS = {T.StringType(): "text", T.IntegerType(): "int32"}
_LEDGER_TEXTS_AND_NUMBERS = tuple((n, _LEDGER_KINDS[t]) for n, t in _LEDGER_COLUMNS if t != T.DateType())

LEDGER_FILE = ExtractLayout(
    prefix="ledger_",
    fields=("row_number", *[n for n, _ in _LEDGER_TEXTS_AND_NUMBERS], "start_date", "end_date"),
    kinds=("int", *[k for _, k in _LEDGER_TEXTS_AND_NUMBERS], "date", "date"),
    required=("row_number", "ledger_account", "start_date"),
    keys=("ledger_account", "start_date"),
    target="md_ledger_account_s",
)

DELIVERY_LAYOUTS = (POSTING_FILE, BALANCE_FILE, RATE_FILE, ACCOUNT_FILE, CURRENCY_FILE, LEDGER_FILE)
