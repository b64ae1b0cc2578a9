"""Independent SQL statements (DuckDB dialect) for the intake, table, preparation,
check and report jobs. See ``expected_sql`` for how they are used."""

from ..specs import BALANCE_FILE, POSTING_FILE, RATE_FILE, REPORT_MEASURES
from .expected_sql import LOADED_TABLES_SQL, TURNOVER_CTES_SQL

_POSTING_KEYS_NOT_NULL = ("oper_date IS NOT NULL AND credit_account_rk IS NOT NULL "
                          "AND debet_account_rk IS NOT NULL")

RELOAD_REPLACES_POSTINGS_SQL = "WITH " + LOADED_TABLES_SQL + f""",
first_load AS (
  SELECT oper_date, credit_account_rk, debet_account_rk,
         CAST(SUM(credit_amount) AS DECIMAL(18,2)) AS credit_amount,
         CAST(SUM(debet_amount) AS DECIMAL(18,2)) AS debet_amount
  FROM ft_posting_f
  WHERE load_id = (SELECT MIN(load_id) FROM ft_posting_f) AND {_POSTING_KEYS_NOT_NULL}
  GROUP BY 1, 2, 3)
SELECT p.* FROM loaded_postings p
WHERE NOT EXISTS (SELECT 1 FROM first_load f WHERE f.oper_date = p.oper_date
                  AND f.credit_account_rk = p.credit_account_rk AND f.debet_account_rk = p.debet_account_rk)
UNION ALL SELECT * FROM first_load"""

CONSOLIDATE_POSTING_KEYS_SQL = f"""
SELECT load_id, oper_date, credit_account_rk, debet_account_rk, MIN(row_number) AS row_number,
       CAST(SUM(credit_amount) AS DECIMAL(18,2)) AS credit_amount,
       CAST(SUM(debet_amount) AS DECIMAL(18,2)) AS debet_amount, COUNT(*) AS rows
FROM ft_posting_f WHERE {_POSTING_KEYS_NOT_NULL}
GROUP BY 1, 2, 3, 4"""

LEDGER_MONTH_AGGREGATE_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, substr(account_number, 1, 5) AS ledger_account,
       COUNT(DISTINCT account_id) AS accounts, COUNT(*) AS days,
       CAST(SUM(debet_amount) AS DECIMAL(33,8)) AS debet_amount,
       CAST(SUM(credit_amount) AS DECIMAL(33,8)) AS credit_amount
FROM turnover GROUP BY 1, 2"""

COPY_PERIOD_POSTINGS_SQL = "WITH " + LOADED_TABLES_SQL + """
SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount, credit_amount
FROM loaded_postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'"""

_ACCOUNT_COLS = ("data_actual_date, data_actual_end_date, account_rk, account_number, char_type, "
                 "currency_rk, currency_code")

MERGE_INSERT_ACCOUNTS_SQL = f"""
WITH target AS (
  SELECT {_ACCOUNT_COLS} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY data_actual_date, account_rk
                                 ORDER BY load_id DESC, row_number DESC) AS rn
    FROM md_account_d
    WHERE load_id < (SELECT MAX(load_id) FROM md_account_d)
      AND data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL
      AND account_number IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL
      AND currency_code IS NOT NULL AND length(account_number) <= 20 AND length(char_type) <= 1
      AND length(currency_code) <= 3) x
  WHERE rn = 1),
src AS (SELECT {_ACCOUNT_COLS} FROM md_account_d WHERE load_id = (SELECT MAX(load_id) FROM md_account_d))
SELECT * FROM target
UNION ALL
SELECT * FROM src s WHERE NOT EXISTS (
  SELECT 1 FROM target t WHERE t.data_actual_date = s.data_actual_date AND t.account_rk = s.account_rk)"""

MERGE_UPDATE_BALANCES_SQL = """
WITH target AS (
  SELECT on_date, account_rk, currency_rk, balance_out FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY on_date, account_rk ORDER BY load_id DESC, row_number DESC) AS rn
    FROM ft_balance_f
    WHERE load_id < (SELECT MAX(load_id) FROM ft_balance_f) AND on_date IS NOT NULL AND account_rk IS NOT NULL) x
  WHERE rn = 1),
src AS (SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM ft_balance_f
        WHERE load_id = (SELECT MAX(load_id) FROM ft_balance_f))
SELECT t.on_date, t.account_rk,
       CASE WHEN s.account_rk IS NOT NULL THEN s.currency_rk ELSE t.currency_rk END AS currency_rk,
       CASE WHEN s.account_rk IS NOT NULL THEN s.balance_out ELSE t.balance_out END AS balance_out
FROM target t LEFT JOIN src s ON s.on_date = t.on_date AND s.account_rk = t.account_rk"""


def _rates_half(cond: str) -> str:
    return f"""
  SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY row_number) AS rn
    FROM md_exchange_rate_d, m
    WHERE {cond} AND data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
      AND (code_iso_num IS NULL OR length(code_iso_num) <= 3)) x
  WHERE rn = 1"""


MERGE_RATES_SQL = f"""
WITH m AS (SELECT median(row_number) AS med FROM md_exchange_rate_d),
t AS ({_rates_half("row_number < med")}),
s AS ({_rates_half("row_number >= med")})
SELECT COALESCE(t.data_actual_date, s.data_actual_date) AS data_actual_date,
       CASE WHEN s.currency_rk IS NOT NULL THEN s.data_actual_end_date ELSE t.data_actual_end_date END AS data_actual_end_date,
       COALESCE(t.currency_rk, s.currency_rk) AS currency_rk,
       CASE WHEN s.currency_rk IS NOT NULL THEN s.reduced_cource ELSE t.reduced_cource END AS reduced_cource,
       CASE WHEN s.currency_rk IS NOT NULL THEN s.code_iso_num ELSE t.code_iso_num END AS code_iso_num
FROM t FULL OUTER JOIN s ON t.data_actual_date = s.data_actual_date AND t.currency_rk = s.currency_rk"""

ASSIGN_POSTING_IDS_SQL = "WITH " + LOADED_TABLES_SQL + """
SELECT ROW_NUMBER() OVER (ORDER BY oper_date, credit_account_rk, debet_account_rk) AS posting_id, *
FROM loaded_postings"""

AUDIT_TRAIL_SQL = "SELECT * FROM load_logs WHERE log_type = 'INFO'"

LOAD_FAILURE_SUMMARY_SQL = """
SELECT source, COUNT(*) FILTER (WHERE action = 'FINISH') AS finished,
       COUNT(*) FILTER (WHERE action = 'ERROR') AS errors,
       MAX(CASE WHEN action = 'ERROR' THEN action_datetime END) AS last_error
FROM load_logs WHERE source IS NOT NULL AND source <> 'all' GROUP BY source"""

DISCIPLINE_COUNTS_SQL = "SELECT discipline, COUNT(*) AS count FROM athletes GROUP BY discipline"

SELECTED_DISCIPLINE_COUNTS_SQL = """
SELECT c.discipline, c.count
FROM (SELECT discipline, COUNT(*) AS count FROM athletes GROUP BY discipline) c
JOIN disciplines d ON d.discipline = c.discipline"""

_NORMAL = "lower(regexp_replace(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

DISCIPLINE_COUNTS_NORMALIZED_SQL = f"""
SELECT {_NORMAL.format('d.discipline')} AS discipline,
       (SELECT COUNT(*) FROM athletes a WHERE a.discipline IS NOT NULL
          AND {_NORMAL.format('a.discipline')} = {_NORMAL.format('d.discipline')}) AS count
FROM disciplines d"""

DISCIPLINES_TSV_SQL = """
SELECT 'row_id' || chr(9) || 'discipline' || chr(9) || 'season' AS line
UNION ALL
SELECT CAST(row_id AS VARCHAR) || chr(9) || discipline || chr(9) || season FROM disciplines"""


# ------------------------------------------------------------ line parsing
def _field_sql(i: int) -> str:
    return f"parts[{i + 1}]"


def _typed_sql(kind: str, f: str, pattern: str) -> str:
    if kind == "int":
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]{{1,19}}') THEN TRY_CAST({f} AS BIGINT) END"
    if kind == "date":
        fmt = "%Y-%m-%d" if pattern == "yyyy-MM-dd" else "%d.%m.%Y"
        shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}" if pattern == "yyyy-MM-dd" else "[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}"
        return f"CASE WHEN regexp_full_match({f}, '{shape}') THEN CAST(try_strptime({f}, '{fmt}') AS DATE) END"
    if kind.startswith("dec:"):
        p, s = (int(x) for x in kind[4:].split(","))
        return (f"CASE WHEN regexp_full_match({f}, '-?[0-9]{{1,{p - s}}}(\\.[0-9]{{1,{s}}})?') "
                f"THEN TRY_CAST({f} AS DECIMAL({p},{s})) END")
    if kind.startswith("text:"):
        return f"CASE WHEN length({f}) <= {int(kind[5:])} THEN {f} END"
    raise ValueError(kind)


def parse_sql(layout) -> str:
    """Every data line of the layout's files: typed fields and the first failing check."""
    n = len(layout.fields)
    typed, null_key, bad_date, bad_number = [], [], [], []
    for i, (name, kind) in enumerate(zip(layout.fields, layout.kinds)):
        f = _field_sql(i)
        t = _typed_sql(kind, f, layout.pattern)
        typed.append(f"CASE WHEN len(parts) = {n} AND {f} <> '' THEN {t} END AS {name}")
        fails = f"({f} <> '' AND ({t}) IS NULL)"
        if name in layout.keys:
            null_key.append(f"{f} = ''")
        elif name in layout.required:
            bad_number.append(f"{f} = ''")
        (bad_date if kind == "date" else bad_number).append(fails)
    code = (f"CASE WHEN len(parts) <> {n} THEN 'FIELD_COUNT' "
            f"WHEN {' OR '.join(null_key)} THEN 'NULL_KEY' "
            f"WHEN {' OR '.join(bad_date) or 'false'} THEN 'BAD_DATE' "
            f"WHEN {' OR '.join(bad_number)} THEN 'BAD_NUMBER' END")
    return f"""
SELECT file_name, line_no, line, {', '.join(typed)}, {code} AS error_code FROM (
  SELECT file_name, line_no, line, string_split(line, ';') AS parts FROM extract_lines
  WHERE starts_with(file_name, '{layout.prefix}') AND line_no > 1
    AND NOT regexp_full_match(line, '\\s*')) x"""


PARSE_POSTING_LINES_SQL = f"""
SELECT file_name, line_no, {', '.join(POSTING_FILE.fields)} FROM ({parse_sql(POSTING_FILE)}) y
WHERE error_code IS NULL"""

QUARANTINE_EXTRACT_LINES_SQL = " UNION ALL ".join(
    f"SELECT file_name, line_no, line, error_code FROM ({parse_sql(lay)}) y WHERE error_code IS NOT NULL"
    for lay in (POSTING_FILE, BALANCE_FILE, RATE_FILE))

COERCE_BALANCE_LINES_SQL = f"""
SELECT file_name, line_no, error_code IS NULL AS ok,
       {', '.join(f'CASE WHEN error_code IS NULL THEN {c} END AS {c}' for c in BALANCE_FILE.fields)}
FROM ({parse_sql(BALANCE_FILE)}) y"""

_ACCOUNT_NOT_NULL = ("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
                     "char_type", "currency_rk", "currency_code")
_ACCOUNT_LENGTH = {"account_number": 20, "char_type": 1, "currency_code": 3}

ENFORCE_ACCOUNT_CONSTRAINTS_SQL = "SELECT DISTINCT load_id, row_number, rule FROM (" + " UNION ALL ".join(
    [f"SELECT load_id, row_number, 'NOT_NULL:{c}' AS rule FROM md_account_d WHERE {c} IS NULL"
     for c in _ACCOUNT_NOT_NULL]
    + [f"SELECT load_id, row_number, 'LENGTH:{c}' FROM md_account_d WHERE length({c}) > {n}"
       for c, n in _ACCOUNT_LENGTH.items()]
    + ["""SELECT a.load_id, a.row_number, 'DUPLICATE_KEY' FROM md_account_d a
          JOIN (SELECT load_id, data_actual_date, account_rk FROM md_account_d
                WHERE data_actual_date IS NOT NULL AND account_rk IS NOT NULL
                GROUP BY 1, 2, 3 HAVING COUNT(*) > 1) d
          ON d.load_id = a.load_id AND d.data_actual_date = a.data_actual_date AND d.account_rk = a.account_rk""",
       "SELECT load_id, row_number, 'END_BEFORE_START' FROM md_account_d WHERE data_actual_end_date < data_actual_date"]
) + ") x"

# --------------------------------------------------------------- preparation
STANDARDIZE_ACCOUNT_TEXT_SQL = """
SELECT load_id, row_number, account_rk,
       regexp_replace(account_number, '\\s+', '', 'g') AS account_number_clean,
       translate(upper(regexp_replace(char_type, '^\\s+|\\s+$', '', 'g')), 'АП', 'AP') AS char_type_clean,
       CASE WHEN length(regexp_replace(currency_code, '^\\s+|\\s+$', '', 'g')) < 3
            THEN lpad(regexp_replace(currency_code, '^\\s+|\\s+$', '', 'g'), 3, '0')
            ELSE regexp_replace(currency_code, '^\\s+|\\s+$', '', 'g') END AS currency_code_clean
FROM md_account_d"""

SPLIT_ACCOUNT_NUMBER_SQL = "WITH " + LOADED_TABLES_SQL + """
SELECT account_rk, data_actual_date, substr(account_number, 1, 5) AS ledger_account,
       substr(account_number, 6, 3) AS currency_part, substr(account_number, 9, 1) AS control_digit,
       substr(account_number, 10, 4) AS branch, substr(account_number, 14, 7) AS serial,
       regexp_full_match(account_number, '[0-9]{20}') AS well_formed,
       substr(account_number, 6, 3) = currency_code AS currency_matches
FROM loaded_accounts"""

_PROFILED = ("row_number", "load_id", "data_actual_date", "data_actual_end_date", "account_rk",
             "account_number", "char_type", "currency_rk", "currency_code")

PROFILE_EXTRACT_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE v IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE regexp_full_match(v, '[0-9]+')) AS numeric,
       COUNT(*) FILTER (WHERE regexp_full_match(v, '\\p{{L}}+')) AS alphabetic,
       CAST(MIN(length(v)) AS INTEGER) AS min_length, CAST(MAX(length(v)) AS INTEGER) AS max_length,
       COUNT(DISTINCT v) AS distinct_values
FROM (SELECT CAST({c} AS VARCHAR) AS v FROM md_account_d) x""" for c in _PROFILED)

POSTING_CALENDAR_SQL = "WITH " + LOADED_TABLES_SQL + """
SELECT oper_date, credit_account_rk, debet_account_rk,
       CAST(year(oper_date) AS INTEGER) AS year, CAST(quarter(oper_date) AS INTEGER) AS quarter,
       CAST(month(oper_date) AS INTEGER) AS month,
       CAST(date_trunc('month', oper_date) AS DATE) AS month_start, last_day(oper_date) AS month_end,
       CAST(date_trunc('month', oper_date) - INTERVAL 1 DAY AS DATE) AS previous_month_end,
       CAST(isodow(oper_date) AS INTEGER) AS iso_week_day, oper_date = last_day(oper_date) AS is_month_end
FROM loaded_postings"""


def _months_sql(a: str, b: str) -> str:
    raw = f"((year({b}) - year({a})) * 12 + month({b}) - month({a}))"
    return (f"CASE WHEN day({b}) >= day({a}) OR {b} = last_day({b}) THEN {raw} ELSE {raw} - 1 END")


ACCOUNT_TENURE_SQL = "WITH " + LOADED_TABLES_SQL + f""",
per AS (
  SELECT account_rk, MIN(data_actual_date) AS opened,
         bool_or(DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date) AS active
  FROM loaded_accounts GROUP BY account_rk)
SELECT account_rk, opened, CAST(DATE '2018-01-31' - opened AS INTEGER) AS age_days,
       CAST(CASE WHEN opened <= DATE '2018-01-31' THEN {_months_sql('opened', "DATE '2018-01-31'")}
                 ELSE -({_months_sql("DATE '2018-01-31'", 'opened')}) END AS INTEGER) AS age_months,
       COALESCE(active, false) AS active
FROM per"""

RECODE_CURRENCY_SQL = "WITH " + LOADED_TABLES_SQL + """
SELECT b.on_date, b.account_rk, b.currency_rk,
       CASE WHEN c.currency_rk IS NOT NULL THEN c.code_iso_char ELSE 'UNKNOWN' END AS code_iso_char,
       c.currency_rk IS NOT NULL AS matched
FROM loaded_balances b
LEFT JOIN loaded_currencies c ON c.currency_rk = b.currency_rk
 AND b.on_date BETWEEN c.data_actual_date AND COALESCE(c.data_actual_end_date, DATE '2050-12-31')
QUALIFY ROW_NUMBER() OVER (PARTITION BY b.on_date, b.account_rk ORDER BY c.data_actual_date DESC NULLS LAST) = 1"""

FORMAT_TURNOVER_FEED_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT strftime(on_date, '%d.%m.%Y') || '|' || account_number || '|'
       || COALESCE(CAST(ROUND(debet_amount, 2) AS VARCHAR), '') || '|'
       || COALESCE(CAST(ROUND(credit_amount, 2) AS VARCHAR), '') AS line
FROM turnover"""

# ------------------------------------------------------------------ checks
DAILY_DEBIT_CREDIT_GAP_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT on_date, CAST(COALESCE(SUM(debet_amount), 0) AS DECIMAL(33,8)) AS total_debet,
       CAST(COALESCE(SUM(credit_amount), 0) AS DECIMAL(33,8)) AS total_credit,
       CAST(COALESCE(SUM(debet_amount), 0) - COALESCE(SUM(credit_amount), 0) AS DECIMAL(34,8)) AS gap
FROM turnover GROUP BY on_date"""

UNMATCHED_POSTING_LEGS_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT l.oper_date, l.credit_account_rk, l.debet_account_rk, l.side, l.account_rk, l.amount,
       CASE WHEN EXISTS (SELECT 1 FROM loaded_accounts a WHERE a.account_rk = l.account_rk)
            THEN 'NOT_VALID_ON_DATE' ELSE 'UNKNOWN_ACCOUNT' END AS reason
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM loaded_accounts a WHERE a.account_rk = l.account_rk
                  AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)"""

MISSING_RATE_LEGS_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT l.oper_date, l.account_rk, l.side, a.currency_rk, l.amount
FROM legs l
JOIN loaded_accounts a ON a.account_rk = l.account_rk
 AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN loaded_rates r ON r.currency_rk = a.currency_rk
 AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
WHERE r.reduced_cource IS NULL AND a.currency_code NOT IN ('643', '810')"""

OVERLAPPING_VERSIONS_SQL = "WITH " + LOADED_TABLES_SQL + """
SELECT 'account' AS kind, a.account_rk AS rk, a.data_actual_date AS first_start,
       b.data_actual_date AS second_start,
       CAST(LEAST(a.data_actual_end_date, b.data_actual_end_date) - b.data_actual_date + 1 AS INTEGER) AS overlap_days
FROM loaded_accounts a JOIN loaded_accounts b ON a.account_rk = b.account_rk
 AND a.data_actual_date < b.data_actual_date AND b.data_actual_date <= a.data_actual_end_date
 AND b.data_actual_end_date >= b.data_actual_date
UNION ALL
SELECT 'rate', a.currency_rk, a.data_actual_date, b.data_actual_date,
       CASE WHEN a.data_actual_end_date IS NULL AND b.data_actual_end_date IS NULL THEN NULL
            ELSE CAST(LEAST(COALESCE(a.data_actual_end_date, b.data_actual_end_date),
                            COALESCE(b.data_actual_end_date, a.data_actual_end_date))
                      - b.data_actual_date + 1 AS INTEGER) END
FROM loaded_rates a JOIN loaded_rates b ON a.currency_rk = b.currency_rk
 AND a.data_actual_date < b.data_actual_date
 AND (a.data_actual_end_date IS NULL OR b.data_actual_date <= a.data_actual_end_date)
 AND (b.data_actual_end_date IS NULL OR b.data_actual_end_date >= b.data_actual_date)"""

RATE_GAPS_SQL = "WITH " + LOADED_TABLES_SQL + """,
cur AS (SELECT DISTINCT currency_rk FROM loaded_rates),
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(DATE '2017-01-01', DATE '2019-12-31', INTERVAL 1 DAY) t(d))
SELECT c.currency_rk, d.day FROM cur c CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM loaded_rates r WHERE r.currency_rk = c.currency_rk
                  AND d.day BETWEEN r.data_actual_date AND r.data_actual_end_date)"""

DUPLICATE_POSTING_KEYS_SQL = f"""
SELECT oper_date, credit_account_rk, debet_account_rk, COUNT(*) AS rows, COUNT(DISTINCT load_id) AS loads,
       COUNT(*) - COUNT(DISTINCT (row_number, load_id, received_at, oper_date, credit_account_rk,
                                  debet_account_rk, credit_amount, debet_amount)) AS exact_repeats
FROM ft_posting_f WHERE {_POSTING_KEYS_NOT_NULL}
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""

LATE_POSTINGS_SQL = """
SELECT load_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(received_at AS DATE) - oper_date > 7) AS late_rows,
       CAST(MAX(CAST(received_at AS DATE) - oper_date) AS INTEGER) AS max_lag_days,
       MIN(oper_date) AS oldest_oper_date
FROM ft_posting_f GROUP BY load_id"""

# ----------------------------------------------------------------- reports
LEDGER_CORRESPONDENCE_SQL = "WITH " + TURNOVER_CTES_SQL + """,
leg_ledger AS (
  SELECT l.oper_date, l.credit_account_rk, l.debet_account_rk, l.side, l.amount,
         substr(a.account_number, 1, 5) AS ledger
  FROM legs l JOIN loaded_accounts a ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.oper_date, l.credit_account_rk, l.debet_account_rk, l.side
                             ORDER BY a.data_actual_date DESC) = 1),
p AS (
  SELECT d.oper_date, d.ledger AS debit_ledger, c.ledger AS credit_ledger,
         d.amount AS debet_amount, c.amount AS credit_amount
  FROM leg_ledger d JOIN leg_ledger c ON d.oper_date = c.oper_date
   AND d.credit_account_rk = c.credit_account_rk AND d.debet_account_rk = c.debet_account_rk
   AND d.side = 'D' AND c.side = 'C')
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, debit_ledger, credit_ledger,
       COUNT(*) AS postings, CAST(SUM(debet_amount) AS DECIMAL(28,2)) AS debet_amount,
       CAST(SUM(credit_amount) AS DECIMAL(28,2)) AS credit_amount
FROM p GROUP BY 1, 2, 3"""

TOP_ACCOUNTS_BY_TURNOVER_SQL = "WITH " + TURNOVER_CTES_SQL + """,
per AS (
  SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_id,
         CAST(SUM(COALESCE(debet_amount, 0) + COALESCE(credit_amount, 0)) AS DECIMAL(34,8)) AS turnover
  FROM turnover GROUP BY 1, 2)
SELECT month, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY turnover DESC, account_id) AS INTEGER) AS rank,
       account_id, turnover
FROM per QUALIFY rank <= 10"""

CURRENCY_EXPOSURE_SQL = "WITH " + LOADED_TABLES_SQL + """,
per_row AS (
  SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out,
         SUM(CAST(b.balance_out AS DECIMAL(20,2)) * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(14,8)))) AS local_row
  FROM loaded_balances b LEFT JOIN loaded_rates r ON r.currency_rk = b.currency_rk
   AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  GROUP BY 1, 2, 3, 4)
SELECT on_date, currency_rk, COUNT(*) AS accounts, CAST(SUM(balance_out) AS DECIMAL(28,2)) AS balance,
       CAST(ROUND(SUM(local_row), 2) AS DECIMAL(38,2)) AS local
FROM per_row GROUP BY 1, 2"""

REVALUATION_DIFFERENCE_SQL = "WITH " + LOADED_TABLES_SQL + """,
foreign_accounts AS (SELECT DISTINCT account_rk FROM loaded_accounts WHERE currency_code NOT IN ('643', '810')),
snaps AS (SELECT * FROM loaded_balances
          WHERE on_date = last_day(on_date) AND account_rk IN (SELECT account_rk FROM foreign_accounts)),
pairs AS (
  SELECT account_rk, last_day(CAST(on_date + INTERVAL 1 MONTH AS DATE)) AS month_end, on_date AS p_date,
         currency_rk, balance_out FROM snaps),
rated AS (
  SELECT *,
    (SELECT r.reduced_cource FROM loaded_rates r WHERE r.currency_rk = pairs.currency_rk
       AND pairs.p_date BETWEEN r.data_actual_date AND r.data_actual_end_date
     ORDER BY r.data_actual_date DESC LIMIT 1) AS rate_p,
    (SELECT r.reduced_cource FROM loaded_rates r WHERE r.currency_rk = pairs.currency_rk
       AND pairs.month_end BETWEEN r.data_actual_date AND r.data_actual_end_date
     ORDER BY r.data_actual_date DESC LIMIT 1) AS rate_e
  FROM pairs)
SELECT account_rk, month_end,
       CAST(ROUND(CAST(balance_out AS DECIMAL(20,2)) * (rate_e - rate_p), 2) AS DECIMAL(38,2)) AS revaluation
FROM rated"""

LATE_ARRIVAL_MONITOR_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(received_at AS DATE) - oper_date > 7) AS late_rows
FROM ft_posting_f GROUP BY 1"""

def _unquoted(i: int) -> str:
    f = f"parts[{i + 1}]"
    return f"CASE WHEN regexp_full_match({f}, '\".*\"') THEN substr({f}, 2, length({f}) - 2) ELSE {f} END"


_REPORT_FIELDS = ("from_date", "to_date", "ledger_account", "chapter", "char_type") + REPORT_MEASURES
_REPORT_TYPED = {
    "from_date": f"CAST(CASE WHEN regexp_full_match({_unquoted(0)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 f"THEN try_strptime({_unquoted(0)}, '%Y-%m-%d') END AS DATE)",
    "to_date": f"CAST(CASE WHEN regexp_full_match({_unquoted(1)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
               f"THEN try_strptime({_unquoted(1)}, '%Y-%m-%d') END AS DATE)",
    "ledger_account": _unquoted(2), "chapter": _unquoted(3), "char_type": _unquoted(4),
    **{m: f"CASE WHEN regexp_full_match({_unquoted(5 + i)}, '-?[0-9]{{1,15}}(\\.[0-9]{{1,8}})?') "
          f"THEN TRY_CAST({_unquoted(5 + i)} AS DECIMAL(23,8)) END"
       for i, m in enumerate(REPORT_MEASURES)},
}

IMPORT_F101_CSV_SQL = f"""
WITH d AS (SELECT file_name, string_split(line, ';') AS parts FROM extract_lines
           WHERE starts_with(file_name, 'report_') AND line_no > 1),
t AS (SELECT file_name, len(parts) AS n, {', '.join(f'{v} AS {k}' for k, v in _REPORT_TYPED.items())} FROM d),
c AS (SELECT *, COALESCE(n = 17 AND from_date IS NOT NULL AND to_date IS NOT NULL
                         AND length(ledger_account) > 0 AND length(char_type) > 0
                         AND {' AND '.join(f'{m} IS NOT NULL' for m in REPORT_MEASURES)}, false) AS ok FROM t)
SELECT file_name, {', '.join(_REPORT_FIELDS)} FROM c
WHERE file_name IN (SELECT file_name FROM c GROUP BY file_name HAVING bool_and(ok))"""

POSTING_LOAD_REJECTS_SQL = """
SELECT load_id, row_number, oper_date, credit_account_rk, debet_account_rk,
       list_extract(rules, 1) AS error_code, array_to_string(rules, ', ') AS error_message
FROM (SELECT *, list_filter([CASE WHEN oper_date IS NULL THEN 'NOT_NULL:oper_date' END,
                             CASE WHEN credit_account_rk IS NULL THEN 'NOT_NULL:credit_account_rk' END,
                             CASE WHEN debet_account_rk IS NULL THEN 'NOT_NULL:debet_account_rk' END],
                            lambda x: x IS NOT NULL) AS rules
      FROM ft_posting_f) t
WHERE len(rules) > 0"""
