"""Independent SQL statements of what the load and mart jobs compute.

Each constant is plain SQL (DuckDB dialect) over the delivered tables,
registered as views under their own names. The tests run them in DuckDB
and compare the result with the Spark job, row for row and value for
value. They restate the rules in a second, set-based form (window
ranking instead of ``max_by``, a UNION of two leg scans instead of
``inline``), so a shared mistake is unlikely.
"""

# The six detail tables as the loads leave them.
LOADED_TABLES_SQL = """
loaded_postings AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM (
    SELECT oper_date, credit_account_rk, debet_account_rk, load_id,
           CAST(SUM(credit_amount) AS DECIMAL(18,2)) AS credit_amount,
           CAST(SUM(debet_amount) AS DECIMAL(18,2)) AS debet_amount,
           ROW_NUMBER() OVER (PARTITION BY oper_date, credit_account_rk, debet_account_rk
                              ORDER BY load_id DESC) AS rn
    FROM ft_posting_f
    WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
    GROUP BY oper_date, credit_account_rk, debet_account_rk, load_id) x
  WHERE rn = 1),
loaded_balances AS (
  SELECT on_date, account_rk, currency_rk, balance_out FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY on_date, account_rk
                                 ORDER BY load_id DESC, row_number DESC) AS rn
    FROM ft_balance_f WHERE on_date IS NOT NULL AND account_rk IS NOT NULL) x
  WHERE rn = 1),
loaded_accounts AS (
  SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type,
         currency_rk, currency_code FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY data_actual_date, account_rk
                                 ORDER BY load_id DESC, row_number DESC) AS rn
    FROM md_account_d
    WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL
      AND account_number IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL
      AND currency_code IS NOT NULL AND length(account_number) <= 20 AND length(char_type) <= 1
      AND length(currency_code) <= 3) x
  WHERE rn = 1),
loaded_currencies AS (
  SELECT currency_rk, data_actual_date, data_actual_end_date, currency_code, code_iso_char FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY currency_rk, data_actual_date
                                 ORDER BY data_actual_end_date DESC NULLS FIRST,
                                          currency_code DESC NULLS FIRST,
                                          code_iso_char DESC NULLS FIRST) AS rn
    FROM md_currency_d
    WHERE currency_rk IS NOT NULL AND data_actual_date IS NOT NULL
      AND (currency_code IS NULL OR length(currency_code) <= 3)
      AND (code_iso_char IS NULL OR length(code_iso_char) <= 3)) x
  WHERE rn = 1),
loaded_rates AS (
  SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY row_number) AS rn
    FROM md_exchange_rate_d
    WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
      AND (code_iso_num IS NULL OR length(code_iso_num) <= 3)) x
  WHERE rn = 1),
loaded_ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ledger_account, start_date
                                 ORDER BY end_date DESC NULLS FIRST) AS rn
    FROM md_ledger_account_s
    WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL
      AND coalesce(length(chapter), 0) <= 1 AND coalesce(length(chapter_name), 0) <= 16
      AND coalesce(length(section_name), 0) <= 22 AND coalesce(length(subsection_name), 0) <= 21
      AND coalesce(length(ledger1_account_name), 0) <= 47
      AND coalesce(length(ledger_account_name), 0) <= 153
      AND coalesce(length(characteristic), 0) <= 1 AND coalesce(length(pair_account), 0) <= 5
      AND coalesce(length(min_term), 0) <= 1 AND coalesce(length(min_term_measure), 0) <= 1
      AND coalesce(length(max_term), 0) <= 1 AND coalesce(length(max_term_measure), 0) <= 1
      AND coalesce(length(ledger_acc_full_name_translit), 0) <= 1
      AND coalesce(length(is_revaluation), 0) <= 1 AND coalesce(length(is_correct), 0) <= 1) x
  WHERE rn = 1)
"""

LOAD_POSTINGS_SQL = "WITH " + LOADED_TABLES_SQL + "SELECT * FROM loaded_postings"
LOAD_BALANCES_SQL = "WITH " + LOADED_TABLES_SQL + "SELECT * FROM loaded_balances"
LOAD_ACCOUNTS_SQL = "WITH " + LOADED_TABLES_SQL + "SELECT * FROM loaded_accounts"
LOAD_CURRENCIES_SQL = "WITH " + LOADED_TABLES_SQL + "SELECT * FROM loaded_currencies"
LOAD_RATES_SQL = "WITH " + LOADED_TABLES_SQL + "SELECT * FROM loaded_rates"
LOAD_LEDGER_SQL = "WITH " + LOADED_TABLES_SQL + "SELECT * FROM loaded_ledger"

# Posting legs, legs with account version and rate, and the daily turnover mart.
TURNOVER_CTES_SQL = LOADED_TABLES_SQL + """,
legs AS (
  SELECT oper_date, debet_account_rk AS account_rk, 'D' AS side, debet_amount AS amount,
         credit_account_rk, debet_account_rk FROM loaded_postings
  UNION ALL
  SELECT oper_date, credit_account_rk, 'C', credit_amount, credit_account_rk, debet_account_rk
  FROM loaded_postings),
local_legs AS (
  SELECT l.oper_date, l.account_rk, l.side, a.account_number, a.currency_rk,
         r.reduced_cource AS rate, l.amount,
         CAST(l.amount AS DECIMAL(20,2)) * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS local_amount
  FROM legs l
  JOIN loaded_accounts a ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN loaded_rates r ON r.currency_rk = a.currency_rk
   AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date),
turnover_sums AS (
  SELECT oper_date AS on_date, account_rk AS account_id, account_number,
         CAST(ROUND(SUM(CASE WHEN side = 'D' THEN local_amount END), 8) AS DECIMAL(33,8)) AS debet_amount,
         CAST(ROUND(SUM(CASE WHEN side = 'C' THEN local_amount END), 8) AS DECIMAL(33,8)) AS credit_amount
  FROM local_legs GROUP BY 1, 2, 3),
turnover AS (
  SELECT on_date, account_id, account_number,
         debet_amount, CAST(ROUND(debet_amount * 0.001, 8) AS DECIMAL(23,8)) AS debet_amount_ths,
         credit_amount, CAST(ROUND(credit_amount * 0.001, 8) AS DECIMAL(23,8)) AS credit_amount_ths
  FROM turnover_sums WHERE debet_amount IS NOT NULL OR credit_amount IS NOT NULL)
"""

POSTING_LEGS_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT oper_date, account_rk, side, amount, credit_account_rk, debet_account_rk FROM legs"""

LEGS_IN_LOCAL_CURRENCY_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT oper_date, account_rk, side, account_number, currency_rk, rate, amount,
       CAST(local_amount AS DECIMAL(33,10)) AS local_amount FROM local_legs"""

ACCOUNT_TURNOVER_SQL = "WITH " + TURNOVER_CTES_SQL + "SELECT * FROM turnover"

TURNOVER_FOR_DAY_SQL = "WITH " + TURNOVER_CTES_SQL + """
SELECT * FROM turnover WHERE on_date = DATE '2018-01-10'"""
