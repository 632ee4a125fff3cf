"""The ledger queries as SQL table functions.

:func:`register_sql_functions` publishes the cleaned ledgers as temporary
views and defines temporary SQL functions over them, so analysts can ask

    SELECT * FROM ledger_pending('march 2024', 0)
    SELECT * FROM ledger_balance('', 2024)

with ``''`` and ``0`` meaning "not given", the month winning over the year,
and no period meaning all time.  Function bodies are plain SQL, so Catalyst
plans them like any other query (filters reach the views' sources).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook.functions.months import CANONICAL_PREFIXES, MONTH_WORDS

_WS = (
    "[\\\\t\\\\n\\\\x0B\\\\f\\\\r\\\\x1C-\\\\x1F \\\\x{85}\\\\x{A0}\\\\x{1680}\\\\x{2000}-\\\\x{200A}"
    "\\\\x{2028}\\\\x{2029}\\\\x{202F}\\\\x{205F}\\\\x{3000}]"
)


def _words_map() -> str:
    pairs = ", ".join(f"'{k}', '{v}'" for k, v in MONTH_WORDS.items())
    return f"map({pairs})"


def _norm_sql(arg: str) -> str:
    s = f"regexp_replace({arg}, '^{_WS}+|{_WS}+$', '')"
    pat = f"'^([A-Za-z]+){_WS[:-1]}_]([0-9]{{4}})$'"
    word = f"try_element_at({_words_map()}, lower(regexp_extract({s}, {pat}, 1)))"
    return (
        f"CASE WHEN {word} IS NOT NULL THEN concat({word}, '_', regexp_extract({s}, {pat}, 2)) "
        f"ELSE {s} END"
    )


def _period(month_arg: str = "m", year_arg: str = "y") -> str:
    return (
        f"CASE WHEN coalesce({month_arg}, '') <> '' THEN lower(month) = lower({_norm_sql(month_arg)}) "
        f"WHEN coalesce({year_arg}, 0) <> 0 THEN year = {year_arg} ELSE TRUE END"
    )


_MONTH_KEY = (
    "named_struct('y', CASE WHEN size(split(month, '_', -1)) = 2 THEN split(month, '_', -1)[1] ELSE '0' END, "
    "'i', coalesce(try_element_at(map(" + ", ".join(f"'{p}', {i}" for i, p in enumerate(CANONICAL_PREFIXES))
    + "), CASE WHEN size(split(month, '_', -1)) = 2 THEN split(month, '_', -1)[0] ELSE month END), 99), "
    "'l', month)"
)

FUNCTIONS = {
    "ledger_months": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_months()
        RETURNS TABLE (society_id BIGINT, month STRING, position BIGINT)
        RETURN SELECT society_id, month,
                      row_number() OVER (PARTITION BY society_id ORDER BY {_MONTH_KEY}) AS position
               FROM (SELECT DISTINCT society_id, month FROM ledger_dues)""",
    "ledger_pending": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_pending(m STRING, y BIGINT)
        RETURNS TABLE (society_id BIGINT, load_id BIGINT, sheet_row BIGINT, month STRING,
                       flat_number BIGINT, name STRING, amount_due DECIMAL(18,2), late_charges DECIMAL(18,2))
        RETURN SELECT society_id, load_id, sheet_row, month, flat_number, name, amount AS amount_due,
                      late_charges
               FROM ledger_dues
               WHERE NOT is_vacant AND NOT is_paid AND {_period()}""",
    "ledger_pending_year": """
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_pending_year(y BIGINT, rate BIGINT)
        RETURNS TABLE (society_id BIGINT, flat_number BIGINT, name STRING, months_pending STRING,
                       months_count BIGINT, total_due DECIMAL(18,2))
        RETURN SELECT society_id, flat_number, name,
                      array_join(transform(array_sort(collect_list(named_struct(
                          'w', workbook, 'r', sheet_row, 'm', month))), x -> x.m), ', ') AS months_pending,
                      count(1) AS months_count,
                      CAST(count(1) * rate AS DECIMAL(18,2)) AS total_due
               FROM ledger_dues
               WHERE NOT is_vacant AND NOT is_paid AND year = y
               GROUP BY society_id, flat_number, name""",
    "ledger_collected": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_collected(m STRING, y BIGINT)
        RETURNS TABLE (society_id BIGINT, load_id BIGINT, sheet_row BIGINT, month STRING,
                       flat_number BIGINT, name STRING, amount DECIMAL(18,2), late_charges DECIMAL(18,2),
                       date TIMESTAMP_NTZ)
        RETURN SELECT society_id, load_id, sheet_row, month, flat_number, name, amount, late_charges, date
               FROM ledger_dues
               WHERE NOT is_vacant AND is_paid AND {_period()}""",
    "ledger_expenses": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_expenses(m STRING, y BIGINT)
        RETURNS TABLE (society_id BIGINT, expense_type STRING, total_amount DECIMAL(18,2),
                       transaction_count BIGINT)
        RETURN SELECT society_id, expense_type, CAST(sum(amount) AS DECIMAL(18,2)), count(1)
               FROM ledger_expenses_rows
               WHERE {_period()}
               GROUP BY society_id, expense_type""",
    "ledger_flat_history": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_flat_history(f BIGINT)
        RETURNS TABLE (society_id BIGINT, flat_number BIGINT, position BIGINT, month STRING, year BIGINT,
                       date TIMESTAMP_NTZ, name STRING, amount DECIMAL(18,2), late_charges DECIMAL(18,2),
                       is_paid BOOLEAN)
        RETURN SELECT society_id, flat_number,
                      row_number() OVER (PARTITION BY society_id, flat_number
                                         ORDER BY {_MONTH_KEY}, workbook, sheet_row) AS position,
                      month, year, date, name, amount, late_charges, is_paid
               FROM ledger_dues
               WHERE flat_number = f""",
    "ledger_balance": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_balance(m STRING, y BIGINT)
        RETURNS TABLE (society_id BIGINT, period STRING, total_collected DECIMAL(18,2),
                       total_expenses DECIMAL(18,2), net_balance DECIMAL(18,2), status STRING)
        RETURN SELECT society_id,
                      CASE WHEN coalesce(m, '') <> '' THEN {_norm_sql('m')}
                           WHEN coalesce(y, 0) <> 0 THEN CAST(y AS STRING) ELSE 'All Time' END,
                      CAST(coalesce(sum(collected), 0) AS DECIMAL(18,2)),
                      CAST(coalesce(sum(spent), 0) AS DECIMAL(18,2)),
                      CAST(coalesce(sum(collected), 0) - coalesce(sum(spent), 0) AS DECIMAL(18,2)),
                      CASE WHEN coalesce(sum(collected), 0) - coalesce(sum(spent), 0) >= 0
                           THEN 'SURPLUS' ELSE 'DEFICIT' END
               FROM (SELECT society_id, CASE WHEN {_period()} THEN amount + late_charges END AS collected,
                            CAST(NULL AS DECIMAL(18,2)) AS spent FROM ledger_dues
                     UNION ALL
                     SELECT society_id, NULL, CASE WHEN {_period()} THEN amount END FROM ledger_expenses_rows)
               GROUP BY society_id""",
    "ledger_flat_summary": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_flat_summary(s BIGINT, f BIGINT)
        RETURNS TABLE (society_id BIGINT, flat_number BIGINT, name STRING, total_paid DECIMAL(18,2),
                       months_count BIGINT)
        RETURN SELECT society_id, flat_number,
                      min_by(name, named_struct('m', {_MONTH_KEY}, 'w', workbook, 'r', sheet_row)),
                      CAST(sum(amount) AS DECIMAL(18,2)), count(1)
               FROM ledger_dues
               WHERE (s = 0 OR society_id = s) AND (f = 0 OR flat_number = f)
               GROUP BY society_id, flat_number""",
    "ledger_grand_total": """
        CREATE OR REPLACE TEMPORARY FUNCTION ledger_grand_total(s BIGINT, y BIGINT)
        RETURNS TABLE (society_id BIGINT, period STRING, pending_flats BIGINT, grand_total_due DECIMAL(18,2))
        RETURN SELECT society_id, CAST(y AS STRING), count_if(unpaid > 0),
                      CAST(sum(unpaid) * 1000 AS DECIMAL(18,2))
               FROM (SELECT society_id, flat_number, name, sum(missed) AS unpaid
                     FROM (SELECT society_id, flat_number, name,
                                  CASE WHEN NOT is_vacant AND NOT is_paid AND year = y THEN 1 ELSE 0 END AS missed
                           FROM ledger_dues
                           WHERE (s = 0 OR society_id = s) AND y <> 0)
                     GROUP BY society_id, flat_number, name)
               GROUP BY society_id""",
}

#: Every flat's account beside its society's arrears of a year.
ACCOUNTS = """
    SELECT f.*, g.pending_flats, g.grand_total_due
    FROM ledger_flat_summary(0, 0) f JOIN ledger_grand_total(0, {year}) g ON f.society_id = g.society_id"""


def register_sql_functions(spark: SparkSession, dues: DataFrame, expenses: DataFrame) -> list[str]:
    """Publish the ledgers as temporary views and define the ledger functions.

    Views: ``ledger_dues``, ``ledger_expenses_rows``.  Returns the function names.
    """
    dues.createOrReplaceTempView("ledger_dues")
    expenses.createOrReplaceTempView("ledger_expenses_rows")
    for stmt in FUNCTIONS.values():
        spark.sql(stmt)
    return list(FUNCTIONS)
