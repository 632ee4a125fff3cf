"""Ingest: raw delivered sheet rows to typed ledgers.

A workbook (one society, one ledger, one year) may be delivered several times;
the latest delivery (greatest ``loaded_at``, then ``load_id``) replaces the
earlier ones.  Delivered rows can be repeated exactly; a repeated
``(load_id, sheet_row)`` counts once.

Plan shape: the latest load of each workbook is found on a tiny aggregate of
``(workbook, load_id, loaded_at)`` (three pruned columns, map-side partial
aggregation), and the big table is semi-joined to it on ``load_id``.  Adaptive
execution measures that side at runtime and broadcasts it when it is small; at
very large scale it stays a shuffled join with skew splitting, so nothing is
broadcast on faith.  Exact repeats are removed by a hash aggregate over the
typed row (``distinct``), combined map-side and shuffled on a hash of the
whole row, which has no hot values even when one society holds a large share
of the rows.  Cell parsing happens once per row, before that shuffle, so the
shuffle carries typed values rather than raw text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.coerce import coerce_money, parse_date, parse_whole
from duesbook.functions.months import month_year, normalise_label
from duesbook.functions.text import cell, clean_text, strip

DUES_COLUMNS = [
    "society_id", "workbook", "load_id", "sheet_row", "month", "date", "flat_number",
    "name", "amount", "late_charges", "is_vacant", "is_paid", "year",
]

EXPENSE_COLUMNS = [
    "society_id", "workbook", "load_id", "sheet_row", "month", "date", "expense_type",
    "details", "amount", "spend_by", "year",
]


def bind_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename a sheet's columns by position, so misspelled headers do not
    matter; a sheet of another width is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns that had no header in the sheet (named ``unnamed...``)."""
    return df.drop(*[c for c in df.columns if c.lower().startswith("unnamed")])


def _as_of_filter(raw: DataFrame, as_of: str | _dt.datetime | None) -> DataFrame:
    if as_of is None:
        return raw
    return raw.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp"))


def latest_loads(raw: DataFrame) -> DataFrame:
    """One row per workbook: the ``load_id`` of its latest delivery."""
    loads = raw.groupBy("workbook", "load_id").agg(F.max("loaded_at").alias("loaded_at"))
    return loads.groupBy("workbook").agg(
        F.max(F.struct("loaded_at", "load_id"))["load_id"].alias("load_id")
    )


def considered_rows(raw: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Rows of each workbook's latest load (exact repeats not yet removed).

    Repeated ``(load_id, sheet_row)`` rows are exact copies; callers remove
    them with ``distinct()`` after projecting the columns they need, a hash
    aggregate on the whole row that is combined map-side.

    With ``as_of``, only deliveries that had arrived by then are considered,
    which reconstructs the ledger as it stood at that time.
    """
    raw = _as_of_filter(raw, as_of)
    keep = latest_loads(raw).select("load_id")
    return raw.join(keep, "load_id", "left_semi")


def typed_dues(rows: DataFrame) -> DataFrame:
    """Add the cleaned dues columns (prefixed ``c_``) next to the raw cells.

    Built in stages so each cell is stripped once and each derived value is
    computed once, then referenced.
    """
    stripped = rows.withColumns({
        "s_month": strip(cell("month")),
        "s_date": strip(cell("date")),
        "s_flat": strip(cell("flat_number")),
        "c_name": clean_text("name", "NA"),
        "c_amount": coerce_money("amount"),
        "c_late_charges": coerce_money("late_charges"),
    })
    typed = stripped.withColumns({
        "c_month": normalise_label(F.col("s_month")),
        "c_date": parse_date(F.col("s_date")),
        "c_flat_number": parse_whole(F.col("s_flat")),
        "c_is_vacant": F.upper("c_name") == F.lit("NA"),
        "c_is_paid": F.col("c_amount") > 0,
    })
    return typed.withColumn("c_year", month_year("c_month")).drop("s_month", "s_date", "s_flat")


def _typed_to_clean(typed: DataFrame, columns: list[str]) -> DataFrame:
    out = []
    for c in columns:
        if ("c_" + c) in typed.columns:
            out.append(F.col("c_" + c).alias(c))
        else:
            out.append(F.col(c))
    return typed.select(*out)


def _distinct_typed(typed: DataFrame, columns: list[str], raw_cells: list[str] = ()) -> DataFrame:
    """Keep the typed columns a result needs and drop exact repeats."""
    keep = []
    for c in columns:
        keep.append("c_" + c if ("c_" + c) in typed.columns else c)
    raw = [F.col(c).alias("r_" + c) for c in raw_cells]
    return typed.select(*keep, *raw).distinct()


def _dues_kept() -> Column:
    return F.col("c_month").isNotNull() & F.col("c_flat_number").isNotNull()


def clean_dues(raw: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """The typed dues ledger: latest delivery per workbook, cleaned.

    Columns: society_id, workbook, load_id, sheet_row, month, date,
    flat_number, name, amount, late_charges, is_vacant, is_paid, year.
    Rows without a month or a usable flat number are dropped (see
    :func:`rejected_dues`).  Row order of a ledger is (workbook, sheet_row).
    """
    typed = _distinct_typed(typed_dues(considered_rows(raw, as_of)), DUES_COLUMNS)
    return _typed_to_clean(typed.where(_dues_kept()), DUES_COLUMNS)


def rejected_dues(raw: DataFrame) -> DataFrame:
    """Dues rows that cleaning drops, with the reason and the raw cells."""
    typed = _distinct_typed(typed_dues(considered_rows(raw)), DUES_COLUMNS, ["month", "flat_number"])
    reason = (
        F.when(F.col("c_month").isNull(), F.lit("missing_month"))
        .otherwise(F.lit("bad_flat_number"))
    )
    return typed.where(~_dues_kept()).select(
        "society_id", "workbook", "load_id", "sheet_row",
        reason.alias("reason"),
        F.col("r_month").alias("raw_month"),
        F.col("r_flat_number").alias("raw_flat_number"),
    )


def typed_expenses(rows: DataFrame) -> DataFrame:
    """Add the cleaned expense columns (prefixed ``c_``); headerless columns go."""
    staged = drop_unnamed_columns(rows).withColumns({
        "s_month": strip(cell("month")),
        "s_date": strip(cell("date")),
        "c_expense_type": clean_text("expense_type", "Other"),
        "c_details": clean_text("details", ""),
        "c_amount": coerce_money("amount"),
        "c_spend_by": clean_text("spend_by", ""),
    })
    typed = staged.withColumns({
        "c_month": normalise_label(F.col("s_month")),
        "c_date": parse_date(F.col("s_date")),
    })
    return typed.withColumn("c_year", month_year("c_month")).drop("s_month", "s_date")


def clean_expenses(raw: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """The typed expense ledger: latest delivery per workbook, cleaned.

    Categories keep their case after stripping, so ``electricity`` and
    ``Electricity`` stay separate; only a missing category becomes ``Other``.
    """
    typed = _distinct_typed(typed_expenses(considered_rows(raw, as_of)), EXPENSE_COLUMNS)
    return _typed_to_clean(typed.where(F.col("c_month").isNotNull()), EXPENSE_COLUMNS)


def rejected_expenses(raw: DataFrame) -> DataFrame:
    """Expense rows that cleaning drops (no month), with the raw cells."""
    typed = _distinct_typed(typed_expenses(considered_rows(raw)), EXPENSE_COLUMNS, ["month", "amount"])
    return typed.where(F.col("c_month").isNull()).select(
        "society_id", "workbook", "load_id", "sheet_row",
        F.lit("missing_month").alias("reason"),
        F.col("r_month").alias("raw_month"),
        F.col("r_amount").alias("raw_amount"),
    )


# DuckDB statement of the dues cleaning over a view ``dues_rows``; tests run
# it beside :func:`clean_dues` as an independent statement of the same rules.
_D_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_D_TOKENS = "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"


def _d_cell(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_D_TOKENS}) THEN NULL ELSE {c} END)"


def _d_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_D_WS}+|{_D_WS}+$', '', 'g')"


def _d_month(c: str) -> str:
    s = _d_strip(_d_cell(c))
    pat = f"'^([A-Za-z]+)[{_D_WS[1:-1]}_]([0-9]{{4}})$'"
    words = (
        "CASE lower(regexp_extract(s, {p}, 1)) "
        "WHEN 'jan' THEN 'Jan' WHEN 'january' THEN 'Jan' WHEN 'feb' THEN 'Feb' WHEN 'february' THEN 'Feb' "
        "WHEN 'mar' THEN 'March' WHEN 'march' THEN 'March' WHEN 'apr' THEN 'April' WHEN 'april' THEN 'April' "
        "WHEN 'may' THEN 'May' WHEN 'jun' THEN 'June' WHEN 'june' THEN 'June' WHEN 'jul' THEN 'July' "
        "WHEN 'july' THEN 'July' WHEN 'aug' THEN 'Aug' WHEN 'august' THEN 'Aug' WHEN 'sep' THEN 'Sep' "
        "WHEN 'sept' THEN 'Sep' WHEN 'september' THEN 'Sep' WHEN 'oct' THEN 'Oct' WHEN 'october' THEN 'Oct' "
        "WHEN 'nov' THEN 'Nov' WHEN 'november' THEN 'Nov' WHEN 'dec' THEN 'Dec' WHEN 'december' THEN 'Dec' END"
    ).format(p=pat)
    return (
        f"(SELECT CASE WHEN regexp_matches(s, {pat}) AND ({words}) IS NOT NULL "
        f"THEN ({words}) || '_' || regexp_extract(s, {pat}, 2) ELSE s END FROM (SELECT {s} AS s))"
    )


def _d_money(c: str) -> str:
    return f"COALESCE(TRY_CAST({_d_strip(_d_cell(c))} AS DECIMAL(18,2)), 0)"


def _d_date(c: str) -> str:
    s = _d_strip(_d_cell(c))
    return (
        f"(SELECT CASE "
        f"WHEN regexp_matches(s, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches(s, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(s, '%Y-%m-%d') "
        f"WHEN regexp_matches(s, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime(s, '%m/%d/%Y') "
        f"WHEN regexp_matches(s, '^[0-9]+$') AND TRY_CAST(s AS DECIMAL(20,0)) <= 2958465 "
        f"THEN CAST(DATE '1899-12-30' + CAST(s AS INTEGER) AS TIMESTAMP) END FROM (SELECT {s} AS s))"
    )


def _d_flat(c: str) -> str:
    d = f"TRY_CAST({_d_strip(_d_cell(c))} AS DECIMAL(38,6))"
    return f"(SELECT CASE WHEN d = floor(d) THEN TRY_CAST(d AS BIGINT) END FROM (SELECT {d} AS d))"


def _d_latest(table: str) -> str:
    return (
        f"(SELECT DISTINCT r.* FROM {table} r JOIN ("
        f" SELECT workbook, arg_max(load_id, (loaded_at, load_id)) AS load_id FROM {table} GROUP BY workbook"
        f") l USING (workbook, load_id))"
    )


CLEAN_DUES_SQL = f"""
SELECT society_id, workbook, load_id, sheet_row, month, date, flat_number, name, amount,
       late_charges, upper(name) = 'NA' AS is_vacant, amount > 0 AS is_paid,
       TRY_CAST(NULLIF(regexp_extract(month, '_([0-9]{{4}})$', 1), '') AS BIGINT) AS year
FROM (
  SELECT society_id, workbook, load_id, sheet_row,
         {_d_month('month')} AS month,
         {_d_date('date')} AS date,
         {_d_flat('flat_number')} AS flat_number,
         {_d_strip("COALESCE(" + _d_cell('name') + ", 'NA')")} AS name,
         {_d_money('amount')} AS amount,
         {_d_money('late_charges')} AS late_charges
  FROM {_d_latest('dues_rows')}
) WHERE month IS NOT NULL AND flat_number IS NOT NULL
"""

CLEAN_EXPENSES_SQL = f"""
SELECT society_id, workbook, load_id, sheet_row, month, date, expense_type, details, amount, spend_by,
       TRY_CAST(NULLIF(regexp_extract(month, '_([0-9]{{4}})$', 1), '') AS BIGINT) AS year
FROM (
  SELECT society_id, workbook, load_id, sheet_row,
         {_d_month('month')} AS month,
         {_d_date('date')} AS date,
         {_d_strip("COALESCE(" + _d_cell('expense_type') + ", 'Other')")} AS expense_type,
         {_d_strip("COALESCE(" + _d_cell('details') + ", '')")} AS details,
         {_d_money('amount')} AS amount,
         {_d_strip("COALESCE(" + _d_cell('spend_by') + ", '')")} AS spend_by
  FROM {_d_latest('expense_rows')}
) WHERE month IS NOT NULL
"""


def _split(typed: DataFrame, columns: list[str], raw_cells: list[str], reason: Column) -> DataFrame:
    """Cleaned rows with why they are dropped, and, for those that are, their raw cells."""
    rows = _distinct_typed(typed, columns, raw_cells).withColumn("reason", reason)
    clean = [F.col("c_" + c if "c_" + c in rows.columns else c).alias(c) for c in columns]
    raw = [F.when(F.col("reason").isNotNull(), F.col("r_" + c)).alias("raw_" + c) for c in raw_cells]
    return rows.select(*clean, "reason", *raw)


def split_dues(raw: DataFrame) -> DataFrame:
    """All current dues rows, cleaned; ``reason`` tells why a row is dropped and is null for those kept."""
    reason = F.when(F.col("c_month").isNull(), F.lit("missing_month")).when(F.col("c_flat_number").isNull(), F.lit("bad_flat_number"))
    return _split(typed_dues(considered_rows(raw)), DUES_COLUMNS, ["month", "flat_number"], reason)


def split_expenses(raw: DataFrame) -> DataFrame:
    """All current expense rows, cleaned, as for dues."""
    reason = F.when(F.col("c_month").isNull(), F.lit("missing_month"))
    return _split(typed_expenses(considered_rows(raw)), EXPENSE_COLUMNS, ["month", "amount"], reason)
