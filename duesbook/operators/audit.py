"""Data-quality audits of delivered sheets.

These explain what cleaning did: which deliveries were superseded, how many
rows each one kept or dropped, which cells were missing or unreadable, and
how each raw month spelling was interpreted.  All are hash aggregations whose
keys (load, society, raw label) stay small; nothing is collected per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.coerce import coerce_date, coerce_flat_number, parse_money
from duesbook.functions.months import month_index, month_year, normalise_month
from duesbook.functions.text import cell, is_missing
from duesbook.operators.ingest import considered_rows


def _dues_keep() -> F.Column:
    return normalise_month(cell("month")).isNotNull() & coerce_flat_number("flat_number").isNotNull()


def _expense_keep() -> F.Column:
    return normalise_month(cell("month")).isNotNull()


def _load_lines(raw: DataFrame, keep: F.Column, ledger: str) -> DataFrame:
    load_keys = ["load_id", "society_id", "workbook", "loaded_at"]
    per_row = raw.groupBy(*load_keys, "sheet_row", keep.alias("keep")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    loads = per_row.groupBy(*load_keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.count_if("keep").alias("kept"),
        F.count_if(~F.col("keep")).alias("dropped"),
    )
    latest = F.max(F.struct("loaded_at", "load_id")).over(Window.partitionBy("workbook"))
    return loads.select(
        F.lit(ledger).alias("ledger"), "load_id", "society_id", "workbook", "loaded_at",
        "rows", "repeats", "kept", "dropped",
        (F.struct("loaded_at", "load_id") < latest).alias("superseded"),
    )


def load_audit(dues_raw: DataFrame, expense_raw: DataFrame) -> DataFrame:
    """One line per delivery of either ledger.

    ``rows`` counts distinct sheet rows, ``repeats`` the extra copies, and
    ``kept``/``dropped`` what cleaning would keep if the delivery were the
    latest; ``superseded`` is true when the workbook has a later delivery.
    """
    return _load_lines(dues_raw, _dues_keep(), "dues").unionByName(
        _load_lines(expense_raw, _expense_keep(), "expenses")
    )


def _coercion_counts(rows: DataFrame, ledger: str, checks: dict[str, F.Column | None]) -> DataFrame:
    aggs = []
    for name, invalid in checks.items():
        aggs.append(F.count_if(is_missing(name)).alias(f"{name}__missing"))
        bad = F.lit(False) if invalid is None else (~is_missing(name) & invalid)
        aggs.append(F.count_if(bad).alias(f"{name}__invalid"))
    per_soc = rows.groupBy("society_id").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__missing").alias("missing"),
            F.col(f"{name}__invalid").alias("invalid"),
        )
        for name in checks
    ])).alias("c")
    return per_soc.select("society_id", stacked).select(
        "society_id", F.lit(ledger).alias("ledger"), "c.column_name", "c.missing", "c.invalid"
    )


def cell_coercion_audit(dues_raw: DataFrame, expense_raw: DataFrame) -> DataFrame:
    """Per society, ledger and typed column: missing cells and unreadable cells.

    Counted over the rows cleaning considers (latest delivery, repeats once)
    before any row is dropped.  Amounts are "invalid" when they fall back to
    the 0 default although the cell held text.
    """
    dues_cols = ["society_id", "load_id", "sheet_row", "month", "date", "flat_number", "amount", "late_charges"]
    d = considered_rows(dues_raw).select(*dues_cols).distinct()
    dues = _coercion_counts(d, "dues", {
        "month": None,
        "date": coerce_date("date").isNull(),
        "flat_number": coerce_flat_number("flat_number").isNull(),
        "amount": parse_money("amount").isNull(),
        "late_charges": parse_money("late_charges").isNull(),
    })
    exp_cols = ["society_id", "load_id", "sheet_row", "month", "date", "amount"]
    e = considered_rows(expense_raw).select(*exp_cols).distinct()
    exps = _coercion_counts(e, "expenses", {
        "month": None,
        "date": coerce_date("date").isNull(),
        "amount": parse_money("amount").isNull(),
    })
    return dues.unionByName(exps)


def month_label_audit(dues_raw: DataFrame, expense_raw: DataFrame) -> DataFrame:
    """Every distinct raw month text of both ledgers with its interpretation.

    Counted over every delivered row (all loads, repeats included).  The
    per-label work happens after the count, once per distinct text.
    """
    texts = dues_raw.select(F.col("month").alias("raw_month")).unionByName(
        expense_raw.select(F.col("month").alias("raw_month"))
    ).groupBy("raw_month").agg(F.count(F.lit(1)).alias("rows"))
    label = normalise_month(cell("raw_month"))
    return texts.select("raw_month", label.alias("month"), "rows").select(
        "raw_month", "month", month_year("month").alias("year"),
        month_index("month").cast("int").alias("month_index"), "rows",
    )
