"""What later deliveries of a workbook changed: in its rows, and in answers given before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.coerce import MONEY
from duesbook.operators import ingest
from duesbook.operators.ingest import CLEAN_DUES_SQL, CLEAN_EXPENSES_SQL

#: Earlier than any delivery.
LONG_AGO = "0001-01-01 00:00:00"


def delivery_corrections(raw: DataFrame) -> DataFrame:
    """Per later delivery of a dues workbook: the flats and months whose rows or money it changed.

    Every delivery is cleaned like a current one and compared with the one before
    it (by loaded_at, then load_id).  Each cleaned group counts as "after" for its
    own delivery and as "before" for the next, so one aggregation compares them
    all; workbooks delivered once are left out before any cell is parsed.
    """
    loads = raw.groupBy("workbook", "load_id").agg(F.max("loaded_at").alias("loaded_at"))
    order = Window.partitionBy("workbook").orderBy("loaded_at", "load_id")
    pairs = loads.select(
        "workbook", "load_id", F.lag("load_id").over(order).isNotNull().alias("later"), F.lead("load_id").over(order).alias("next_load")
    ).where("later or next_load is not null")
    rows = ingest.typed_dues(raw.join(pairs, ["workbook", "load_id"]))
    rows = rows.where(F.col("c_month").isNotNull() & F.col("c_flat_number").isNotNull()).select(
        "workbook", "load_id", "later", "next_load", "sheet_row", "society_id", F.col("c_flat_number").alias("flat_number"),
        F.col("c_month").alias("month"), (F.col("c_amount") + F.col("c_late_charges")).alias("money"),
    ).distinct()
    groups = rows.groupBy("workbook", "load_id", "later", "next_load", "society_id", "flat_number", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("money").alias("money")
    )
    none = F.lit(0)
    sides = F.array(
        F.struct(F.when(F.col("later"), F.col("load_id")).alias("load"), none.alias("rb"), F.col("rows").alias("ra"), none.cast(MONEY).alias("mb"), F.col("money").cast(MONEY).alias("ma")),
        F.struct(F.col("next_load").alias("load"), F.col("rows").alias("rb"), none.alias("ra"), F.col("money").cast(MONEY).alias("mb"), none.cast(MONEY).alias("ma")),
    )
    compared = groups.select("workbook", "society_id", "flat_number", "month", F.inline(sides)).where("load is not null").groupBy(
        "workbook", F.col("load").alias("load_id"), "society_id", "flat_number", "month"
    ).agg(
        F.sum("rb").alias("rows_before"), F.sum("ra").alias("rows_after"),
        F.sum("mb").cast(MONEY).alias("money_before"), F.sum("ma").cast(MONEY).alias("money_after"),
    )
    return compared.where("rows_before != rows_after or money_before != money_after")


def _changes(raw: DataFrame, typed: DataFrame, kept: Column, money: Column, name: str) -> DataFrame:
    """How much each moment changed a society's total of each period: what it brought, less what it replaced.

    A workbook counts with the latest delivery that has arrived, as far as its
    rows have; every arrival therefore begins an interval that the next one ends.
    """
    arrivals = raw.groupBy("workbook", "loaded_at").agg(F.max("load_id").alias("load_id"))
    order = Window.partitionBy("workbook").orderBy("loaded_at")
    intervals = arrivals.select("workbook", "load_id", F.col("loaded_at").alias("since"), F.lead("loaded_at").over(order).alias("until"))
    rows = typed.where(kept).groupBy(
        "workbook", "load_id", "sheet_row", "society_id", F.lower("c_month").alias("month"), F.col("c_year").cast("string").alias("year"), money.alias("money")
    ).agg(F.min("loaded_at").alias("loaded_at"))
    sums = rows.groupBy("workbook", "load_id", "loaded_at", "society_id", "month", "year").agg(F.sum("money").alias("money"))
    counted = sums.join(intervals, ["workbook", "load_id"]).where(F.col("loaded_at") <= F.col("since"))
    periods = F.array(
        F.struct(F.lit("month").alias("kind"), F.col("month").alias("period")), F.struct(F.lit("year").alias("kind"), F.col("year").alias("period")),
        F.struct(F.lit("all").alias("kind"), F.lit("").alias("period")),
    )
    steps = F.array(F.struct(F.col("since").alias("at"), F.col("money").alias("change")), F.struct(F.col("until").alias("at"), (-F.col("money")).alias("change")))
    flat = counted.select("society_id", F.explode(periods).alias("p"), "since", "until", "money").select("society_id", "p.*", F.inline(steps))
    return flat.where("at is not null and period is not null").groupBy("society_id", "kind", "period", "at").agg(F.sum("change").cast(MONEY).alias(name))


def balance_history(raw_dues: DataFrame, raw_expenses: DataFrame) -> DataFrame:
    """Every society's balance of every month, year and all time, with the interval in which it was true.

    Columns: society_id, kind, period, since, until (null for the current one),
    collected, spent, and collected_now, expenses_now.  Each period also has an
    interval before its first delivery, with nothing in it.
    """
    dues, expenses = ingest.typed_dues(raw_dues), ingest.typed_expenses(raw_expenses)
    collected = _changes(raw_dues, dues, F.col("c_month").isNotNull() & F.col("c_flat_number").isNotNull(), F.col("c_amount") + F.col("c_late_charges"), "collected")
    spent = _changes(raw_expenses, expenses, F.col("c_month").isNotNull(), F.col("c_amount"), "spent")
    key = ["society_id", "kind", "period"]
    changes = collected.unionByName(spent, allowMissingColumns=True)
    begin = changes.select(*key).distinct().withColumn("at", F.lit(LONG_AGO).cast("timestamp"))
    moments = changes.unionByName(begin, allowMissingColumns=True).groupBy(*key, "at").agg(F.sum("collected").alias("collected"), F.sum("spent").alias("spent"))
    own = Window.partitionBy(*key)
    so_far = own.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)).cast(MONEY)
    return moments.select(
        *key, F.col("at").alias("since"), F.lead("at").over(own.orderBy("at")).alias("until"), total("collected", so_far).alias("collected"),
        total("spent", so_far).alias("spent"), total("collected", own).alias("collected_now"), total("spent", own).alias("expenses_now"),
    )


def outdated_balance_answers(calls: DataFrame, bound: DataFrame, raw_dues: DataFrame, raw_expenses: DataFrame) -> DataFrame:
    """For each valid balance call: the balance when it was answered, and the one now.

    ``bound`` holds the calls' checked arguments (see
    :func:`duesbook.operators.tools.tool_call_arguments`).  The ledgers are cleaned
    once, into intervals of equal balance, and each call is matched with the one
    interval that holds its time.
    """
    history = balance_history(raw_dues, raw_expenses)
    asked = bound.where(F.col("valid") & F.col("tool_name").isin("balance", "balance_report")).select(
        "call_id", "society_id", F.col("period_kind").alias("kind"),
        F.coalesce(F.lower("month"), F.col("year").cast("string"), F.lit("")).alias("period"),
    ).join(calls.select("call_id", "called_at"), "call_id")
    then = (F.col("called_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("called_at") < F.col("until")))
    named = history.withColumnsRenamed({"society_id": "h_society", "kind": "h_kind", "period": "h_period"})
    same = (F.col("society_id") == F.col("h_society")) & (F.col("kind") == F.col("h_kind")) & (F.col("period") == F.col("h_period"))
    money = lambda c, name: F.coalesce(c, F.lit(0)).cast(MONEY).alias(name)
    found = asked.join(named, same & then, "left").select(
        "call_id", "society_id", money("collected", "collected_then"), money("spent", "expenses_then"),
        money("collected_now", "collected_now"), money("expenses_now", "expenses_now"),
    )
    changed = (F.col("collected_then") != F.col("collected_now")) | (F.col("expenses_then") != F.col("expenses_now"))
    return found.withColumn("outdated", changed)


_LATEST_DUES, _LATEST_EXPENSES = ingest._d_latest("dues_rows"), ingest._d_latest("expense_rows")
_EVERY_DUES_LOAD = CLEAN_DUES_SQL.replace(_LATEST_DUES, "(SELECT DISTINCT * FROM dues_rows)")
_EVERY_EXPENSE_LOAD = CLEAN_EXPENSES_SQL.replace(_LATEST_EXPENSES, "(SELECT DISTINCT * FROM expense_rows)")

# DuckDB statement of the corrections over a view `dues_rows`.
DELIVERY_CORRECTIONS_SQL = f"""
WITH sums AS (
  SELECT workbook, load_id, society_id, flat_number, month, count(*) AS n, sum(amount + late_charges) AS money
  FROM ({_EVERY_DUES_LOAD}) GROUP BY ALL
), pairs AS (
  SELECT workbook, load_id, lag(load_id) OVER (PARTITION BY workbook ORDER BY arrived, load_id) AS previous
  FROM (SELECT workbook, load_id, max(loaded_at) AS arrived FROM dues_rows GROUP BY ALL) QUALIFY previous IS NOT NULL
), after AS (SELECT p.workbook, p.load_id, society_id, flat_number, month, n, money FROM pairs p JOIN sums s ON s.load_id = p.load_id AND s.workbook = p.workbook
), before AS (SELECT p.workbook, p.load_id, society_id, flat_number, month, n, money FROM pairs p JOIN sums s ON s.load_id = p.previous AND s.workbook = p.workbook)
SELECT workbook, load_id, society_id, flat_number, month, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       CAST(coalesce(b.money, 0) AS DECIMAL(18,2)) AS money_before, CAST(coalesce(a.money, 0) AS DECIMAL(18,2)) AS money_after
FROM after a FULL JOIN before b USING (workbook, load_id, society_id, flat_number, month)
WHERE coalesce(a.n, 0) != coalesce(b.n, 0) OR coalesce(a.money, 0) != coalesce(b.money, 0)
"""


def _sum_for_calls(table: str, cleaned: str, money: str, until: str) -> str:
    """A call's total over the deliveries that had arrived at a time."""
    return f"""
  SELECT call_id, sum({money}) AS total FROM (
    SELECT call_id, c.society_id, kind, period, workbook, arg_max(load_id, (arrived, load_id)) AS load_id
    FROM balance_calls c JOIN (SELECT society_id, workbook, load_id, max(loaded_at) AS arrived FROM {table} GROUP BY ALL) l
      ON l.society_id = c.society_id AND arrived <= {until} GROUP BY ALL
  ) x JOIN {cleaned} r ON r.load_id = x.load_id AND r.workbook = x.workbook
    AND CASE kind WHEN 'month' THEN lower(month) = period WHEN 'year' THEN CAST(year AS VARCHAR) = period ELSE true END
  GROUP BY call_id"""


# DuckDB statement over the raw ledgers and a view `balance_calls`: call_id, society_id, called_at, kind (month,
# year or all) and period (label in lower case, or year) of each valid balance call.
OUTDATED_BALANCE_ANSWERS_SQL = f"""
WITH dues AS ({_EVERY_DUES_LOAD}), expenses AS ({_EVERY_EXPENSE_LOAD}),
collected_then AS ({_sum_for_calls('dues_rows', 'dues', 'amount + late_charges', 'called_at')}),
collected_now AS ({_sum_for_calls('dues_rows', 'dues', 'amount + late_charges', "'9999-01-01'")}),
expenses_then AS ({_sum_for_calls('expense_rows', 'expenses', 'amount', 'called_at')}),
expenses_now AS ({_sum_for_calls('expense_rows', 'expenses', 'amount', "'9999-01-01'")})
SELECT *, collected_then != collected_now OR expenses_then != expenses_now AS outdated FROM (
  SELECT c.call_id, c.society_id, CAST(coalesce(a.total, 0) AS DECIMAL(18,2)) AS collected_then, CAST(coalesce(b.total, 0) AS DECIMAL(18,2)) AS expenses_then,
         CAST(coalesce(d.total, 0) AS DECIMAL(18,2)) AS collected_now, CAST(coalesce(e.total, 0) AS DECIMAL(18,2)) AS expenses_now
  FROM balance_calls c LEFT JOIN collected_then a USING (call_id) LEFT JOIN expenses_then b USING (call_id)
  LEFT JOIN collected_now d USING (call_id) LEFT JOIN expenses_now e USING (call_id))
"""
