"""Residents who keep paying by the society's due day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.months import is_canonical_month, month_label
from duesbook.operators.dues import _duck, occupied_rows
from duesbook.operators.terms import agreed_by_month, month_number


def on_time_streaks(dues: DataFrame, terms: DataFrame) -> DataFrame:
    """Per society, flat and resident: the longest run of calendar months paid by the agreed due day.

    Without a due day, or where the month is shorter, the month's last day counts.
    Payments without a date don't.  ``runs`` counts all unbroken runs and
    ``ended`` is the last month of the longest one (of equals, the latest).
    """
    rows = occupied_rows(dues).where(F.col("is_paid") & is_canonical_month("month") & F.col("date").isNotNull()).select(
        "society_id", "flat_number", "name", F.to_date("date").alias("paid_on"), month_number().alias("ym")
    )
    days = agreed_by_month(rows, terms, "due_day", F.col("due_day").between(1, 31))
    first = F.make_date(F.floor(F.col("ym") / 12).cast("int"), (F.col("ym") % 12 + 1).cast("int"), F.lit(1))
    due = F.least(F.date_add(first, (F.coalesce("due_day", F.lit(31)) - 1).cast("int")), F.last_day(first))
    months = rows.join(days, ["society_id", "ym"]).where(F.col("paid_on") <= due)
    resident = ["society_id", "flat_number", "name"]
    # Along a run, month number and row number grow together.
    run = F.col("ym") - F.row_number().over(Window.partitionBy(*resident).orderBy("ym"))
    runs = months.select(*resident, "ym").distinct().withColumn("run", run).groupBy(*resident, "run").agg(
        F.count(F.lit(1)).alias("months"), F.max("ym").alias("ended")
    )
    best = runs.groupBy(*resident).agg(F.max(F.struct("months", "ended")).alias("best"), F.count(F.lit(1)).alias("runs"))
    return best.select(*resident, F.col("best.months").alias("longest_run"), month_label("best.ended").alias("ended"), "runs")


# DuckDB statement over views `dues_rows` and `society_terms`.
ON_TIME_STREAKS_SQL = _duck("""
, paid AS (
  SELECT society_id, flat_number, name, CAST(date AS DATE) AS paid_on,
         make_date(year::INT, list_position(['Jan', 'Feb', 'March', 'April', 'May', 'June', 'July', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], split_part(month, '_', 1))::INT, 1) AS d
  FROM dues WHERE NOT is_vacant AND is_paid AND date IS NOT NULL AND regexp_matches(month, '^(Jan|Feb|March|April|May|June|July|Aug|Sep|Oct|Nov|Dec)_[0-9]{4}$')
), due AS (
  SELECT *, least(last_day(d), d + (coalesce((SELECT arg_max(t.due_day, (t.effective_from, t.term_id)) FROM society_terms t
                  WHERE t.society_id = p.society_id AND t.due_day BETWEEN 1 AND 31 AND t.effective_from <= p.d), 31) - 1)::INT) AS due_on FROM paid p
), months AS (
  SELECT DISTINCT society_id, flat_number, name, year(d) * 12 + month(d) - 1 AS ym FROM due WHERE paid_on <= due_on
), runs AS (
  SELECT society_id, flat_number, name, count(*) AS n, max(ym) AS last FROM (
    SELECT *, ym - row_number() OVER (PARTITION BY society_id, flat_number, name ORDER BY ym) AS run FROM months)
  GROUP BY society_id, flat_number, name, run
)
SELECT society_id, flat_number, name, max(n) AS longest_run,
       arg_max(['Jan', 'Feb', 'March', 'April', 'May', 'June', 'July', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][last % 12 + 1] || '_' || (last // 12), (n, last)) AS ended,
       count(*) AS runs
FROM runs GROUP BY ALL
""")
