"""Spending analysis over the typed expense ledger.

Categories are compared exactly (case-sensitive after stripping) except in
:func:`category_total`, which answers "how much on electricity?" ignoring
case.  Per-society results come from per-(society, category) partial
aggregates, so the per-society step only ever sees a few rows per society.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.coerce import MONEY
from duesbook.functions.formatting import one_decimal
from duesbook.functions.months import is_canonical_month, month_index
from duesbook.functions.periods import Period
from duesbook.operators.dues import for_every_society

DEFAULT_PERIOD = Period(year=2024)


def expense_summary(expenses: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per society and category: total spent (refunds included) and row count."""
    return expenses.where(period.predicate()).groupBy("society_id", "expense_type").agg(
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def expense_breakdown(expenses: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per society and category: ``total`` spent, the balance sheet's list
    (order by total descending, then category, when presenting it)."""
    return expense_summary(expenses, period).select(
        "society_id", "expense_type", F.col("total_amount").alias("total")
    )


def category_total(
    expenses: DataFrame, category: str = "Electricity", period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Per society: spending on one category, matched ignoring case; 0 when none."""
    hit = period.predicate() & (F.lower("expense_type") == F.lower(F.lit(category)))
    return for_every_society(expenses, expenses.where(hit).groupBy("society_id").agg(
        F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("rows"),
    ))


def ranked_shares(expenses: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per society and category: total, rank (1..n by total descending, ties by
    name) and percentage share, from a single pass over the ledger.

    ``share_text`` prints one decimal with ties going to the even digit of the
    double's exact value (6.25 prints as ``6.2%``); shares of a zero total are 0.
    """
    s = expense_summary(expenses, period)
    soc_total = F.sum("total_amount").over(Window.partitionBy("society_id"))
    pct = F.when(
        soc_total == 0, F.lit(0.0)
    ).otherwise(F.col("total_amount").cast("double") / soc_total.cast("double") * 100.0)
    w = Window.partitionBy("society_id").orderBy(F.desc("total_amount"), F.asc("expense_type"))
    return s.select(
        "society_id", "expense_type", F.col("total_amount").alias("total"),
        F.row_number().over(w).cast("bigint").alias("rank"), pct.alias("share_pct"),
    ).withColumn("share_text", F.concat(one_decimal(F.col("share_pct")), F.lit("%")))


def expense_share(expenses: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each category's percentage of its society's spending in the period."""
    return ranked_shares(expenses, period).select(
        "society_id", "expense_type", "total", "share_pct", "share_text"
    )


def expense_rank(expenses: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Number categories 1..n per society by total descending, ties by name."""
    return ranked_shares(expenses, period).select("society_id", "expense_type", "total", "rank")


def expense_month_over_month(expenses: DataFrame) -> DataFrame:
    """Per society, category and canonical month: total against the previous
    calendar month's total for the same category (0 when it had no rows)."""
    rows = expenses.where(is_canonical_month("month")).withColumn(
        "month_index", (month_index("month") + 1).cast("int")
    )
    monthly = rows.groupBy("society_id", "expense_type", "year", "month_index").agg(
        F.sum("amount").cast(MONEY).alias("total")
    ).withColumn("ym", F.col("year") * 12 + F.col("month_index"))
    w = Window.partitionBy("society_id", "expense_type").orderBy("ym")
    prev_ym = F.lag("ym").over(w)
    prev_total = F.lag("total").over(w)
    zero = F.lit(0).cast(MONEY)
    previous = F.when(prev_ym == F.col("ym") - 1, prev_total).otherwise(zero)
    return monthly.withColumn("previous_total", previous.cast(MONEY)).select(
        "society_id", "expense_type", "year", "month_index", "total", "previous_total",
        (F.col("total") - F.col("previous_total")).cast(MONEY).alias("change"),
    )


def expense_amount_quantiles(expenses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of transaction amounts per
    society and category (all time), each an amount that occurs in the data.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    category with billions of rows costs fixed memory; rank error is at most
    ``rows / accuracy``.
    """
    return expenses.groupBy("society_id", "expense_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "society_id", "expense_type", "rows",
        F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90"),
    )


def _duck(body: str) -> str:
    from duesbook.operators.ingest import CLEAN_EXPENSES_SQL

    return f"WITH expenses AS ({CLEAN_EXPENSES_SQL})\n{body}"


# DuckDB statements of expense queries over a view ``expense_rows``, with the
# default period (year 2024); tests compare them with the Spark queries.
EXPENSE_SUMMARY_SQL = _duck("""
SELECT society_id, expense_type, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
       count(*) AS transaction_count
FROM expenses WHERE year = 2024 GROUP BY ALL
""")

CATEGORY_TOTAL_SQL = _duck("""
SELECT society_id,
       CAST(coalesce(sum(CASE WHEN year = 2024 AND lower(expense_type) = 'electricity' THEN amount END), 0)
            AS DECIMAL(18,2)) AS total,
       CAST(count_if(year = 2024 AND lower(expense_type) = 'electricity') AS BIGINT) AS rows
FROM expenses GROUP BY society_id
""")

EXPENSE_RANK_SQL = _duck("""
SELECT society_id, expense_type, total,
       row_number() OVER (PARTITION BY society_id ORDER BY total DESC, expense_type) AS rank
FROM (SELECT society_id, expense_type, CAST(sum(amount) AS DECIMAL(18,2)) AS total
      FROM expenses WHERE year = 2024 GROUP BY ALL)
""")


def expense_spikes(expenses: DataFrame, factor: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Months in which a category cost far more than it usually does.

    Per society, category and canonical month: the month's total, the
    category's median monthly total over all its months (approximate, from a
    bounded quantile sketch per category) and the ratio; rows whose total
    exceeds ``factor`` times a positive median are returned, for the
    committee to review.
    """
    monthly = expenses.where(is_canonical_month("month")).groupBy(
        "society_id", "expense_type", "month", "year"
    ).agg(F.sum("amount").cast(MONEY).alias("total"))
    medians = monthly.groupBy("society_id", "expense_type").agg(
        F.percentile_approx("total", 0.5, accuracy).cast(MONEY).alias("median_total"),
        F.count(F.lit(1)).alias("months"),
    )
    return monthly.join(medians, ["society_id", "expense_type"]).where(
        (F.col("median_total") > 0) & (F.col("total") > F.col("median_total") * F.lit(factor))
    ).select(
        "society_id", "expense_type", "month", "year", "total", "median_total", "months",
        (F.col("total").cast("double") / F.col("median_total").cast("double")).alias("ratio"),
    )
