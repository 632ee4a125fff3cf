"""Comparison of societies with each other, to find costly contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.functions.coerce import MONEY
from duesbook.operators.ingest import CLEAN_DUES_SQL, CLEAN_EXPENSES_SQL
from duesbook.operators.medians import exact_medians


def spending_benchmark(dues: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per society, year and category: spending per flat beside the median of all societies.

    Categories ignore case.  A society's flats are those with a dues row of the
    year, vacant ones included; without any it has no row.
    """
    flats = dues.where("year is not null").groupBy("society_id", "year").agg(F.count_distinct("flat_number").alias("flats"))
    spent = expenses.where("year is not null").groupBy("society_id", "year", F.lower("expense_type").alias("category")).agg(
        F.sum("amount").cast(MONEY).alias("spent")
    )
    each = spent.join(flats, ["society_id", "year"]).withColumn("spent_per_flat", F.col("spent").cast("double") / F.col("flats"))
    medians = exact_medians(each, ["year", "category"], "spent_per_flat")
    return each.join(medians, ["year", "category"]).select(
        "society_id", "year", "category", "flats", "spent", "spent_per_flat", F.col("n").alias("societies"), F.col("median").alias("median_per_flat")
    )


# DuckDB statement over views `dues_rows` and `expense_rows`.
SPENDING_BENCHMARK_SQL = f"""
WITH flats AS (SELECT society_id, year, count(DISTINCT flat_number) AS flats FROM ({CLEAN_DUES_SQL}) WHERE year IS NOT NULL GROUP BY ALL),
each AS (
  SELECT society_id, year, category, flats, CAST(spent AS DECIMAL(18,2)) AS spent, spent::DOUBLE / flats AS spent_per_flat
  FROM (SELECT society_id, year, lower(expense_type) AS category, sum(amount) AS spent FROM ({CLEAN_EXPENSES_SQL}) WHERE year IS NOT NULL GROUP BY ALL)
  JOIN flats USING (society_id, year)
)
SELECT *, count(*) OVER w AS societies, median(spent_per_flat) OVER w AS median_per_flat FROM each WINDOW w AS (PARTITION BY year, category)
"""
