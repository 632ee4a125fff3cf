"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values whose magnitudes differ by less than one part in so many share a cell.
CELLS_PER_DOUBLING = 64


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Columns keys, n (values counted) and median (of an even number: the mean of the middle two).

    Equal values are counted first.  Counts per cell of similar magnitude, a few
    thousand per group, then tell which cell holds the middle, and only that
    cell's distinct values are put in order.  Null values are ignored.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    size = F.floor(F.log2(F.abs("v")) * CELLS_PER_DOUBLING) + 2**20
    # Cells rise with the values; below zero they run the other way.
    cell = F.when(F.col("v") == 0, 0).when(F.col("v") > 0, size).otherwise(-size)
    counts = counts.withColumn("cell", cell)
    group = Window.partitionBy(*keys)
    cells = counts.groupBy(*keys, "cell").agg(F.sum("c").alias("in_cell")).withColumns({
        "n": F.sum("in_cell").over(group),
        "before": F.sum("in_cell").over(group.orderBy("cell")) - F.col("in_cell"),
    })
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = cells.where((low <= F.col("before") + F.col("in_cell")) & (high > F.col("before")))
    within = Window.partitionBy(*keys, "cell").orderBy("v")
    placed = counts.join(middle, [*keys, "cell"]).withColumn("upto", F.col("before") + F.sum("c").over(within))
    holds = lambda rank: (rank <= F.col("upto")) & (rank > F.col("upto") - F.col("c"))
    return placed.groupBy(*keys, "n").agg(((F.max(F.when(holds(low), F.col("v"))) + F.max(F.when(holds(high), F.col("v")))) / 2).alias("median"))
