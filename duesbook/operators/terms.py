"""What a society had agreed on at a given month: its fee and its due day.

A decision holds from its first day until a later one replaces it, so it covers
whole months: from the first month that begins on or after that day.  Months are
counted (year * 12 + month - 1), which turns "in force" into an interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.months import month_index


def month_number(label: Column | str = "month", year: Column | str = "year") -> Column:
    """Months since year 0 of a canonical label."""
    return (F.col(year) if isinstance(year, str) else year) * 12 + month_index(label)


def in_force(terms: DataFrame, value: str, valid: Column) -> DataFrame:
    """Columns society_id, since, until (month numbers, until excluded) and the value agreed for these months.

    Only decisions for which ``valid`` is true count.  Of several that begin to
    hold in the same month, the one with the latest date wins, then the greatest
    term_id.
    """
    day = F.col("effective_from")
    since = F.year(day) * 12 + F.month(day) - 1 + (F.dayofmonth(day) > 1).cast("int")
    chosen = terms.where(valid).groupBy("society_id", since.cast("bigint").alias("since")).agg(
        F.max_by(value, F.struct("effective_from", "term_id")).alias(value)
    )
    following = F.lead("since").over(Window.partitionBy("society_id").orderBy("since"))
    return chosen.select("society_id", "since", F.coalesce(following, F.lit(2**31)).alias("until"), value)


def agreed_by_month(months: DataFrame, terms: DataFrame, value: str, valid: Column) -> DataFrame:
    """The agreed value for each society_id and month number ``ym`` of ``months``; null where none was.

    The range is matched on distinct society months, which are few, so that
    ledger rows are joined by equal keys only.
    """
    periods = in_force(terms, value, valid).withColumnRenamed("society_id", "of_society")
    wanted = months.select("society_id", "ym").distinct()
    matches = (F.col("society_id") == F.col("of_society")) & (F.col("ym") >= F.col("since")) & (F.col("ym") < F.col("until"))
    return wanted.join(periods, matches, "left").select("society_id", "ym", value)
