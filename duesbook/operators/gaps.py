"""Months that a flat's dues rows skip, which arrears overlook because there is nothing to be unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.functions.months import is_canonical_month, month_label
from duesbook.operators.ingest import CLEAN_DUES_SQL
from duesbook.operators.terms import month_number


def missing_month_rows(dues: DataFrame) -> DataFrame:
    """Per society and flat: each calendar month without a row between its first and last recorded ones.

    ``others_recorded`` tells whether another flat of the society has the month: if
    none has, a whole sheet is probably lost.  A flat's months are one small set,
    so the expected ones are generated and compared within its row.
    """
    months = dues.where(is_canonical_month("month")).select("society_id", "flat_number", month_number().alias("ym"))
    flats = months.groupBy("society_id", "flat_number").agg(F.collect_set("ym").alias("recorded"))
    expected = F.sequence(F.array_min("recorded"), F.array_max("recorded"))
    missing = flats.select("society_id", "flat_number", F.explode(F.array_except(expected, "recorded")).alias("ym"))
    recorded = months.select("society_id", "ym").distinct().withColumn("others", F.lit(True))
    return missing.join(recorded, ["society_id", "ym"], "left").select(
        "society_id", "flat_number", month_label("ym").alias("month"), F.coalesce("others", F.lit(False)).alias("others_recorded")
    )


# DuckDB statement over a view `dues_rows`.
MISSING_MONTH_ROWS_SQL = f"""
WITH recorded AS (
  SELECT DISTINCT society_id, flat_number,
         make_date(year::INT, list_position(['Jan', 'Feb', 'March', 'April', 'May', 'June', 'July', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], split_part(month, '_', 1))::INT, 1) AS d
  FROM ({CLEAN_DUES_SQL}) WHERE regexp_matches(month, '^(Jan|Feb|March|April|May|June|July|Aug|Sep|Oct|Nov|Dec)_[0-9]{{4}}$')
), expected AS (
  SELECT society_id, flat_number, CAST(unnest(days) AS DATE) AS d
  FROM (SELECT society_id, flat_number, generate_series(min(d), max(d), INTERVAL 1 MONTH) AS days FROM recorded GROUP BY society_id, flat_number)
)
SELECT society_id, flat_number, ['Jan', 'Feb', 'March', 'April', 'May', 'June', 'July', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month(d)] || '_' || year(d) AS month,
       EXISTS (SELECT 1 FROM recorded r WHERE r.society_id = e.society_id AND r.d = e.d) AS others_recorded
FROM expected e ANTI JOIN recorded USING (society_id, flat_number, d)
"""
