"""Closing the dues accounts: what each flat was charged, what its payments settled, and what stays open.

Each flat is charged the society's agreed fee once per occupied month.  All its
payments together are its credit, which settles charges from the oldest month
on.  One shuffle brings a flat's rows together; its charges are then settled by a
running sum, so the work of a flat is bounded by its own history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.coerce import MONEY
from duesbook.functions.months import is_canonical_month
from duesbook.operators.dues import DEFAULT_RATE, _duck
from duesbook.operators.terms import agreed_by_month, month_number

FLAT = ["society_id", "flat_number"]


def account_entries(dues: DataFrame, terms: DataFrame, default_fee: int = DEFAULT_RATE) -> DataFrame:
    """One entry per society, flat and month label: payments, and the month's charge with the part settled.

    Columns: society_id, flat_number, month, paid, charge, settled, credited.
    ``charge`` and ``settled`` are null where nothing is charged (the label is no
    calendar month, or all its rows are vacant).  ``credited`` is the flat's whole
    credit, the sum of all its amounts but at least 0.
    """
    charged = is_canonical_month("month") & F.col("occupied")
    entries = dues.select(*FLAT, "month", "year", "amount", "is_vacant").repartition(*FLAT).groupBy(*FLAT, "month", "year").agg(
        F.sum("amount").alias("paid"), F.bool_or(~F.col("is_vacant")).alias("occupied")
    ).withColumn("ym", F.when(charged, month_number()))
    months = dues.where(is_canonical_month("month")).select("society_id", month_number().alias("ym"))
    fees = agreed_by_month(months, terms, "monthly_fee", F.col("monthly_fee") > 0)
    priced = entries.join(fees, ["society_id", "ym"], "left").withColumn(
        "charge", F.when(F.col("ym").isNotNull(), F.coalesce("monthly_fee", F.lit(default_fee))).cast(MONEY)
    )
    flat = Window.partitionBy(*FLAT)
    earlier = flat.orderBy(F.col("ym").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    totals = priced.withColumns({
        "credited": F.greatest(F.sum("paid").over(flat), F.lit(0)).cast(MONEY),
        "before": F.coalesce(F.sum("charge").over(earlier), F.lit(0)),
    })
    covered = F.greatest(F.col("credited") - F.col("before"), F.lit(0))
    settled = F.when(F.col("charge").isNotNull(), F.least("charge", covered)).cast(MONEY)
    return totals.select(*FLAT, "month", F.col("paid").cast(MONEY).alias("paid"), "charge", settled.alias("settled"), "credited")


def charges(entries: DataFrame) -> DataFrame:
    """One row per charged month: what of the charge is settled and what is open."""
    return entries.where(F.col("charge").isNotNull()).select(
        *FLAT, "month", "charge", "settled", (F.col("charge") - F.col("settled")).cast(MONEY).alias("open")
    )


def flat_balances(entries: DataFrame) -> DataFrame:
    """One row per flat: charged, credited, settled, open, and the advance that no charge has used up."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    sums = entries.groupBy(*FLAT).agg(total("charge").alias("charged"), F.max("credited").alias("credited"), total("settled").alias("settled"))
    return sums.select(
        *FLAT, "charged", "credited", "settled", (F.col("charged") - F.col("settled")).cast(MONEY).alias("open"),
        F.greatest(F.col("credited") - F.col("charged"), F.lit(0)).cast(MONEY).alias("advance"),
    )


def unbalanced(balances: DataFrame) -> DataFrame:
    """Flats whose settled charges and advance don't add up to their credit; there must be none."""
    return balances.where(F.col("settled") + F.col("advance") != F.col("credited"))


# DuckDB statement of the settled charges over views `dues_rows` and `society_terms`.
RECEIVABLES_SQL = _duck("""
, charged AS (
  SELECT DISTINCT society_id, flat_number, month,
         make_date(year::INT, list_position(['Jan', 'Feb', 'March', 'April', 'May', 'June', 'July', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], split_part(month, '_', 1))::INT, 1) AS first_day
  FROM dues WHERE NOT is_vacant AND regexp_matches(month, '^(Jan|Feb|March|April|May|June|July|Aug|Sep|Oct|Nov|Dec)_[0-9]{4}$')
), priced AS (
  SELECT c.*, coalesce((SELECT arg_max(t.monthly_fee, (t.effective_from, t.term_id)) FROM society_terms t
                        WHERE t.society_id = c.society_id AND t.monthly_fee > 0 AND t.effective_from <= c.first_day), 1000) AS charge
  FROM charged c
), credit AS (SELECT society_id, flat_number, greatest(sum(amount), 0) AS credited FROM dues GROUP BY ALL),
totals AS (
  SELECT p.*, credited, sum(charge) OVER (PARTITION BY society_id, flat_number ORDER BY first_day) - charge AS before
  FROM priced p JOIN credit USING (society_id, flat_number)
)
SELECT society_id, flat_number, month, CAST(charge AS DECIMAL(18,2)) AS charge,
       CAST(least(charge, greatest(credited - before, 0)) AS DECIMAL(18,2)) AS settled,
       CAST(charge - least(charge, greatest(credited - before, 0)) AS DECIMAL(18,2)) AS open
FROM totals
""")
