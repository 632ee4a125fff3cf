"""Arrears, collections and account history over the typed dues ledger.

All functions take the cleaned ledger of :func:`duesbook.operators.ingest.clean_dues`
(or a snapshot read back from disk) and return lazy DataFrames covering every
society at once.  Grouping keys are flats or (flat, resident) pairs, so no
single group grows with a society's size; per-society results are built from
partial aggregates first, so a very large estate is combined map-side before
any shuffle.

Semantics worth knowing:

* "Paid" means any positive amount, part payments included; zero, negative
  and unreadable amounts are unpaid.  Vacancy belongs to the row.
* ``amount_due`` in the monthly pending list is the recorded payment renamed
  (so 0 or negative), not the fee; only the yearly form charges ``rate`` per
  unpaid row.  This mirrors the assistant's established answers.
* A flat without a row for a month is not pending: there is no roster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.coerce import MONEY
from duesbook.functions.months import calendar_key, is_canonical_month, month_index
from duesbook.functions.periods import Period

DEFAULT_RATE = 1000


def _unpaid_occupied() -> F.Column:
    return ~F.col("is_vacant") & ~F.col("is_paid")


def _paid_occupied() -> F.Column:
    return ~F.col("is_vacant") & F.col("is_paid")


def occupied_rows(dues: DataFrame) -> DataFrame:
    """Rows that are not vacant (vacancy belongs to the row, not the flat)."""
    return dues.where(~F.col("is_vacant"))


def history_order() -> list[F.Column]:
    """Order of a flat's account statement: calendar key, then sheet order."""
    return [calendar_key("month"), F.col("workbook"), F.col("sheet_row")]


def _pending_columns() -> list:
    return [
        "society_id", "load_id", "sheet_row", "month", "flat_number", "name",
        F.col("amount").alias("amount_due"), "late_charges",
    ]


def pending_by_month(dues: DataFrame, month: str = "march 2024") -> DataFrame:
    """Occupied, unpaid rows of one month label (matched ignoring case)."""
    p = Period(month=month)
    return dues.where(p.predicate() & _unpaid_occupied()).select(*_pending_columns())


def pending_all_time(dues: DataFrame) -> DataFrame:
    """Every occupied, unpaid row of every label, ungrouped."""
    return dues.where(_unpaid_occupied()).select(*_pending_columns())


def pending_by_year(
    dues: DataFrame, year: int = 2024, rate: int = DEFAULT_RATE, by: list[str] | None = None
) -> DataFrame:
    """Yearly arrears per society, flat and resident name.

    ``months_pending`` lists the unpaid labels in sheet order (workbook, then
    sheet_row), repeats included; ``total_due`` is ``months_count * rate`` and
    ignores late charges.  ``year=None`` with ``by=['year']`` computes every
    year at once.
    """
    rows = dues.where(_unpaid_occupied())
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(int(year)))
    keys = ["society_id"] + list(by or []) + ["flat_number", "name"]
    ordered = F.array_sort(F.collect_list(F.struct("workbook", "sheet_row", "month")))
    return rows.groupBy(*keys).agg(
        F.array_join(F.transform(ordered, lambda x: x["month"]), ", ").alias("months_pending"),
        F.count(F.lit(1)).alias("months_count"),
    ).withColumn(
        "total_due", (F.col("months_count") * F.lit(rate)).cast(MONEY)
    ).select(*keys, "months_pending", "months_count", "total_due")


def for_every_society(ledger: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with a row of zeros for each society of the ledger that it lacks.

    ``found`` can then be computed from one period's files; only the society
    column is read from the others.
    """
    values = [f for f in found.schema.fields if f.name != "society_id"]
    zeros = ledger.select("society_id").distinct().select("society_id", *[F.lit(0).cast(f.dataType).alias(f.name) for f in values])
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in values]
    return found.unionByName(zeros).groupBy("society_id").agg(*sums)


def pending_grand_total(dues: DataFrame, year: int = 2024, rate: int = DEFAULT_RATE) -> DataFrame:
    """Per society: how many (flat, name) groups owe for the year and the total due.

    Every society with any dues row appears, with zeros when nothing is owed.
    """
    in_year = (F.col("year") == F.lit(int(year))) & _unpaid_occupied()
    groups = dues.where(in_year).groupBy("society_id", "flat_number", "name").agg(F.count(F.lit(1)).alias("n"))
    owing = groups.groupBy("society_id").agg(
        F.count(F.lit(1)).alias("pending_flats"),
        (F.sum("n") * F.lit(rate)).cast(MONEY).alias("grand_total_due"),
    )
    return for_every_society(dues, owing).select(
        "society_id", F.lit(str(int(year))).alias("period"), "pending_flats", "grand_total_due"
    )


def pending_totals(dues: DataFrame, month: str | None = "march 2024") -> DataFrame:
    """Per society: count and sums of the pending rows of a month (or all time)."""
    cond = _unpaid_occupied()
    if month:
        cond = cond & Period(month=month).predicate()
    return for_every_society(dues, dues.where(cond).groupBy("society_id").agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.sum("amount").cast(MONEY).alias("amount_due_sum"),
        F.sum("late_charges").cast(MONEY).alias("late_charges_sum"),
    ))


def collection_counts(dues: DataFrame, period: Period = Period(year=2024)) -> DataFrame:
    """Report header counts per society: occupied rows, paid, pending.

    For a year, pending counts distinct (flat, name) groups while the other
    two count rows, so the three need not add up.
    """
    occ = period.predicate() & ~F.col("is_vacant")
    unpaid = occ & ~F.col("is_paid")
    if period.kind == "year":
        pending = F.count_distinct(F.when(unpaid, F.struct("flat_number", "name")))
    else:
        pending = F.count_if(unpaid)
    return for_every_society(dues, dues.where(occ).groupBy("society_id").agg(
        F.count(F.lit(1)).alias("total_flats"),
        F.count_if("is_paid").alias("paid_count"),
        pending.cast("bigint").alias("pending_count"),
    ))


def duplicate_month_rows(dues: DataFrame) -> DataFrame:
    """Flats recorded two or more times for one exact month label."""
    return dues.groupBy("society_id", "flat_number", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_paid").alias("paid_rows"),
        F.array_sort(F.collect_set("name")).alias("names"),
    ).where(F.col("rows") >= 2)


def resident_changes(dues: DataFrame) -> DataFrame:
    """Flats whose occupied rows show two or more resident names.

    ``names`` are in order of first appearance in the flat's statement order;
    ``changes`` counts name switches between consecutive occupied rows.
    """
    occ = dues.where(~F.col("is_vacant")).withColumn("k", F.struct(*history_order()))
    by_flat = Window.partitionBy("society_id", "flat_number").orderBy("k")
    first_of_name = Window.partitionBy("society_id", "flat_number", "name").orderBy("k")
    marked = occ.withColumns({
        "prev": F.lag("name").over(by_flat),
        "first": F.row_number().over(first_of_name) == 1,
    })
    firsts = F.array_sort(F.collect_list(F.when(F.col("first"), F.struct("k", "name"))))
    return marked.groupBy("society_id", "flat_number").agg(
        F.transform(firsts, lambda x: x["name"]).alias("names"),
        F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col("name"))).alias("changes"),
    ).where(F.size("names") >= 2)


def _next_month_start() -> F.Column:
    first = F.make_date(F.col("year").cast("int"), month_index("month") + 1, F.lit(1))
    return F.add_months(first, 1).cast("timestamp_ntz")


def late_payments(dues: DataFrame) -> DataFrame:
    """Per society and canonical month: paid occupied rows, how many were paid
    on or after the first day of the next month, and their late charges."""
    rows = dues.where(_paid_occupied() & is_canonical_month("month"))
    late = F.col("date") >= _next_month_start()
    return rows.groupBy("society_id", "month").agg(
        F.count(F.lit(1)).alias("paid_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.sum("late_charges").cast(MONEY).alias("late_charges_sum"),
    )


def collection_rate_by_month(dues: DataFrame) -> DataFrame:
    """Per society and canonical month: occupied rows, paid rows and the paid share."""
    rows = dues.where(is_canonical_month("month"))
    return rows.groupBy("society_id", "month", "year").agg(
        F.count_if(~F.col("is_vacant")).alias("occupied"),
        F.count_if(_paid_occupied()).alias("paid"),
    ).withColumn(
        "rate", F.try_divide(F.col("paid").cast("double"), F.col("occupied").cast("double"))
    ).withColumn("rate", F.when(F.col("occupied") > 0, F.col("rate")))


def top_defaulters(
    dues: DataFrame, year: int = 2024, k: int = 10, rate: int = DEFAULT_RATE
) -> DataFrame:
    """Per society, the ``k`` (flat, name) groups with the most unpaid months.

    The rank filter lets Spark apply a partial per-society limit before the
    shuffle, so a very large society sends only ``k`` rows per task.
    """
    w = Window.partitionBy("society_id").orderBy(
        F.desc("months_count"), F.asc("flat_number"), F.asc("name")
    )
    ranked = pending_by_year(dues, year, rate).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "society_id", F.col("rank").cast("bigint").alias("rank"), "flat_number", "name",
        "months_count", "total_due",
    )


def vacant_flats(dues: DataFrame, period: Period = Period()) -> DataFrame:
    """Flats with at least one vacant row in the period, and how many."""
    return dues.where(period.predicate() & F.col("is_vacant")).groupBy(
        "society_id", "flat_number"
    ).agg(F.count(F.lit(1)).alias("vacant_rows"))


def flat_history(dues: DataFrame, flat_number: int | None = None) -> DataFrame:
    """Every row of every flat (or one flat) numbered in statement order."""
    rows = dues if flat_number is None else dues.where(F.col("flat_number") == F.lit(int(flat_number)))
    w = Window.partitionBy("society_id", "flat_number").orderBy(*history_order())
    return rows.withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "society_id", "flat_number", "position", "month", "year", "date", "name",
        "amount", "late_charges", "is_paid",
    )


def flat_summary(dues: DataFrame, flat_number: int | None = None) -> DataFrame:
    """Per flat: the name on its first statement row, total paid, row count.

    ``total_paid`` sums every row's amount (vacant, unpaid and negative rows
    included, late charges excluded).
    """
    rows = dues if flat_number is None else dues.where(F.col("flat_number") == F.lit(int(flat_number)))
    return rows.groupBy("society_id", "flat_number").agg(
        F.min_by("name", F.struct(*history_order())).alias("name"),
        F.sum("amount").cast(MONEY).alias("total_paid"),
        F.count(F.lit(1)).alias("months_count"),
    )


def collected_payments(dues: DataFrame, period: Period = Period(year=2024)) -> DataFrame:
    """Payments from occupied flats in the period, one row per ledger row."""
    return dues.where(period.predicate() & _paid_occupied()).select(
        "society_id", "load_id", "sheet_row", "month", "flat_number", "name",
        "amount", "late_charges", "date",
    )


def relative_year(which: str = "last", as_of: str | _dt.date = "2025-06-30") -> int:
    """Calendar year meant by 'this year' or 'last year' on the date ``as_of``."""
    d = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    if which not in ("this", "last"):
        raise ValueError(f"which must be 'this' or 'last', not {which!r}")
    return d.year - (1 if which == "last" else 0)


def pending_relative_year(
    dues: DataFrame, which: str = "last", as_of: str | _dt.date = "2025-06-30",
    rate: int = DEFAULT_RATE,
) -> DataFrame:
    """'Who has not paid this year / last year' relative to ``as_of``."""
    y = relative_year(which, as_of)
    return pending_by_year(dues, y, rate).select(
        "society_id", F.lit(y).cast("bigint").alias("year"), "flat_number", "name",
        "months_pending", "months_count", "total_due",
    )


def list_months(dues: DataFrame) -> DataFrame:
    """Each society's distinct labels numbered 1..n in calendar order."""
    labels = dues.select("society_id", "month").distinct()
    w = Window.partitionBy("society_id").orderBy(calendar_key("month"))
    return labels.withColumn("position", F.row_number().over(w).cast("bigint"))


def list_years(dues: DataFrame) -> DataFrame:
    """Each society's distinct ledger years; labels without a year are skipped."""
    return dues.where(F.col("year").isNotNull()).select("society_id", "year").distinct()


def months_by_year(dues: DataFrame) -> DataFrame:
    """Each society's labels grouped by year, in calendar order."""
    labels = dues.where(F.col("year").isNotNull()).select("society_id", "year", "month").distinct()
    ordered = F.array_sort(F.collect_list(F.struct(calendar_key("month").alias("k"), F.col("month"))))
    return labels.groupBy("society_id", "year").agg(
        F.transform(ordered, lambda x: x["month"]).alias("months")
    )


def approx_paying_flats(dues: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying flats per society and canonical month.

    Uses a HyperLogLog++ sketch per group, so memory per group is fixed
    however many flats a society has; groups are exact, counts approximate.
    """
    rows = dues.where(is_canonical_month("month") & ~F.col("is_vacant"))
    return rows.groupBy("society_id", "month").agg(
        F.approx_count_distinct(F.when(F.col("is_paid"), F.col("flat_number")), rsd).alias("approx_paying")
    )


# DuckDB statements of several dues queries over a view ``dues_rows`` (the
# raw table), with the query's default parameters; tests run them beside the
# Spark queries as an independent statement of the same rules.
def _duck(body: str) -> str:
    from duesbook.operators.ingest import CLEAN_DUES_SQL

    return f"WITH dues AS ({CLEAN_DUES_SQL})\n{body}"


def _duck_month(arg: str) -> str:
    from duesbook.operators.ingest import _d_month

    return _d_month(f"'{arg}'")


PENDING_BY_MONTH_SQL = _duck(f"""
SELECT society_id, load_id, sheet_row, month, flat_number, name, amount AS amount_due, late_charges
FROM dues WHERE NOT is_vacant AND NOT is_paid AND lower(month) = lower({_duck_month('march 2024')})
""")

PENDING_ALL_TIME_SQL = _duck("""
SELECT society_id, load_id, sheet_row, month, flat_number, name, amount AS amount_due, late_charges
FROM dues WHERE NOT is_vacant AND NOT is_paid
""")

PENDING_BY_YEAR_SQL = _duck("""
SELECT society_id, flat_number, name,
       string_agg(month, ', ' ORDER BY workbook, sheet_row) AS months_pending,
       count(*) AS months_count, CAST(count(*) * 1000 AS DECIMAL(18,2)) AS total_due
FROM dues WHERE NOT is_vacant AND NOT is_paid AND year = 2024
GROUP BY society_id, flat_number, name
""")

PENDING_GRAND_TOTAL_SQL = _duck("""
SELECT s.society_id, '2024' AS period, CAST(count(p.flat_number) AS BIGINT) AS pending_flats,
       CAST(coalesce(sum(p.n), 0) * 1000 AS DECIMAL(18,2)) AS grand_total_due
FROM (SELECT DISTINCT society_id FROM dues) s
LEFT JOIN (SELECT society_id, flat_number, name, count(*) AS n FROM dues
           WHERE NOT is_vacant AND NOT is_paid AND year = 2024 GROUP BY ALL) p USING (society_id)
GROUP BY s.society_id
""")

PENDING_TOTALS_SQL = _duck(f"""
SELECT society_id,
       CAST(count_if(NOT is_vacant AND NOT is_paid AND m) AS BIGINT) AS pending_rows,
       CAST(coalesce(sum(CASE WHEN NOT is_vacant AND NOT is_paid AND m THEN amount END), 0) AS DECIMAL(18,2)) AS amount_due_sum,
       CAST(coalesce(sum(CASE WHEN NOT is_vacant AND NOT is_paid AND m THEN late_charges END), 0) AS DECIMAL(18,2)) AS late_charges_sum
FROM (SELECT *, lower(month) = lower({_duck_month('march 2024')}) AS m FROM dues)
GROUP BY society_id
""")

COLLECTION_COUNTS_SQL = _duck("""
SELECT society_id,
       CAST(count_if(NOT is_vacant AND year = 2024) AS BIGINT) AS total_flats,
       CAST(count_if(NOT is_vacant AND is_paid AND year = 2024) AS BIGINT) AS paid_count,
       CAST(count(DISTINCT CASE WHEN NOT is_vacant AND NOT is_paid AND year = 2024
                               THEN (flat_number, name) END) AS BIGINT) AS pending_count
FROM dues GROUP BY society_id
""")

COLLECTED_PAYMENTS_SQL = _duck("""
SELECT society_id, load_id, sheet_row, month, flat_number, name, amount, late_charges, date
FROM dues WHERE NOT is_vacant AND is_paid AND year = 2024
""")

VACANT_FLATS_SQL = _duck("""
SELECT society_id, flat_number, count(*) AS vacant_rows FROM dues WHERE is_vacant GROUP BY ALL
""")

DUPLICATE_MONTH_ROWS_SQL = _duck("""
SELECT society_id, flat_number, month, count(*) AS rows, CAST(count_if(is_paid) AS BIGINT) AS paid_rows,
       list_sort(list_distinct(list(name))) AS names
FROM dues GROUP BY ALL HAVING count(*) >= 2
""")

LIST_YEARS_SQL = _duck("SELECT DISTINCT society_id, year FROM dues WHERE year IS NOT NULL")

COLLECTION_RATE_BY_MONTH_SQL = _duck("""
SELECT society_id, month, year, CAST(count_if(NOT is_vacant) AS BIGINT) AS occupied,
       CAST(count_if(NOT is_vacant AND is_paid) AS BIGINT) AS paid,
       CASE WHEN count_if(NOT is_vacant) > 0
            THEN count_if(NOT is_vacant AND is_paid)::DOUBLE / count_if(NOT is_vacant) END AS rate
FROM dues WHERE regexp_matches(month, '^(Jan|Feb|March|April|May|June|July|Aug|Sep|Oct|Nov|Dec)_[0-9]{4}$')
GROUP BY ALL
""")


def arrears_ageing(
    dues: DataFrame, as_of: str | _dt.date = "2025-12-31", rate: int = DEFAULT_RATE
) -> DataFrame:
    """Per society, flat and resident: unpaid months bucketed by age on ``as_of``.

    Only occupied, unpaid rows of canonical month labels up to the month of
    ``as_of`` count; age is whole calendar months between the label's month
    and ``as_of``'s month (0 for the same month).  Buckets: 0-3, 4-6, 7-12 and
    over 12 months; ``oldest_month`` is the earliest unpaid label and
    ``total_due`` charges ``rate`` per unpaid row.  A collection team's
    follow-up list: who to call first.
    """
    d = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    now = d.year * 12 + (d.month - 1)
    ym = F.col("year") * 12 + month_index("month")
    rows = dues.where(_unpaid_occupied() & is_canonical_month("month")).withColumn(
        "age", F.lit(now) - ym
    ).where(F.col("age") >= 0)

    def bucket(lo: int, hi: int | None) -> F.Column:
        cond = F.col("age") >= lo if hi is None else F.col("age").between(lo, hi)
        return F.count_if(cond)

    return rows.groupBy("society_id", "flat_number", "name").agg(
        bucket(0, 3).alias("months_0_3"),
        bucket(4, 6).alias("months_4_6"),
        bucket(7, 12).alias("months_7_12"),
        bucket(13, None).alias("months_over_12"),
        F.max_by("month", "age").alias("oldest_month"),
        F.count(F.lit(1)).alias("unpaid_months"),
    ).select(
        "society_id", "flat_number", "name", "months_0_3", "months_4_6", "months_7_12",
        "months_over_12", "oldest_month", "unpaid_months",
        (F.col("unpaid_months") * F.lit(rate)).cast(MONEY).alias("total_due"),
    )


def society_fee_rates(dues: DataFrame) -> DataFrame:
    """Per society and year: the fee most payments were made at.

    The mode of positive amounts on occupied rows (ties go to the smaller
    amount), how many rows paid exactly that, and its share of the paying
    rows.  Fees differ between societies; this tells which rate a society's
    yearly arrears should be charged at.
    """
    paid = dues.where(_paid_occupied() & F.col("year").isNotNull())
    counts = paid.groupBy("society_id", "year", "amount").agg(F.count(F.lit(1)).alias("n"))
    per_year = counts.groupBy("society_id", "year").agg(
        F.max_by("amount", F.struct(F.col("n"), -F.col("amount"))).alias("fee"),
        F.max("n").alias("rows_at_fee"),
        F.sum("n").alias("paying_rows"),
    )
    return per_year.select(
        "society_id", "year", F.col("fee").cast(MONEY).alias("fee"), "rows_at_fee", "paying_rows",
        (F.col("rows_at_fee") / F.col("paying_rows")).alias("share"),
    )


def payment_streaks(dues: DataFrame) -> DataFrame:
    """Per society, flat and resident: the longest run of consecutive calendar
    months paid (occupied, positive amount, canonical labels) and when it ended.

    Gaps-and-islands: within a resident's paid months in calendar order, the
    month number minus the row number is constant along a run of consecutive
    months, so runs are groups of that difference.  Windows are per resident,
    so their size is bounded by one flat's history.
    """
    ym = F.col("year") * 12 + month_index("month")
    months = dues.where(_paid_occupied() & is_canonical_month("month")).select(
        "society_id", "flat_number", "name", ym.alias("ym")
    ).distinct()
    w = Window.partitionBy("society_id", "flat_number", "name").orderBy("ym")
    runs = months.withColumn("island", F.col("ym") - F.row_number().over(w)).groupBy(
        "society_id", "flat_number", "name", "island"
    ).agg(F.count(F.lit(1)).alias("length"), F.max("ym").alias("last_ym"))
    best = runs.groupBy("society_id", "flat_number", "name").agg(
        F.max_by(F.struct("length", "last_ym"), F.struct("length", "last_ym")).alias("b"),
        F.count(F.lit(1)).alias("runs"),
    )
    return best.select(
        "society_id", "flat_number", "name", F.col("b.length").alias("longest_streak"),
        F.floor(F.col("b.last_ym") / 12).cast("bigint").alias("streak_end_year"),
        (F.col("b.last_ym") % 12 + 1).cast("int").alias("streak_end_month"),
        "runs",
    )

TOP_DEFAULTERS_SQL = _duck("""
SELECT society_id, rank, flat_number, name, months_count, total_due FROM (
  SELECT society_id, flat_number, name, count(*) AS months_count,
         CAST(count(*) * 1000 AS DECIMAL(18,2)) AS total_due,
         row_number() OVER (PARTITION BY society_id ORDER BY count(*) DESC, flat_number, name) AS rank
  FROM dues WHERE NOT is_vacant AND NOT is_paid AND year = 2024
  GROUP BY society_id, flat_number, name)
WHERE rank <= 10
""")

LATE_PAYMENTS_SQL = _duck("""
SELECT society_id, month, count(*) AS paid_rows,
       CAST(count_if(date IS NOT NULL AND date >= CAST(
           date_add(make_date(year::INT, CASE split_part(month, '_', 1)
               WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5
               WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10
               WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END, 1), INTERVAL 1 MONTH) AS TIMESTAMP)) AS BIGINT) AS late_rows,
       CAST(sum(late_charges) AS DECIMAL(18,2)) AS late_charges_sum
FROM dues
WHERE NOT is_vacant AND is_paid
  AND regexp_matches(month, '^(Jan|Feb|March|April|May|June|July|Aug|Sep|Oct|Nov|Dec)_[0-9]{4}$')
GROUP BY society_id, month
""")
