"""Ledger rules on a hand-made ledger whose answers were worked out by hand."""

import pytest
from pyspark.sql import functions as F
from duesbook.operators import dues, ingest

from edge_ledgers import dues_raw, expenses_raw


@pytest.fixture(scope="module")
def d(spark):
    return ingest.clean_dues(dues_raw(spark)).cache()


@pytest.fixture(scope="module")
def e(spark):
    return ingest.clean_expenses(expenses_raw(spark)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_counts_and_drops(spark, d, e):
    assert d.count() == 14
    assert e.count() == 6
    rej = ingest.rejected_dues(dues_raw(spark))
    assert rows(rej, "sheet_row", "reason") == [(14, "missing_month"), (15, "bad_flat_number")]


def test_cleaned_values(d):
    got = {r["sheet_row"]: r for r in d.collect()}
    assert got[2]["month"] == "Jan_2024" and got[2]["name"] == "Resident A"
    assert got[3]["month"] == "March_2024"
    assert got[5]["amount"] == 0 and got[5]["date"] is None and got[5]["month"] == "June_2024"
    assert got[6]["month"] == "Sep_2024" and not got[6]["is_paid"]
    assert got[7]["is_vacant"] and got[7]["is_paid"]
    assert got[8]["is_vacant"] and got[8]["name"] == "NA"
    assert got[9]["flat_number"] == 104 and got[9]["year"] == 2024
    assert got[12]["month"] == "Arrears_2024" and got[12]["year"] == 2024
    assert got[13]["year"] is None
    assert got[16]["name"] == "" and not got[16]["is_vacant"]


def test_list_months_calendar_order(d):
    got = [r["month"] for r in dues.list_months(d).orderBy("position").collect()]
    assert got == ["opening balance", "Jan_2024", "Feb_2024", "March_2024", "June_2024",
                   "Sep_2024", "Dec_2024", "Arrears_2024", "July_2025"]
    assert rows(dues.list_years(d), "year") == [(2024,), (2025,)]


def test_pending_by_month(d):
    got = rows(dues.pending_by_month(d, "Jan_2024"), "flat_number", "name", "amount_due", "late_charges")
    assert got == [(101, "Resident A", 0, 50), (106, "", 0, 0)]


def test_pending_all_time(d):
    assert rows(dues.pending_all_time(d), "sheet_row") == [(1,), (2,), (5,), (6,), (10,), (11,), (16,)]


def test_pending_by_year_keeps_sheet_order_and_repeats(d):
    got = rows(dues.pending_by_year(d, 2024), "flat_number", "name", "months_pending", "months_count", "total_due")
    assert got == [
        (101, "Resident A", "Feb_2024, Jan_2024", 2, 2000),
        (102, "Resident B", "June_2024", 1, 1000),
        (102, "Resident C", "Sep_2024", 1, 1000),
        (106, "", "Jan_2024", 1, 1000),
    ]
    got = rows(dues.pending_by_year(d, 2025), "flat_number", "months_pending", "months_count")
    assert got == [(104, "July_2025, July_2025", 2)]
    g = dues.pending_grand_total(d, 2024).collect()[0]
    assert (g["pending_flats"], g["grand_total_due"]) == (4, 5000)


def test_flat_history_and_summary(d):
    h = dues.flat_history(d, 101).orderBy("position").collect()
    assert [r["month"] for r in h] == ["opening balance", "Jan_2024", "Feb_2024", "March_2024", "Arrears_2024"]
    s = dues.flat_summary(d, 101).collect()[0]
    assert (s["name"], s["total_paid"], s["months_count"]) == ("Resident Z", 1700, 5)
    assert rows(dues.vacant_flats(d), "flat_number", "vacant_rows") == [(103, 2)]


def test_latest_delivery_replaces_earlier(spark):
    first = dues_raw(spark, rows=[(2, "Jan_2024", None, "101", "A", None, None)], load_id=1)
    import datetime as dt
    later = dues_raw(spark, rows=[(2, "Jan_2024", None, "101", "A", "1000", None)], load_id=2,
                     loaded_at=dt.datetime(2025, 2, 1))
    both = first.unionByName(later).unionByName(later)
    got = ingest.clean_dues(both).collect()
    assert [(r["load_id"], r["amount"]) for r in got] == [(2, 1000)]
    asof = ingest.clean_dues(both, as_of="2025-01-15 00:00:00").collect()
    assert [(r["load_id"], r["amount"]) for r in asof] == [(1, 0)]


def test_bind_and_drop_columns(spark):
    df = spark.createDataFrame([("a", "b", "c")], ["Month ", "Expence Type", "Unnamed: 2"])
    assert ingest.drop_unnamed_columns(df).columns == ["Month ", "Expence Type"]
    assert ingest.bind_columns(ingest.drop_unnamed_columns(df), ["month", "expense_type"]).columns == [
        "month", "expense_type"]
    with pytest.raises(ValueError):
        ingest.bind_columns(df, ["month"])
