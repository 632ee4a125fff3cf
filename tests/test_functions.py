"""Column functions on single values."""

import pytest
from pyspark.sql import functions as F

from duesbook.functions import coerce, months, text

LABELS = [
    ("feb_2021", "Feb_2021"), ("FEBRUARY 2021", "Feb_2021"), ("August_2019", "Aug_2019"), ("\toct 2022 ", "Oct_2022"), ("sept 2020", "Sep_2020"),
    ("April_2025", "April_2025"), ("november\t2023", "Nov_2023"), ("Dec-2020", "Dec-2020"), ("Aug_21", "Aug_21"), ("2022_Oct", "2022_Oct"),
    ("Feb  2021", "Feb  2021"), (" Deposit 2020 ", "Deposit 2020"), ("", ""), (None, None), ("\u3000Nov 2019\x85", "Nov_2019"), ("closing balance", "closing balance"),
]


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw,expected", LABELS)
def test_normalise_month(spark, raw, expected):
    got = one(spark, months.normalise_month, raw)
    assert got == expected
    if got is not None:
        assert one(spark, months.normalise_month, got) == got


def test_strip_matches_python(spark):
    samples = ["  a b  ", "\t\n x \r", " y　", "\x1cz\x1f", "\x85w\xa0", "", "   "]
    for s in samples:
        assert one(spark, text.strip, s) == s.strip()


@pytest.mark.parametrize("raw,expected", [
    ("1000", "1000.00"), (" 1000 ", "1000.00"), ("1000.0", "1000.00"), ("-250", "-250.00"),
    ("1,000", "0.00"), ("Rs 1000", "0.00"), ("NaN", "0.00"), ("nil", "0.00"), (None, "0.00"), ("", "0.00"),
])
def test_money(spark, raw, expected):
    assert str(one(spark, coerce.coerce_money, raw)) == expected


@pytest.mark.parametrize("raw,expected", [
    ("101", 101), ("101.0", 101), (" 101 ", 101), ("101A", None), ("shop", None), ("101.5", None),
    (None, None), ("NA", None),
])
def test_flat_number(spark, raw, expected):
    assert one(spark, coerce.coerce_flat_number, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-07", "2024-01-07 00:00:00"), ("2024-01-07 13:04:05", "2024-01-07 13:04:05"),
    ("1/7/2024", "2024-01-07 00:00:00"), ("12/31/2023", "2023-12-31 00:00:00"),
    ("45298", "2024-01-07 00:00:00"), ("0", "1899-12-30 00:00:00"), ("31/02/2024", None),
    ("2024-02-30", None), ("soon", None), ("NaT", None), ("", None), (None, None),
])
def test_dates(spark, raw, expected):
    got = one(spark, coerce.coerce_date, raw)
    assert (None if got is None else got.strftime("%Y-%m-%d %H:%M:%S")) == expected


@pytest.mark.parametrize("label,key", [
    ("Jan_2024", ("2024", 0, "Jan_2024")), ("Arrears_2024", ("2024", 99, "Arrears_2024")),
    ("opening balance", ("0", 99, "opening balance")), ("a_b_c", ("0", 99, "a_b_c")),
])
def test_calendar_key(spark, label, key):
    r = one(spark, months.calendar_key, label)
    assert (r["year_text"], r["month_idx"], r["label"]) == key
