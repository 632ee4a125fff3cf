"""Closing of dues accounts, on small ledgers made up for the tests."""

import datetime as dt
from decimal import Decimal

from duesbook.operators import ingest, receivables
from duesbook.sources.tables import SOCIETY_TERMS_SCHEMA

from edge_ledgers import dues_raw

DAY = dt.date
TERMS = [
    (1, 1, DAY(2024, 2, 2), 1500, None),
    (2, 1, DAY(2024, 3, 1), 1200, None),
    (3, 1, DAY(2024, 3, 1), 1300, None),
    (4, 1, DAY(2024, 4, 1), None, 5),
    (5, 1, DAY(2024, 4, 1), 0, 5),
    (6, 2, DAY(2019, 1, 1), 9999, None),
]
ROWS = [
    (1, "Jan_2024", None, "101", "Resident A", "1000", "50"),
    (2, "Feb_2024", None, "101", "Resident A", "500", None),
    (3, "Feb_2024", None, "101", "Resident B", None, None),
    (4, "March_2024", None, "101", "Resident A", None, None),
    (5, "April_2024", None, "101", "NA", "200", None),
    (6, "Arrears_2024", None, "101", "Resident A", "700", None),
    (7, "April_2024", None, "102", "Resident C", "5000", None),
    (8, "Jan_2024", None, "103", "Resident D", "-300", None),
    (9, "Jan_2024", None, "104", None, "400", None),
]


def closed(spark):
    dues = ingest.clean_dues(dues_raw(spark, ROWS))
    return receivables.account_entries(dues, spark.createDataFrame(TERMS, SOCIETY_TERMS_SCHEMA)).cache()


def test_oldest_charges_are_settled_first_at_the_fee_in_force(spark):
    found = {(r.flat_number, r.month): (int(r.charge), int(r.settled), int(r.open)) for r in receivables.charges(closed(spark)).collect()}
    assert found == {
        (101, "Jan_2024"): (1000, 1000, 0),  # no decision holds yet
        (101, "Feb_2024"): (1000, 1000, 0),  # a decision of 2 February starts in March
        (101, "March_2024"): (1300, 400, 900),  # same day: the later decision
        (102, "April_2024"): (1300, 1300, 0),  # decisions without a fee change nothing
        (103, "Jan_2024"): (1000, 0, 1000),
    }


def test_balances_add_up(spark):
    balances = receivables.flat_balances(closed(spark))
    found = {r.flat_number: tuple(map(int, (r.charged, r.credited, r.open, r.advance))) for r in balances.collect()}
    assert found == {101: (3300, 2400, 900, 0), 102: (1300, 5000, 0, 3700), 103: (1000, 0, 1000, 0), 104: (0, 400, 0, 400)}
    assert receivables.unbalanced(balances).isEmpty()
    wrong = balances.withColumn("settled", balances["settled"] + Decimal(1))
    assert receivables.unbalanced(wrong).count() == 4
