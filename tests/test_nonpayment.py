"""Non-payment risks: they separate, they are calibrated, and they know nothing of later months."""

import pytest
from pyspark.sql import functions as F

from duesbook.operators import ingest
from duesbook.operators.terms import month_number
from duesbook.plans.nonpayment import nonpayment_risk
from duesbook.sources import tables

from conftest import data_dir

KEY = ["society_id", "flat_number", "month"]


@pytest.fixture(scope="module")
def dues(spark):
    return ingest.clean_dues(tables.read_dues_rows(spark, data_dir("sf0.01"))).cache()


def test_risks_separate_and_are_calibrated(spark, dues):
    found = nonpayment_risk(dues).toPandas()
    assert len(found) >= 1000 and not found.duplicated(KEY).any() and found.risk.between(0, 1).all()
    unpaid, ranks = found.unpaid, found.risk.rank()
    pairs = unpaid.sum() * (~unpaid).sum()
    assert (ranks[unpaid].sum() - unpaid.sum() * (unpaid.sum() + 1) / 2) / pairs >= 0.6
    assert abs(found.risk.mean() - unpaid.mean()) <= 0.05


def test_later_months_change_no_risk(spark, dues):
    """Payments, dates and names from June 2025 on are turned round."""
    later = F.coalesce(month_number() >= 2025 * 12 + 5, F.lit(False))
    changed = dues.withColumns({
        "is_paid": F.col("is_paid") != later, "amount": F.when(later, -F.col("amount")).otherwise(F.col("amount")),
        "name": F.when(later, F.lit("Resident Q")).otherwise(F.col("name")), "date": F.when(~later, F.col("date")),
    })
    before, after = nonpayment_risk(dues), nonpayment_risk(changed.where("not is_vacant"))
    until_june = month_number("month", F.substring("month", -4, 4).cast("int")) <= 2025 * 12 + 5
    both = before.where(until_june).join(after.withColumnRenamed("risk", "other"), KEY, "left")
    assert both.count() > 500
    assert both.where("other is null or abs(risk - other) > 0.00001").isEmpty()


def test_nothing_to_learn_from(spark, dues):
    first = nonpayment_risk(dues.where("year = 2025"), 2025)
    assert first.count() > 0 and first.where("risk < 0 or risk > 1 or risk is null").isEmpty()
    assert nonpayment_risk(dues.limit(0)).collect() == []
