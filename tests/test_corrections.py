"""Corrected deliveries: answers they made wrong, and money differences that add up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from duesbook.operators import corrections, ingest
from duesbook.sources import tables
from conftest import data_dir


def test_money_differences_add_up_to_last_less_first(spark):
    raw = tables.read_dues_rows(spark, data_dir("odd"))
    found = corrections.delivery_corrections(raw).groupBy("workbook").agg(F.sum(F.col("money_after") - F.col("money_before")).alias("change"))
    kept = ingest.clean_dues(raw).groupBy("workbook").agg(F.sum(F.col("amount") + F.col("late_charges")).alias("last"))
    firsts = raw.groupBy("workbook", "load_id").agg(F.max("loaded_at").alias("at")).groupBy("workbook").agg(F.min_by("load_id", F.struct("at", "load_id")).alias("load_id"))
    first = ingest.clean_dues(raw.join(firsts, ["workbook", "load_id"], "left_semi")).groupBy("workbook").agg(F.sum(F.col("amount") + F.col("late_charges")).alias("first"))
    wrong = found.join(kept, "workbook", "left").join(first, "workbook", "left").where("change != coalesce(last, 0) - coalesce(first, 0)")
    assert found.count() > 0 and wrong.isEmpty()
