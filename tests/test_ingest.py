import os
import tempfile

import pytest
from duesbook.operators import ingest
from duesbook.sources import tables

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_dir, duck
from edge_ledgers import dues_raw


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_dues_matches_sql(spark, sf):
    df = ingest.clean_dues(tables.read_dues_rows(spark, data_dir(sf)))
    cols = ingest.DUES_COLUMNS
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(sf), ingest.CLEAN_DUES_SQL, cols))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_expenses_matches_sql(spark, sf):
    df = ingest.clean_expenses(tables.read_expense_rows(spark, data_dir(sf)))
    cols = ingest.EXPENSE_COLUMNS
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(sf), ingest.CLEAN_EXPENSES_SQL, cols))


def test_kept_and_rejected_cover_considered_rows(spark):
    raw = tables.read_dues_rows(spark, data_dir("odd"))
    kept = ingest.clean_dues(raw).select("load_id", "sheet_row")
    rej = ingest.rejected_dues(raw).select("load_id", "sheet_row")
    considered = ingest.considered_rows(raw).select("load_id", "sheet_row").distinct()
    assert kept.intersect(rej).count() == 0
    assert kept.union(rej).count() == considered.count()
    assert kept.union(rej).distinct().count() == considered.count()


def test_a_task_reads_few_of_a_ledgers_small_files(spark):
    """However many files a ledger has, one task doesn't take in more and more of its rows."""
    folder = tempfile.mkdtemp(prefix="many-files-")
    rows = dues_raw(spark).limit(1).crossJoin(spark.range(0, 80, 1, 80)).drop("id")
    rows.write.parquet(folder + "/dues_rows.parquet")
    files = len(rows.sparkSession.read.parquet(folder + "/dues_rows.parquet").inputFiles())
    assert files > 40 and tables.read_dues_rows(spark, folder).rdd.getNumPartitions() >= files
