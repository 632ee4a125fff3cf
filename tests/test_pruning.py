"""Questions about a year read the amounts of that year's files only."""

import pytest
from duesbook.operators import dues, expenses, ingest
from duesbook.sources import snapshots, tables

from conftest import data_dir


@pytest.fixture(scope="module")
def ledgers(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ledgers"))
    snapshots.write_snapshot(ingest.clean_dues(tables.read_dues_rows(spark, data_dir("odd"))), out + "/dues")
    snapshots.write_snapshot(ingest.clean_expenses(tables.read_expense_rows(spark, data_dir("odd"))), out + "/expenses")
    return (snapshots.read_snapshot(spark, out + "/dues", snapshots.DUES_SCHEMA), snapshots.read_snapshot(spark, out + "/expenses", snapshots.EXPENSES_SCHEMA))


@pytest.mark.parametrize("ask", [
    lambda d, e: dues.pending_grand_total(d, 2024), lambda d, e: dues.pending_totals(d, "march 2024"),
    
])
def test_amounts_are_read_from_one_year(ledgers, ask, capsys):
    df = ask(*ledgers)
    df.explain("formatted")
    scans = [s for s in capsys.readouterr().out.split("\n\n") if "ReadSchema" in s]
    for scan in scans:
        schema = scan.split("ReadSchema")[1]
        assert "2024" in scan.split("ReadSchema")[0] or "amount" not in schema and "flat_number" not in schema
    assert any("2024" in scan for scan in scans)
    both = ledgers[0].select("society_id").union(ledgers[1].select("society_id")).distinct().count()
    assert df.count() in (both, ledgers[0].select("society_id").distinct().count(), ledgers[1].select("society_id").distinct().count())


def test_snapshot_has_few_files_for_each_year(spark, tmp_path):
    made_up = spark.range(0, 400, 1, 8).selectExpr("id AS sheet_row", "2020 + id % 4 AS year")
    snapshots.write_snapshot(made_up, str(tmp_path / "snapshot"))
    assert len(list(tmp_path.glob("snapshot/year=*/*.parquet"))) == 4
    split = made_up.selectExpr("*", "if(sheet_row < 200, 'missing_month', null) AS reason")
    snapshots.refresh_ledger(split, str(tmp_path / "split"), made_up.schema)
    assert len(list(tmp_path.glob("split/kept=*/year=*/*.parquet"))) == 8
