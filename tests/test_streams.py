"""Streams equal their batch counterparts for any batch split, across a
restart from the checkpoint, and when a batch is processed twice."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from duesbook.operators import ingest
from duesbook.sources import tables
from duesbook.streaming import ledgers

from conftest import data_dir


def split_table(name: str, parts: int, folder: str, first: int = 0, last: int | None = None) -> None:
    """Write slices of a raw table, in table order, as numbered files."""
    t = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
    n = t.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts)[first:last]:
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def same(a, b):
    a = a.select(*sorted(a.columns))
    b = b.select(*sorted(b.columns))
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd_dues(spark):
    return ingest.clean_dues(tables.read_dues_rows(spark, data_dir("odd"))).cache()


def test_dues_stream_with_restart_equals_batch(spark, odd_dues):
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    split_table("dues_rows", 6, src, 0, 3)
    stream = tables.read_stream(spark, src, "dues_rows", files_per_batch=1)
    ledgers.ingest_dues_stream(stream, out + "/table", out + "/ck")
    mid = ledgers.dues_snapshot(spark, out + "/table")
    assert mid.count() > 0
    split_table("dues_rows", 6, src, 3, None)
    stream = tables.read_stream(spark, src, "dues_rows", files_per_batch=1)
    ledgers.ingest_dues_stream(stream, out + "/table", out + "/ck")
    same(ledgers.dues_snapshot(spark, out + "/table"), odd_dues)


def test_replayed_batch_changes_nothing(spark, odd_dues):
    out = tempfile.mkdtemp(prefix="out-")
    raw = tables.read_dues_rows(spark, data_dir("odd"))
    ledgers.merge_dues_batch(raw, out + "/table")
    ledgers.merge_dues_batch(raw, out + "/table")
    same(ledgers.dues_snapshot(spark, out + "/table"), odd_dues)


def files_below(folder: str) -> int:
    return sum(f.endswith(".parquet") for _, _, names in os.walk(folder) for f in names)


def many_workbooks(spark, n: int = 300):
    """Made-up dues rows, one per society and workbook."""
    return spark.range(n).selectExpr(
        "id as society_id", "id as load_id", "timestamp'2024-05-01' as loaded_at", "concat('book', id) as workbook", "2L as sheet_row",
        "'Jan 2024' as month", "'2024-01-05' as date", "'101' as flat_number", "'A Person' as name", "'0' as amount", "'0' as late_charges",
    )


def test_refresh_takes_more_files_at_once_the_more_there_are(spark):
    folder = tempfile.mkdtemp(prefix="many-")
    os.mkdir(f"{folder}/dues_rows.parquet")
    for i in range(40):
        open(f"{folder}/dues_rows.parquet/{i}.parquet", "w").close()
        assert tables.files_in_turn(spark, folder, "dues_rows") == max(1, (i + 1) // 10)
