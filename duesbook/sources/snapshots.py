"""Ledger snapshots on shared storage.

A snapshot is the cleaned ledger written once as Parquet, partitioned by
``year`` so a month or year question only lists and reads that year's files.
Dropped rows go to a quarantine folder beside it for the society to fix.
Writing a snapshot also cuts the lineage of everything downstream: later
queries start from files, not from the cleaning plan.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DUES_SCHEMA = T.StructType([
    T.StructField("society_id", T.LongType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("flat_number", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("late_charges", T.DecimalType(18, 2)),
    T.StructField("is_vacant", T.BooleanType()),
    T.StructField("is_paid", T.BooleanType()),
    T.StructField("year", T.LongType()),
])

EXPENSES_SCHEMA = T.StructType([
    T.StructField("society_id", T.LongType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("expense_type", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("spend_by", T.StringType()),
    T.StructField("year", T.LongType()),
])


def write_snapshot(clean: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``clean``, partitioned by year.

    Each year's rows are brought together first.  Else every task would write a
    small file for every year, and each later query would open all of them.
    """
    clean.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot back with its fixed schema (``year`` stays bigint)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def refresh_ledger(split: DataFrame, out_dir: str, schema: T.StructType) -> DataFrame:
    """Write the snapshot and the quarantine of a cleaning pass in one go; return the snapshot.

    ``split`` has the ledger's columns, ``reason`` (null for rows that are kept)
    and the raw cells of dropped rows.  Both parts lie in ``out_dir``, partitioned
    by year: see :func:`read_quarantine` for the dropped rows.
    """
    split.withColumn("kept", F.col("reason").isNull()).hint("rebalance", "kept", "year").write.partitionBy("kept", "year").parquet(out_dir)
    return _read_part(split.sparkSession, out_dir, True, schema)


def read_quarantine(spark: SparkSession, out_dir: str, raw_cells: list[str]) -> DataFrame:
    """The rows that :func:`refresh_ledger` set aside, with the reason and their raw cells, for the society to fix."""
    texts = [T.StructField(c, T.StringType()) for c in ("workbook", "reason", *("raw_" + c for c in raw_cells))]
    keys = [T.StructField(c, T.LongType()) for c in ("society_id", "load_id", "sheet_row")]
    found = _read_part(spark, out_dir, False, T.StructType([*keys, *texts]))
    return found.select("society_id", "workbook", "load_id", "sheet_row", "reason", *("raw_" + c for c in raw_cells))


def _read_part(spark: SparkSession, out_dir: str, kept: bool, schema: T.StructType) -> DataFrame:
    """One part of a refreshed ledger; a part without rows has no folder, which the whole one's filter allows for."""
    whole = spark.read.schema(T.StructType([*schema.fields, T.StructField("kept", T.BooleanType())])).parquet(out_dir)
    return whole.where(F.col("kept") == kept).select(*schema.fieldNames())


_LOCK = threading.Lock()
_SNAPSHOTS: dict[tuple, str] = {}


def input_version(spark: SparkSession, path: str) -> tuple:
    """(total bytes, latest modification time, file count) of a file or folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    size, mtime, n = 0, 0, 0
    while it.hasNext():
        st = it.next()
        size += st.getLen()
        mtime = max(mtime, st.getModificationTime())
        n += 1
    return size, mtime, n


def ledger_snapshot(
    spark: SparkSession, source: str, build: Callable[[], DataFrame], schema: T.StructType
) -> DataFrame:
    """Read the snapshot of a cleaned ledger, writing it first if this session
    has none for the current version of ``source``.

    Ingest is the expensive step (every cell is parsed); queries then scan
    typed, year-partitioned Parquet.  A changed source (size, file count or
    modification time) gets a fresh snapshot.
    """
    from duesbook import session

    key = (spark.sparkContext.applicationId, source, input_version(spark, source))
    with _LOCK:
        path = _SNAPSHOTS.get(key)
        if path is None:
            path = session.job_dir(spark, "ledger-snapshot")
            write_snapshot(build(), path)
            _SNAPSHOTS[key] = path
    return read_snapshot(spark, path, schema)
