"""A folder that keeps both cleaned ledgers, for later calls to continue and for questions to reuse.

Each ledger is dealt into buckets of whole workbooks.  A batch of new rows
rewrites only the buckets that it touches, each into a new folder, so a bucket is
always read from one place and never needs a separate clean-up of superseded
rows.  The batch then writes a small list that names the folder of every bucket.
The last thing that appears is the list's `_SUCCESS` file: from that moment
readers see the new version, before it the old one.  A stop at any other point
leaves folders that no list names.  The stream's own checkpoint runs the batch
again, and a batch that is already listed is skipped.

Superseded deliveries stay beside the current ones, out of the way of queries:
rows of theirs may still arrive, and are then judged with all others.

Nothing is deleted.  :func:`unused_folders` names what a caller may remove.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesbook.operators import ingest
from duesbook.sources import tables
from duesbook.streaming import ledgers

#: Buckets of a new store.  More of them make small updates cheaper, and files smaller.
BUCKETS = 32


class Ledger(NamedTuple):
    """How one of the two ledgers is read, cleaned and stored."""

    table: str
    columns: list[str]
    schema: T.StructType


LEDGERS = {
    "dues": Ledger("dues_rows", ingest.DUES_COLUMNS, ledgers.DUES_STORED),
    "expenses": Ledger("expense_rows", ingest.EXPENSE_COLUMNS, ledgers.EXPENSES_STORED),
}
_TYPED = {"dues": ledgers.typed_dues_batch, "expenses": ledgers.typed_expenses_batch}


class Version(NamedTuple):
    """One complete state of a ledger: the last batch in it, and the folder of each bucket."""

    batch: int
    buckets: int
    folders: dict[int, str]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def newest_list(spark: SparkSession, home: str, schema: str) -> list[Row]:
    """The rows of the newest complete list of folders under ``home``; none before the first."""
    lists = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{home}/versions/*/_SUCCESS")]
    return spark.read.schema(schema).json(lists[-1]).collect() if lists else []


def new_name(batch_id: int) -> str:
    """A folder name of its own for each attempt, in the order of batches."""
    return f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"


def current_version(spark: SparkSession, folder: str, ledger: str) -> Version | None:
    """The newest complete version of a stored ledger, if there is any."""
    rows = newest_list(spark, f"{folder}/{ledger}", "batch long, buckets int, bucket int, name string")
    if not rows:
        return None
    return Version(rows[0].batch, rows[0].buckets, {r.bucket: r.name for r in rows if r.bucket is not None})


def _read(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)


def _add_batch(folder: str, ledger: str, new_buckets: int, batch: DataFrame, batch_id: int) -> None:
    """Rewrite the buckets that a batch touches and switch to the new version."""
    spark, home, schema = batch.sparkSession, f"{folder}/{ledger}", LEDGERS[ledger].schema
    version = current_version(spark, folder, ledger) or Version(-1, new_buckets, {})
    if version.batch >= batch_id:
        return
    bucket = F.pmod(F.xxhash64("workbook"), F.lit(version.buckets)).cast("int")
    touched = [r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()]
    old = _read(spark, [f"{home}/rows/{version.folders[b]}/bucket={b}" for b in touched if b in version.folders], schema)
    rows = old.unionByName(_TYPED[ledger](batch).select(*schema.fieldNames())).distinct()
    latest = ingest.latest_loads(rows).select("workbook", F.col("load_id").alias("latest"))
    rows = rows.join(latest, "workbook").withColumns({"bucket": bucket, "current": F.col("load_id") == F.col("latest")}).drop("latest")
    name = new_name(batch_id)
    # Rebalancing gives each bucket files of a sensible size, however uneven the buckets are.
    rows.hint("rebalance", "bucket").write.partitionBy("bucket", "current").parquet(f"{home}/rows/{name}")
    folders = version.folders | dict.fromkeys(touched, name)
    listed = [(batch_id, version.buckets, b, n) for b, n in folders.items()] or [(batch_id, version.buckets, None, None)]
    spark.createDataFrame(listed, "batch long, buckets int, bucket int, name string").coalesce(1).write.json(f"{home}/versions/{name}")


def refresh(spark: SparkSession, data_dir: str, folder: str, buckets: int = BUCKETS) -> None:
    """Take in the rows of both raw tables that earlier calls on the folder have not."""
    for ledger, kind in LEDGERS.items():
        stream = tables.read_stream(spark, data_dir, kind.table)
        ledgers.run_stream(stream, lambda df, n, ledger=ledger: _add_batch(folder, ledger, buckets, df, n), f"{folder}/{ledger}/checkpoint")


def _current_rows(spark: SparkSession, folder: str, ledger: str) -> DataFrame | None:
    version = current_version(spark, folder, ledger)
    if version is None:
        return None
    paths = [f"{folder}/{ledger}/rows/{name}/bucket={b}/current=true" for b, name in version.folders.items()]
    return _read(spark, paths, LEDGERS[ledger].schema)


def read_ledger(spark: SparkSession, folder: str, ledger: str) -> DataFrame | None:
    """The cleaned ledger (``dues`` or ``expenses``) kept in a folder; None where there is none."""
    rows = _current_rows(spark, folder, ledger)
    return None if rows is None else rows.where("kept").select(*LEDGERS[ledger].columns)


def stored_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ledger and workbook: the delivery now kept, its cleaned rows and their amount."""
    found = spark.createDataFrame([], "ledger string, workbook string, load_id long, rows long, amount decimal(18,2)")
    for ledger in LEDGERS:
        rows = _current_rows(spark, folder, ledger)
        if rows is not None:
            amount = F.coalesce(F.sum(F.when(F.col("kept"), F.col("amount"))), F.lit(0)).cast("decimal(18,2)")
            sums = rows.groupBy("workbook", "load_id").agg(F.count_if("kept").alias("rows"), amount.alias("amount"))
            found = found.unionByName(sums.withColumn("ledger", F.lit(ledger)))
    return found


def unused_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the store that its current versions don't need, while no call is writing and no query reading."""
    unused = []
    for ledger in LEDGERS:
        version = current_version(spark, folder, ledger)
        needed = set(version.folders.values()) if version else set()
        unused += [p for p in matching_paths(spark, f"{folder}/{ledger}/rows/*") if p.rsplit("/", 1)[-1] not in needed]
    return unused
