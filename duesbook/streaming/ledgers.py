"""Continuous ingest: delivered sheet rows stream in, the snapshot stays current.

Each micro-batch (``foreachBatch``) is cleaned and written to a folder of its
own, ``batch_id=<n>``, under the ledger table; nothing that is already there is
changed.  A batch that is replayed after a stop rewrites only its own folder,
with the same rows.  Readers keep, for each workbook, the rows of the latest
load that any batch has brought (greatest ``loaded_at``, then ``load_id``),
repeats once, so late and repeated deliveries land where they belong.  Dropped
rows stay in the table with ``kept = false``: that is the quarantine.

Streaming progress lives in the query's checkpoint location; a restarted query
resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesbook.operators import ingest
from duesbook.sources import snapshots

PARTITIONS = ["society_id", "workbook"]


def _stored_schema(clean: T.StructType, raw_cells: list[str]) -> T.StructType:
    fields = [f for f in clean.fields if f.name not in PARTITIONS]
    fields += [T.StructField("loaded_at", T.TimestampType()), T.StructField("kept", T.BooleanType())]
    fields += [T.StructField("raw_" + c, T.StringType()) for c in raw_cells]
    fields += [T.StructField("society_id", T.LongType()), T.StructField("workbook", T.StringType())]
    return T.StructType(fields)


DUES_STORED = _stored_schema(snapshots.DUES_SCHEMA, ["month", "flat_number"])
EXPENSES_STORED = _stored_schema(snapshots.EXPENSES_SCHEMA, ["month", "amount"])


def typed_dues_batch(raw: DataFrame) -> DataFrame:
    """Raw dues rows as they are stored: typed, with `kept` telling whether cleaning keeps them."""
    t = ingest.typed_dues(raw)
    kept = F.col("c_month").isNotNull() & F.col("c_flat_number").isNotNull()
    return t.select(*_stored_cols(DUES_STORED, t, kept))


def typed_expenses_batch(raw: DataFrame) -> DataFrame:
    """Raw expense rows as they are stored."""
    t = ingest.typed_expenses(raw)
    kept = F.col("c_month").isNotNull()
    return t.select(*_stored_cols(EXPENSES_STORED, t, kept))


def _stored_cols(schema: T.StructType, typed: DataFrame, kept: F.Column) -> list[F.Column]:
    out = []
    for f in schema.fields:
        if f.name == "kept":
            out.append(kept.alias("kept"))
        elif f.name.startswith("raw_"):
            out.append(F.col(f.name[4:]).alias(f.name))
        elif ("c_" + f.name) in typed.columns:
            out.append(F.col("c_" + f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_stored(spark: SparkSession, table: str, schema: T.StructType, workbooks: DataFrame | None = None) -> DataFrame:
    """The rows of each workbook's latest load; of these ``workbooks`` only, if given."""
    rows = spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
    if workbooks is not None:
        rows = rows.join(workbooks, PARTITIONS, "left_semi")
    latest = rows.groupBy(*PARTITIONS).agg(F.max(F.struct("loaded_at", "load_id")).alias("_latest"))
    current = rows.join(latest, PARTITIONS).where(F.struct("loaded_at", "load_id") == F.col("_latest"))
    return current.select(*schema.fieldNames()).distinct()


def merge_batch(batch_typed: DataFrame, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Add a batch's cleaned rows to the ledger table; returns the touched workbooks."""
    folder = f"{table}/batch_id={batch_id}"
    batch_typed.select(*schema.fieldNames()).write.mode("overwrite").parquet(folder)
    return batch_typed.sparkSession.read.schema(schema).parquet(folder).select(*PARTITIONS).distinct()


def merge_dues_batch(batch_raw: DataFrame, table: str, batch_id: int = 0) -> DataFrame:
    return merge_batch(typed_dues_batch(batch_raw), table, DUES_STORED, batch_id)


def merge_expenses_batch(batch_raw: DataFrame, table: str, batch_id: int = 0) -> DataFrame:
    return merge_batch(typed_expenses_batch(batch_raw), table, EXPENSES_STORED, batch_id)


def dues_snapshot(spark: SparkSession, table: str, workbooks: DataFrame | None = None) -> DataFrame:
    """The current cleaned dues ledger held by an ingest table."""
    return read_stored(spark, table, DUES_STORED, workbooks).where("kept").select(*ingest.DUES_COLUMNS)


def expenses_snapshot(spark: SparkSession, table: str, workbooks: DataFrame | None = None) -> DataFrame:
    """The current cleaned expense ledger held by an ingest table."""
    return read_stored(spark, table, EXPENSES_STORED, workbooks).where("kept").select(*ingest.EXPENSE_COLUMNS)


def dues_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows of current dues deliveries that cleaning drops, with the reason."""
    s = read_stored(spark, table, DUES_STORED).where(~F.col("kept"))
    reason = F.when(F.col("month").isNull(), F.lit("missing_month")).otherwise(F.lit("bad_flat_number"))
    return s.select(
        "society_id", "workbook", "load_id", "sheet_row", reason.alias("reason"),
        F.col("raw_month"), F.col("raw_flat_number"),
    )


def run_stream(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
    available_now: bool = True, name: str | None = None,
):
    """Start a ``foreachBatch`` query; with ``available_now`` it drains what is
    there and stops (returns after termination), else it returns the handle."""
    w = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


def ingest_dues_stream(stream: DataFrame, table: str, checkpoint: str, **kw):
    """Keep the dues ledger table at ``table`` current from a stream of raw dues rows."""
    return run_stream(stream, lambda df, n: merge_dues_batch(df, table, n), checkpoint, **kw)


def ingest_expenses_stream(stream: DataFrame, table: str, checkpoint: str, **kw):
    """Keep the expense ledger table at ``table`` current from a stream of raw expense rows."""
    return run_stream(stream, lambda df, n: merge_expenses_batch(df, table, n), checkpoint, **kw)
