"""Raw input tables, read with fixed schemas.

Each ledger delivery lands as rows of raw text cells plus delivery metadata
(``society_id``, ``load_id``, ``loaded_at``, ``workbook``, ``sheet_row``).
Schemas are fixed rather than inferred so a file with an odd column type fails
loudly instead of silently changing a query's meaning.  Only the columns a
query selects are read: Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from duesbook.session import configure_ledgers

_DELIVERY = [
    T.StructField("society_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
]


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


DUES_ROWS_SCHEMA = T.StructType(
    _DELIVERY + _strings("month", "date", "flat_number", "name", "amount", "late_charges")
)

EXPENSE_ROWS_SCHEMA = T.StructType(
    _DELIVERY
    + _strings("month", "date", "expense_type", "details", "amount", "spend_by", "unnamed_6", "unnamed_7")
)

MESSAGES_SCHEMA = T.StructType([
    T.StructField("thread_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

TOOL_CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("society_id", T.LongType()),
    T.StructField("thread_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("tool_name", T.StringType()),
    T.StructField("arguments", T.StringType()),
    T.StructField("called_at", T.TimestampType()),
])

REPLY_CHUNKS_SCHEMA = T.StructType([
    T.StructField("thread_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("chunk_index", T.LongType()),
    T.StructField("node", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("has_tool_calls", T.BooleanType()),
    T.StructField("content", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
])

SOCIETY_TERMS_SCHEMA = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("society_id", T.LongType()),
    T.StructField("effective_from", T.DateType()),
    T.StructField("monthly_fee", T.LongType()),
    T.StructField("due_day", T.LongType()),
])

SCHEMAS = {
    "dues_rows": DUES_ROWS_SCHEMA,
    "expense_rows": EXPENSE_ROWS_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "tool_calls": TOOL_CALLS_SCHEMA,
    "reply_chunks": REPLY_CHUNKS_SCHEMA,
    "society_terms": SOCIETY_TERMS_SCHEMA,
}

LEDGERS = ("dues_rows", "expense_rows")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its fixed schema."""
    if name in LEDGERS:
        configure_ledgers(spark, table_path(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_dues_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dues_rows")


def read_expense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_rows")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def read_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tool_calls")


def read_reply_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reply_chunks")


def read_society_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What societies decided about their fee and due day, one row per decision."""
    return read_table(spark, data_dir, "society_terms")


def files_in_turn(spark: SparkSession, data_dir: str, name: str, batches: int = 10) -> int:
    """How many files of a table each micro-batch should take to read those that are there in about ``batches`` batches.

    Every batch has costs of its own, so their number must not grow with the table.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder) and fs.getFileStatus(folder).isDirectory():
        return max(1, fs.getContentSummary(folder).getFileCount() // batches)
    later = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{name}-*.parquet"))
    return max(1, len(fs.globStatus(later) or []) // batches)


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one raw table of ``data_dir`` as a stream of its files, in file order.

    A table that is a folder is streamed as such.  Otherwise its files are
    ``<name>.parquet`` and later deliveries named ``<name>-<anything>.parquet``.
    New files are picked up as they arrive; each micro-batch takes at most
    ``files_per_batch`` files.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if name in LEDGERS and fs.exists(path):
        configure_ledgers(spark, table_path(data_dir, name))
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return r.parquet(table_path(data_dir, name))
    return r.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(data_dir)
