"""Session settings the ledger jobs rely on, and the shared work folder.

Timestamps are interpreted in UTC and adaptive execution is on, so joins
against small per-load or per-society tables become broadcasts only after
Spark has measured them, and skewed shuffle partitions are split at runtime.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Rows of long texts reach Python workers in small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


#: Of a ledger's Parquet files, for one partition of a shuffle: a few hundred thousand rows.
LEDGER_BYTES = 2_000_000
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure_ledgers(spark: SparkSession, path: str) -> None:
    """Let shuffles of a large ledger start with partitions in proportion to its files.

    Its rows take a few bytes each in files and shuffles but hundreds while they
    are sorted or grouped, so a fixed number of partitions, or partitions of the
    usual size, would need ever more memory for one task.  For the same reason a
    task reads no more small files together than the smallest share allows.
    """
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    now = spark.conf.get(_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if size // LEDGER_BYTES > int(now):
        spark.conf.set(_PARTITIONS, str(size // LEDGER_BYTES))


def configure_long_texts(spark: SparkSession) -> None:
    """Let Parquet writers look at their memory after every row, as a few answers can fill it; else they first collect a hundred."""
    for limit in ("min", "max"):
        spark.conf.set(f"parquet.page.size.row.check.{limit}", "1")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` once as Parquet in a fresh folder under the shared
    checkpoint folder and return a DataFrame reading it back.

    This cuts the lineage (later stages and retries start from files on
    shared storage) and, unlike an eager ``checkpoint()``, computes the input
    only once.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (a finished intermediate)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
