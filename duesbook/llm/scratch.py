"""Intermediate tables of a job in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook import session


class Scratch:
    """Writes intermediate tables, and removes its own once nothing reads them any more."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folders: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """The table as read back from files, which also cuts its lineage."""
        folder = session.job_dir(self.spark, name)
        df.write.parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        self.folders.append((written, folder))
        return written

    def remove(self, *tables: DataFrame) -> None:
        for written, folder in self.folders:
            if any(written is t for t in tables):
                session.remove_own_dir(self.spark, folder)
        self.folders = [x for x in self.folders if not any(x[0] is t for t in tables)]
