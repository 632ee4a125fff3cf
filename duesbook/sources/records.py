"""JSON record export of the cleaned dues ledger, for API consumers.

Every key is always present and nulls are written as ``null`` (never
omitted), dates as ``yyyy-MM-ddTHH:mm:ss``, money as JSON numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEYS = [
    "month", "date", "flat_number", "name", "amount", "late_charges", "is_vacant", "is_paid", "year",
]


def dues_records(dues: DataFrame) -> DataFrame:
    """One JSON object per cleaned dues row, keyed by (load_id, sheet_row)."""
    fields = [
        F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss").alias("date") if k == "date" else F.col(k)
        for k in RECORD_KEYS
    ]
    return dues.select(
        "load_id", "sheet_row",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"),
    )


def write_records(records: DataFrame, out_dir: str) -> None:
    """Write records once as Parquet (with keys) and then as JSON lines."""
    keys = os.path.join(out_dir, "keys")
    records.write.mode("overwrite").parquet(keys)
    spark = records.sparkSession
    spark.read.parquet(keys).select("record").write.mode("overwrite").text(os.path.join(out_dir, "json"))
