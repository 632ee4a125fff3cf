"""Embedding columns: which vectors can be compared, and their form inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _finite(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def usual_length(embeddings: DataFrame, id_column: str, vector_column: str) -> int:
    """The number of components that most vectors have, of those that can be compared at all; 0 without any."""
    usual = _finite(embeddings, id_column, vector_column).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usual.n if usual else 0


def comparable(embeddings: DataFrame, id_column: str, vector_column: str, length: int | None = None) -> DataFrame:
    """Columns id and vector of the rows that can be compared with others.

    Null and zero vectors and those with null or non-finite components are left
    out, as are rows with a null id and vectors of another length than `length`,
    by default the usual one.
    """
    length = usual_length(embeddings, id_column, vector_column) if length is None else length
    return _finite(embeddings, id_column, vector_column).where(F.size("vector") == length)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
