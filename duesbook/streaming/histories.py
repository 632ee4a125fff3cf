"""Conversation histories kept current from the message stream.

The stream passes each message on once: the ones it has seen are its state, kept
in its checkpoint, and none is dropped for lateness.  A batch therefore writes
only new messages, however long their threads are.  Once there are eight folders
of a size they are merged into one of the next size, so that a message is
rewritten a few times in all, and reading opens few folders.  As in
:mod:`duesbook.streaming.store`, a list of folders appears last and switches
readers to the new version in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators.messages import thread_history
from duesbook.sources.tables import MESSAGES_SCHEMA
from duesbook.streaming import ledgers
from duesbook.streaming.store import new_name, newest_list

#: Folders of one size that are merged into one.
MERGED_AT_ONCE = 8


def _folders(spark: SparkSession, folder: str) -> tuple[int, list[tuple[int, str]]]:
    """The last batch taken in, and the size class and name of each folder in use."""
    rows = newest_list(spark, folder, "batch long, size int, name string")
    return (rows[0].batch if rows else -1), [(r.size, r.name) for r in rows]


def _read(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], MESSAGES_SCHEMA)
    return spark.read.schema(MESSAGES_SCHEMA).parquet(*[f"{folder}/messages/{n}" for n in names])


def add_messages(folder: str, batch: DataFrame, batch_id: int) -> None:
    """Store a batch's new messages; a batch that is already in the list changes nothing."""
    spark = batch.sparkSession
    done, used = _folders(spark, folder)
    if done >= batch_id:
        # The stream still has to read the batch through to keep its state.
        batch.write.format("noop").mode("overwrite").save()
        return
    name, size = new_name(batch_id), 0
    batch.select(*MESSAGES_SCHEMA.fieldNames()).write.parquet(f"{folder}/messages/{name}")
    used.append((0, name))
    while len(full := [n for s, n in used if s == size]) >= MERGED_AT_ONCE:
        merged, size = new_name(batch_id), size + 1
        _read(spark, folder, full).hint("rebalance", "thread_id").write.parquet(f"{folder}/messages/{merged}")
        used = [(s, n) for s, n in used if n not in full] + [(size, merged)]
    listed = spark.createDataFrame([(batch_id, s, n) for s, n in used], "batch long, size int, name string")
    listed.coalesce(1).write.json(f"{folder}/versions/{name}")


def keep_histories(stream: DataFrame, folder: str) -> None:
    """Take in what a stream of messages has that earlier calls on the folder have not."""
    unseen = stream.dropDuplicates(["thread_id", "turn"])
    ledgers.run_stream(unseen, lambda df, n: add_messages(folder, df, n), f"{folder}/checkpoint")


def stored_histories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per thread: all its messages so far, in order."""
    return thread_history(_read(spark, folder, [n for _, n in _folders(spark, folder)[1]]))
