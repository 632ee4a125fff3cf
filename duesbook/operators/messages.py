"""Conversation logs: message histories, answers, streamed reply assembly.

Groups are single conversations (``thread_id``) or single replies
(``thread_id, turn``), whose size is bounded by one chat, so collecting a
group's rows into one array is safe.  Exact repeats of a message or chunk are
removed by key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.text import strip

def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per (thread_id, turn); repeated rows are exact copies."""
    return messages.dropDuplicates(["thread_id", "turn"])


def thread_history(messages: DataFrame, system_text: str | None = None) -> DataFrame:
    """Each thread's messages ordered by turn, optionally after a system message."""
    msgs = unique_messages(messages)
    hist = msgs.groupBy("thread_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages")
    )
    if system_text is not None:
        sys_msg = F.struct(
            F.lit(None).cast("bigint").alias("turn"), F.lit("system").alias("role"),
            F.lit(system_text).alias("text"),
        )
        hist = hist.withColumn("messages", F.array_prepend("messages", sys_msg))
    return hist


def last_message(messages: DataFrame) -> DataFrame:
    """The message with the greatest turn in each thread, whatever its role."""
    return messages.groupBy("thread_id").agg(
        F.max(F.struct("turn", "role", "text", "sent_at")).alias("m")
    ).select("thread_id", "m.turn", "m.role", "m.text", "m.sent_at")


def is_visible_chunk() -> F.Column:
    """A reply piece the user sees: model text, no tool call, not a tool result, not empty."""
    return (
        (F.col("node") == "llm_node") & ~F.col("has_tool_calls")
        & (F.coalesce(F.col("kind"), F.lit("")) != "tool")
        & F.col("content").isNotNull() & (F.col("content") != "")
    )


def visible_chunks(chunks: DataFrame) -> DataFrame:
    """Visible reply pieces, each (thread_id, turn, chunk_index) once."""
    return chunks.where(is_visible_chunk()).select(
        "thread_id", "turn", "chunk_index", "content"
    ).dropDuplicates(["thread_id", "turn", "chunk_index"])


def assemble_replies(chunks: DataFrame) -> DataFrame:
    """Each reply's visible pieces concatenated in chunk order, no separator."""
    vis = visible_chunks(chunks)
    ordered = F.array_sort(F.collect_list(F.struct("chunk_index", "content")))
    return vis.groupBy("thread_id", "turn").agg(
        F.array_join(F.transform(ordered, lambda x: x["content"]), "").alias("reply"),
        F.count(F.lit(1)).alias("chunks"),
    )


def agent_round_counts(messages: DataFrame) -> DataFrame:
    """Per user question: tool round-trips, whether it was answered and how fast.

    An exchange runs from a user message to the thread's next user message.
    It is answered when some assistant message in it has non-blank text; the
    answer time is that last such message's ``sent_at`` minus the question's.
    """
    msgs = unique_messages(messages)
    w = Window.partitionBy("thread_id").orderBy("turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_user = F.col("role") == "user"
    tagged = msgs.withColumn(
        "user_turn", F.max(F.when(is_user, F.col("turn"))).over(w)
    ).where(F.col("user_turn").isNotNull())
    answer = (F.col("role") == "assistant") & (strip(F.col("text")) != "")
    agg = tagged.groupBy("thread_id", "user_turn").agg(
        F.count_if(F.col("role") == "tool").alias("tool_rounds"),
        F.max(F.when(is_user, F.col("sent_at"))).alias("asked_at"),
        F.max(F.when(answer, F.struct("turn", "sent_at"))).alias("last_answer"),
    )
    secs = (
        F.unix_micros(F.col("last_answer.sent_at")) - F.unix_micros(F.col("asked_at"))
    ).cast("double") / 1e6
    return agg.select(
        "thread_id", "user_turn", "tool_rounds",
        F.col("last_answer").isNotNull().alias("answered"),
        F.when(F.col("last_answer").isNotNull(), secs).alias("answer_seconds"),
    )


def thread_records(messages: DataFrame) -> DataFrame:
    """Each thread as one JSON document of its ordered messages, all keys present."""
    msgs = unique_messages(messages)
    ordered = F.array_sort(F.collect_list(F.struct(
        "turn", "role", "text",
        F.date_format(F.col("sent_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("sent_at"),
    )))
    doc = F.struct(F.col("thread_id"), ordered.alias("messages"))
    return msgs.groupBy("thread_id").agg(doc.alias("doc")).select(
        "thread_id", F.to_json("doc", {"ignoreNullFields": "false"}).alias("record")
    )


# DuckDB statements over views ``messages`` and ``reply_chunks``; tests
# compare them with the Spark queries.
LAST_MESSAGE_SQL = """
SELECT thread_id, arg_max(turn, turn) AS turn, arg_max(role, turn) AS role, arg_max(text, turn) AS text,
       arg_max(sent_at, turn) AS sent_at
FROM (SELECT DISTINCT * FROM messages) GROUP BY thread_id
"""

VISIBLE_CHUNKS_SQL = """
SELECT DISTINCT thread_id, turn, chunk_index, content FROM reply_chunks
WHERE node = 'llm_node' AND NOT has_tool_calls AND coalesce(kind, '') <> 'tool'
  AND content IS NOT NULL AND content <> ''
"""

ASSEMBLE_REPLIES_SQL = f"""
SELECT thread_id, turn, string_agg(content, '' ORDER BY chunk_index) AS reply, count(*) AS chunks
FROM ({VISIBLE_CHUNKS_SQL}) GROUP BY thread_id, turn
"""
