"""Chat turns as training examples, one for every reply of the assistant.

A conversation is formatted once, turn by turn.  An example is a prefix of that
text: everything before the reply is context, and only the reply is trainable.
An example therefore names its context by length (`context_chars`) instead of
repeating it, and the output grows with the turns, not with their square.
`example_texts` spells the examples out for a trainer that wants whole texts.

A turn is `<s>role`, a line feed, the text and `</s>`.  Where a text itself holds
one of these marks or the bracketed marks of instruction templates, a backslash
goes behind its first character; one more if there are some already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARK = r"/?(?:s>|INST\]|SYS\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_MARK})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_MARK})", "$1$2")


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: the conversation, position (from 0), formatted, context_chars and trainable.

    context_chars counts the formatted characters before the turn.  Every
    trainable row, a turn of the role `assistant`, is an example.  Turns are
    ordered by number, then role, then text, nulls first; null roles and texts
    count as empty, and rows of a null conversation as one conversation.
    Repeated rows stay.  Other columns are ignored.
    """
    role_text = F.regexp_replace(F.regexp_replace(F.coalesce(F.col(role), F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.concat(F.lit("<s>"), escape(role_text), F.lit("\n"), escape(F.coalesce(F.col(text), F.lit(""))), F.lit("</s>")).alias("formatted"),
    )
    order = Window.partitionBy("conversation").orderBy("turn", "role", "formatted").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        F.col("conversation").alias(conversation), (F.count("*").over(order) - 1).alias("position"), "formatted",
        (F.sum(F.length("formatted")).over(order) - F.length("formatted")).alias("context_chars"),
        (F.coalesce("role", F.lit("")) == "assistant").alias("trainable"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add role and text, as they were before formatting (empty where they were null)."""
    role = F.regexp_extract("formatted", "^<s>([^\n]*)\n", 1)
    text = F.expr("substring(formatted, locate('\n', formatted) + 1, length(formatted) - locate('\n', formatted) - 4)")
    role = F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return formatted.withColumns({"role": F.regexp_replace(role, r"\\\\", r"\\"), "text": unescape(text)})


def example_texts(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every example with its whole text: the conversation, position, context and reply.

    The size is that of all contexts together, so filter long conversations first.
    """
    replies = formatted.where("trainable").select(F.col(conversation).alias("c"), F.col("position").alias("p"), F.col("formatted").alias("reply"))
    before = replies.join(formatted, F.col("c").eqNullSafe(F.col(conversation)) & (F.col("position") < F.col("p")), "left")
    parts = before.groupBy("c", "p", "reply").agg(F.sort_array(F.collect_list(F.struct("position", "formatted"))).alias("parts"))
    return parts.select(F.col("c").alias(conversation), F.col("p").alias("position"), F.array_join("parts.formatted", "").alias("context"), "reply")


def whole_conversations(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its formatted text, and its examples as places in that text.

    An example is context_chars, how many characters at the beginning are its
    context, and reply_chars, how many behind these are the reply to train on.
    """
    turn = F.struct("position", "formatted", "context_chars", "trainable")
    rows = formatted.groupBy(conversation).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    example = lambda t: F.struct(t["context_chars"].alias("context_chars"), F.length(t["formatted"]).alias("reply_chars"))
    return rows.select(conversation, F.array_join("turns.formatted", "").alias("formatted"), F.transform(F.filter("turns", lambda t: t["trainable"]), example).alias("examples"))


def digest(conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what its text and examples hold when read back: counts and checksums.

    The text is cut at the marks that end a turn.  A turn counts as trained on
    if an example's context ends where the turn begins, and its reply where the
    turn ends.  A checksum needs the conversation's text in one row.
    """
    cut = conversations.select(F.col(conversation).alias("c"), F.posexplode(F.split("formatted", "(?<=</s>)")).alias("position", "formatted")).where("formatted != ''")
    so_far = Window.partitionBy("c").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = read_turns(cut.withColumn("end", F.sum(F.length("formatted")).over(so_far)))
    replies = conversations.select(F.col(conversation).alias("own"), F.explode("examples").alias("example")).select("own", "example.*")
    ends = (F.col("end") - F.length("formatted") == F.col("context_chars")) & (F.col("end") == F.col("context_chars") + F.col("reply_chars"))
    turns = turns.join(replies, F.col("c").eqNullSafe(F.col("own")) & ends, "left")
    turn = F.struct("position", F.col("context_chars").isNotNull().alias("trained"), F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("whole"), "text")
    rows = turns.groupBy("c").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.max("end").alias("formatted_chars"))
    loss = F.array_join(F.filter("turns", lambda t: t["trained"])["text"], "")
    return rows.select(
        F.col("c").alias(conversation), F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns.whole", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
