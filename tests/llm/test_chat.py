import hashlib

from pyspark.sql import functions as F

from duesbook.llm import chat

# Chat turns made up for the test.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\s> \[SYS] [\\/INST] <<s>"), (1, 2, "user", None), (1, 3, "assistant", "x" * 50_000), (1, 4, "tool", "é\n🙂"),
    (2, 0, None, ""), (3, 0, "user", "twice"), (3, 0, "user", "twice"), (3, 1, "assistant", ""), (None, None, "a\\n\nb\\", "c"), (4, 0, "assistant", "first"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    return chat.format_turns(turns.withColumns({"position": turns.turn, "formatted": turns.text}))


def test_reads_back_every_turn_and_hides_marks_in_texts(spark):
    rows = chat.read_turns(formatted(spark)).collect()
    assert sorted((r.conv_id or 0, r.role, r.text) for r in rows) == sorted((c or 0, r or "", t or "") for c, _, r, t in TURNS)
    for r in rows:
        assert r.formatted.count("<s>") == r.formatted.count("</s>") == 1 and "[INST]" not in r.formatted


def test_digest(spark):
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    found = {r.conv_id: r for r in chat.digest(chat.whole_conversations(formatted(spark))).collect()}
    for conv in (1, 2, 3, 4, None):
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        got = found.pop(conv)
        assert got[1:5] == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss))
    assert not found


def test_digest_reads_replies_where_examples_place_them(spark):
    whole = chat.whole_conversations(formatted(spark)).where("conv_id = 1")
    assert [len(r.examples) for r in whole.collect()] == [2]
    moved = "transform(examples, e -> named_struct('context_chars', e.context_chars + 1, 'reply_chars', e.reply_chars))"
    for changed in (moved, "slice(examples, 1, 1)"):
        before, after = (chat.digest(x).first() for x in (whole, whole.withColumn("examples", F.expr(changed))))
        assert before.turns_sha256 == after.turns_sha256 and before.loss_chars > after.loss_chars


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    rows = formatted(spark)
    examples = {(r.conv_id, r.position): r for r in chat.example_texts(rows).collect()}
    assert sorted((k for k in examples)) == [(1, 1), (1, 3), (3, 2), (4, 0)]
    turns = {(r.conv_id, r.position): r for r in rows.collect()}
    for (conv, position), r in examples.items():
        assert r.context == "".join(turns[conv, k].formatted for k in range(position))
        assert len(r.context) == turns[conv, position].context_chars and r.reply == turns[conv, position].formatted


def test_empty_table(spark):
    assert chat.digest(chat.whole_conversations(chat.format_turns(spark.createDataFrame([], SCHEMA)))).collect() == []
