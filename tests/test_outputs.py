"""Record exports, workbook codec and the question router."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from duesbook.operators import ingest, messages
from duesbook.plans import routing
from duesbook.sources import records, tables

from conftest import data_dir


def test_dues_records_have_every_key(spark):
    d = ingest.clean_dues(tables.read_dues_rows(spark, data_dir("odd")))
    recs = records.dues_records(d).collect()
    assert len(recs) == d.count()
    for r in recs[:2000]:
        obj = json.loads(r["record"])
        assert list(obj) == records.RECORD_KEYS
    assert any(json.loads(r["record"])["date"] is None for r in recs)


def test_thread_records_are_ordered(spark):
    m = tables.read_messages(spark, data_dir("odd"))
    for r in messages.thread_records(m).collect():
        doc = json.loads(r["record"])
        turns = [x["turn"] for x in doc["messages"]]
        assert doc["thread_id"] == r["thread_id"] and turns == sorted(set(turns))
        assert all(set(x) == {"turn", "role", "text", "sent_at"} for x in doc["messages"])


def test_question_router_accuracy_and_case_invariance(spark):
    out = tempfile.mkdtemp(prefix="router-")
    m = tables.read_messages(spark, data_dir("sf0.01"))
    c = tables.read_tool_calls(spark, data_dir("sf0.01"))
    scored = routing.question_tool_classifier(m, c, out + "/model").cache()
    n = scored.count()
    assert n > 0
    assert scored.where("label = predicted").count() >= 0.85 * n
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(out + "/model")
    # made-up questions in different case and padding
    q = spark.createDataFrame([("Who has NOT paid for March 2024?",), ("   who has not paid for march 2024?  ",),
                               ("WHO HAS NOT PAID FOR MARCH 2024?",)], ["text"])
    preds = {r["predicted"] for r in routing.predict(model, q).collect()}
    assert len(preds) == 1
