"""Route user questions to ledger tools with a model learned from chat logs.

Training examples are the logged conversations themselves: a user message is
labelled with the tool of the first tool call the assistant made before the
thread's next user message.  Messages the assistant answered without a tool
are unused.  The model is a Spark ML pipeline (word and word-pair
features, TF-IDF, multinomial logistic regression) trained and scored on
executors; text is lower-cased and tokenised on non-word characters, so case
and surrounding whitespace cannot change a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.operators.messages import unique_messages
from duesbook.session import materialize
from duesbook.operators.tools import TOOLS


def labelled_questions(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """User messages with the tool the assistant called next, if any."""
    users = unique_messages(messages).where(F.col("role") == "user")
    w = Window.partitionBy("thread_id").orderBy("turn")
    users = users.withColumn("next_user_turn", F.lead("turn").over(w))
    c = calls.select(F.col("thread_id"), F.col("turn").alias("call_turn"), "tool_name")
    cond = (
        (users["thread_id"] == c["thread_id"]) & (c["call_turn"] > users["turn"])
        & (c["call_turn"] < F.coalesce(users["next_user_turn"], F.lit(2**62)))
    )
    joined = users.join(c, cond).select(users["thread_id"], users["turn"], users["text"], "call_turn", "tool_name")
    return joined.groupBy("thread_id", "turn", "text").agg(
        F.min_by("tool_name", "call_turn").alias("label")
    )


def is_held_out(thread_id: F.Column) -> F.Column:
    """Threads kept out of training for evaluation: one in five."""
    return F.pmod(thread_id, F.lit(5)) == 0


def build_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="clean", outputCol="words", pattern="\\W+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=1 << 12)
    tf_b = HashingTF(inputCol="bigrams", outputCol="tf_b", numFeatures=1 << 12)
    idf_w = IDF(inputCol="tf_w", outputCol="f_w")
    idf_b = IDF(inputCol="tf_b", outputCol="f_b")
    features = VectorAssembler(inputCols=["f_w", "f_b"], outputCol="features")
    label = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=30, regParam=0.001,
                            elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[words, bigrams, tf_w, tf_b, idf_w, idf_b, features, label, lr])


def _clean(df: DataFrame) -> DataFrame:
    return df.withColumn("clean", F.lower(F.trim(F.regexp_replace("text", "\\s+", " "))))


def train(examples: DataFrame) -> PipelineModel:
    return build_pipeline().fit(_clean(examples))


def predict(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """Add ``predicted``: the tool name the model picks for each question text."""
    labels = model.stages[-2].labels
    scored = model.transform(_clean(questions))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_raw", labels=labels)
    out = to_name.transform(scored)
    known = F.col("predicted_raw").isin(TOOLS)
    return out.withColumn("predicted", F.when(known, F.col("predicted_raw")).otherwise(F.lit("pending")))


def question_tool_classifier(messages: DataFrame, calls: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Train on non-held-out threads, save the model, score held-out questions.

    Returns ``thread_id, turn, label, predicted`` for every held-out labelled
    user message.
    """
    ex = materialize(labelled_questions(messages, calls), "router-examples")
    train_set = ex.where(~is_held_out(F.col("thread_id")) & F.col("label").isin(TOOLS))
    model = train(train_set)
    if model_dir:
        model.write().overwrite().save(model_dir)
    held = ex.where(is_held_out(F.col("thread_id")))
    return predict(model, held).select("thread_id", "turn", "label", "predicted")
