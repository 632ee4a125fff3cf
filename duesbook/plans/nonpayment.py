"""Which occupied flats are likely to leave a month unpaid, learned from earlier months.

An example is a flat and a calendar month with an occupied row.  What the model
knows about it comes from months before it only: how often the flat and its
society left months unpaid, lately and overall.  Training uses months before the
scored year, so the scored payments play no part in it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.months import is_canonical_month
from duesbook.operators.dues import occupied_rows
from duesbook.operators.terms import month_number
from duesbook.session import materialize

FEATURES = ["society_rate", "society_recent", "flat_rate", "flat_recent", "flat_last", "flat_before_last", "known_months", "months_since"]
#: A flat's own record counts like its society's until it has this many months.
PRIOR_MONTHS = 6
#: Assumed share of unpaid months where nothing earlier is known at all.
FIRST_GUESS = 0.15


def payment_examples(dues: DataFrame) -> DataFrame:
    """One row per society, flat and month: whether it stayed unpaid, and its features from earlier months.

    A flat's months fit one window; a society's are summed up per month first.
    """
    rows = occupied_rows(dues).where(is_canonical_month("month"))
    months = rows.groupBy("society_id", "flat_number", "month", month_number().alias("ym")).agg((~F.bool_or("is_paid")).alias("unpaid")).withColumn("missed", F.col("unpaid").cast("double"))
    by_month = months.groupBy("society_id", "ym").agg(F.sum("missed").alias("missed"), F.count(F.lit(1)).alias("flats"))
    past = Window.partitionBy("society_id").orderBy("ym")
    share = lambda first: F.sum("missed").over(past.rangeBetween(first, -1)) / F.sum("flats").over(past.rangeBetween(first, -1))
    societies = by_month.select(
        "society_id", "ym", F.coalesce(share(Window.unboundedPreceding), F.lit(FIRST_GUESS)).alias("society_rate"),
        F.coalesce(share(-3), share(Window.unboundedPreceding), F.lit(FIRST_GUESS)).alias("society_recent"),
    )
    own = Window.partitionBy("society_id", "flat_number").orderBy("ym")
    total = lambda c, first: F.coalesce(F.sum(c).over(own.rowsBetween(first, -1)), F.lit(0.0))
    blend = lambda first, most: (total("missed", first) + F.col("society_rate") * PRIOR_MONTHS) / (F.least(F.col("earlier"), F.lit(most)) + PRIOR_MONTHS)
    return months.join(societies, ["society_id", "ym"]).withColumn("earlier", F.row_number().over(own) - 1).select(
        "society_id", "flat_number", "month", "ym", "unpaid", "missed", "society_rate", "society_recent",
        blend(Window.unboundedPreceding, 2**30).alias("flat_rate"), blend(-6, 6).alias("flat_recent"),
        F.coalesce(F.lag("missed", 1).over(own), "society_rate").alias("flat_last"), F.coalesce(F.lag("missed", 2).over(own), "society_rate").alias("flat_before_last"),
        F.log1p("earlier").alias("known_months"), F.log1p(F.coalesce(F.col("ym") - F.lag("ym").over(own), F.lit(0))).alias("months_since"),
    )


def nonpayment_risk(dues: DataFrame, year: int = 2025, model_dir: str | None = None) -> DataFrame:
    """The probability that each occupied flat leaves each month of ``year`` unpaid, with what happened.

    The fitted model is saved to ``model_dir``.  Without both paid and unpaid
    months before the year there is nothing to learn, and the risk is the
    society's share so far.
    """
    examples = materialize(payment_examples(dues), "payment-examples")
    train = examples.where(F.col("ym") < year * 12)
    scored = examples.where(F.floor(F.col("ym") / 12) == year)
    if train.select("unpaid").distinct().count() < 2:
        return scored.select("society_id", "flat_number", "month", "unpaid", F.col("society_rate").alias("risk"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="missed", regParam=1e-4, maxIter=100),
    ]).fit(train)
    if model_dir:
        model.write().save(model_dir)
    risk = F.round(vector_to_array("probability")[1], 6)
    return model.transform(scored).select("society_id", "flat_number", "month", "unpaid", risk.alias("risk"))
