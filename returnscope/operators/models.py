"""Predictive models with Spark ML: item return propensity and app churn.

High-cardinality categorical features (category, seller, payment method,
state) are target-encoded with smoothed training return rates computed by
a grouped aggregation, so the feature vector stays small however many
sellers there are; unseen values fall back to the training rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.session import cut_lineage

TRAIN_BEFORE = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
ENCODED = ["product_category", "seller_id", "payment_method", "customer_state"]
NUMERIC = ["price", "freight_value", "delivery_delay_days"]
SMOOTHING = 20.0


def target_encode(df: DataFrame, train: DataFrame, column: str, label: str,
                  prior: float, smoothing: float = SMOOTHING) -> DataFrame:
    """Add ``<column>_rate``: the label mean of the value in ``train``,
    shrunk toward ``prior`` by ``smoothing`` pseudo-rows."""
    stats = train.groupBy(column).agg(F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n"))
    rate = ((F.col("_s") + F.lit(prior * smoothing)) / (F.col("_n") + F.lit(smoothing)))
    enc = stats.select(column, rate.alias(f"{column}_rate"))
    return (df.join(enc, column, "left")
            .withColumn(f"{column}_rate", F.coalesce(f"{column}_rate", F.lit(prior))))


def return_propensity(fact: DataFrame, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Probability that each item row is returned, from a logistic regression
    trained on rows purchased before ``train_before``. The columns it needs
    are stored once: rates, training and scoring all read them."""
    rows = cut_lineage(fact.select("order_id", "order_item_id", "is_returned", "order_date",
                                   *ENCODED, *NUMERIC))
    rows = rows.withColumn("in_test", ~(F.col("order_date") < F.lit(train_before))
                           | F.col("order_date").isNull())
    rows = rows.withColumn("customer_state", F.upper(F.trim("customer_state")))
    train = rows.where(~F.col("in_test"))
    prior = train.agg(F.avg("is_returned")).first()[0] or 0.0
    for column in ENCODED:
        rows = target_encode(rows, train, column, "is_returned", prior)
    features = [f"{c}_rate" for c in ENCODED] + NUMERIC
    prepared = rows.select("order_id", "order_item_id", "in_test",
                           F.col("is_returned").cast("double").alias("label"),
                           *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                             for c in features])
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(prepared)
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(
        assembled.where(~F.col("in_test")))
    scored = model.transform(assembled)
    return scored.select("order_id", "order_item_id",
                         vector_to_array("probability")[1].alias("return_probability"),
                         "in_test")


def churn_probability(activity: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Churn probability of every activity record from session behaviour;
    labelled rows with ``activity_id % test_modulus == 0`` are held out."""
    rows = activity.select(
        "activity_id", F.col("Churn").cast("double").alias("label"),
        F.col("session_count").cast("double").alias("session_count"),
        F.col("avg_session_minutes").cast("double").alias("avg_session_minutes"))
    labelled = F.col("label").isNotNull()
    rows = rows.withColumn("in_test", labelled & (F.col("activity_id") % test_modulus == 0))
    assembled = VectorAssembler(inputCols=["session_count", "avg_session_minutes"],
                                outputCol="features", handleInvalid="keep").transform(rows)
    model = LogisticRegression(maxIter=50).fit(assembled.where(labelled & ~F.col("in_test")))
    return model.transform(assembled).select(
        "activity_id", vector_to_array("probability")[1].alias("churn_probability"),
        "in_test")
