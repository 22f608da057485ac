"""Model quality on held-out rows."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from returnscope.operators.models import churn_probability, return_propensity
from returnscope.plans.order_details import fact_from_feeds
from returnscope.sources.feeds import Feeds


def test_return_propensity_beats_category_baseline(spark, sf001):
    fact = fact_from_feeds(Feeds(spark, sf001))
    scored = return_propensity(fact).join(
        fact.select("order_id", "order_item_id", "is_returned", "product_category"),
        ["order_id", "order_item_id"])
    train = scored.where(~F.col("in_test"))
    rates = train.groupBy("product_category").agg(F.avg("is_returned").alias("base"))
    test = scored.where(F.col("in_test")).join(rates, "product_category", "left").fillna(
        {"base": 0.0}).withColumn("label", F.col("is_returned").cast("double"))
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    model_auc = ev.setRawPredictionCol("return_probability").evaluate(test)
    base_auc = ev.setRawPredictionCol("base").evaluate(test)
    assert model_auc >= base_auc - 0.01
    assert scored.where((F.col("return_probability") < 0)
                        | (F.col("return_probability") > 1)).count() == 0


def test_churn_model_beats_constant(spark, sf001):
    activity = Feeds(spark, sf001).shopper_activity
    scored = churn_probability(activity).join(activity.select("activity_id", "Churn"),
                                              "activity_id")
    prior = scored.where(F.col("Churn").isNotNull() & ~F.col("in_test")).agg(
        F.avg("Churn")).first()[0]
    test = scored.where(F.col("in_test")).select("Churn", "churn_probability").collect()

    def logloss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(logloss(r.churn_probability, r.Churn) for r in test) / len(test)
    const = sum(logloss(prior, r.Churn) for r in test) / len(test)
    assert model < const
    assert scored.count() == activity.count()
