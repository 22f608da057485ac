"""Customer risk scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import pct, risk_tier
from returnscope.session import cut_lineage


def customer_fraud_tier(fact: DataFrame, high: float = 0.7, medium: float = 0.4) -> DataFrame:
    """Every fact row with its person's return rate, risk tier and score.

    The per-person rate is aggregated (partially, map-side) and joined back on
    the person key, which is safe for a person holding a large share of rows;
    rows without a person get nulls. The needed columns are stored once, so
    the fact is not computed for each side of that join.
    """
    fact = cut_lineage(fact.select("order_id", "order_item_id", "customer_unique_id",
                                   "is_returned"))
    per_person = fact.where(F.col("customer_unique_id").isNotNull()).groupBy(
        "customer_unique_id").agg(F.count(F.lit(1)).alias("_rows"),
                                  F.sum("is_returned").alias("_returns"))
    scored = per_person.select(
        "customer_unique_id",
        (F.col("_returns") / F.col("_rows")).alias("customer_return_rate"),
        risk_tier("_returns", "_rows", high, medium).alias("fraud_flag"),
        pct("_returns", "_rows").alias("risk_score"))
    return (fact.select("order_id", "order_item_id", "customer_unique_id")
            .join(scored, "customer_unique_id", "left")
            .select("order_id", "order_item_id", "customer_unique_id",
                    "customer_return_rate", "fraud_flag", "risk_score"))
