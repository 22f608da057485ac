"""The master table with return attributes simulated from the value pools,
and its monthly leakage (for comparison with the return-desk based one)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import half_up, pct, risk_tier
from returnscope.operators import enrich
from returnscope.plans.marts import order_month
from returnscope.plans.order_details import fact_from_feeds
from returnscope.session import cut_lineage
from returnscope.sources.feeds import Feeds

SIMULATED = ["is_returned", "return_reason", "days_to_return", "refund_amount", "net_revenue"]


def build_simulated_master(feeds: Feeds, seed: int = enrich.DEFAULT_SEED) -> DataFrame:
    """The fact with every return attribute drawn from the pools, plus drawn
    age, gender, discount and churn, and the person's risk tier from the
    simulated returns."""
    no_requests = feeds.return_requests.where(F.lit(False))
    rows = fact_from_feeds(feeds, no_requests).drop(*SIMULATED)
    rows = rows.withColumn("is_returned", enrich.return_flag(F.col("order_status"), seed))
    rows = enrich.add_return_reason(rows, feeds.return_survey, seed)
    rows = enrich.add_days_to_return(rows, feeds.return_survey, seed)
    rows = enrich.add_refund(rows, feeds.refund_ledger, seed)
    rows = enrich.add_demographics(rows, feeds.return_survey, seed)
    # Stored, because the people's rates are taken from it and joined back.
    master = cut_lineage(enrich.add_churn(rows, feeds.shopper_activity, seed))
    people = (master.where(F.col("customer_unique_id").isNotNull())
              .groupBy("customer_unique_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("is_returned").alias("_r")))
    people = people.select("customer_unique_id",
                           (F.col("_r") / F.col("_n")).alias("return_rate"),
                           risk_tier("_r", "_n").alias("fraud_flag"),
                           pct("_r", "_n").alias("risk_score"))
    return master.join(people, "customer_unique_id", "left")


def simulated_revenue_leakage(purchases: DataFrame, lines: DataFrame, ledger: DataFrame,
                              seed: int = enrich.DEFAULT_SEED) -> DataFrame:
    """Monthly item rows (exact), simulated returns and simulated refunds."""
    sold = enrich.simulate_return_flag(purchases, lines, seed).where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull()
        & F.col("order_date").isNotNull())
    rows = enrich.add_refund(sold, ledger, seed)
    return (rows.groupBy(order_month().alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("is_returned").alias("total_returns"),
                 F.sum("refund_amount").alias("_refund"))
            .select("order_month", "total_orders", "total_returns",
                    half_up("_refund").alias("total_refund")))
