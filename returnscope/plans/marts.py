"""The four marts derived from the order-item fact.

Each is one grouped aggregation (partial aggregation before the shuffle);
``mode`` keeps one small value->count map per group, so a person or
category holding a large share of rows costs one map, not a buffered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import half_up, mean_half_up, pct, risk_tier


def _base_counts():
    return [F.count(F.lit(1)).alias("_rows"), F.sum("is_returned").alias("_returns")]


def build_customer_profile(fact: DataFrame, high: float = 0.7,
                           medium: float = 0.4) -> DataFrame:
    """One row per person: spend, refunds, return rate, rating, risk tier and
    the city/state of the person's earliest order (ties: smallest order_id)."""
    first_place = F.min(F.struct(
        F.col("order_date").isNull().alias("undated"),
        F.col("order_date").alias("order_date"),
        F.col("order_id").alias("order_id"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"))).alias("_first")
    agg = (fact.where(F.col("customer_unique_id").isNotNull())
           .groupBy("customer_unique_id")
           .agg(*_base_counts(), first_place,
                F.sum("total_revenue").alias("_spent"),
                F.sum("refund_amount").alias("_refund"),
                F.sum("net_revenue").alias("_net"),
                F.avg("rating").alias("_rating")))
    rate_pct = pct("_returns", "_rows")
    return agg.select(
        "customer_unique_id",
        F.col("_first.city").alias("customer_city"),
        F.col("_first.state").alias("customer_state"),
        F.col("_rows").alias("total_orders"),
        F.col("_returns").alias("total_returns"),
        (F.col("_returns") / F.col("_rows")).alias("return_rate"),
        half_up("_spent").alias("total_spent"),
        half_up("_refund").alias("total_refund"),
        half_up("_net").alias("net_value"),
        half_up("_rating").alias("avg_rating"),
        risk_tier("_returns", "_rows", high, medium).alias("fraud_flag"),
        rate_pct.alias("risk_score"),
        rate_pct.alias("return_rate_pct"),
    )


def build_product_analysis(fact: DataFrame) -> DataFrame:
    """One row per category: returns, revenue, refund, averages and the most
    frequent known return reason among its returned rows."""
    returned_reason = F.when((F.col("is_returned") == 1)
                             & (F.col("return_reason") != F.lit("Unknown")),
                             F.col("return_reason"))
    agg = fact.groupBy("product_category").agg(
        *_base_counts(),
        F.sum("total_revenue").alias("_revenue"),
        F.sum("refund_amount").alias("_refund"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.avg("rating").alias("_rating"),
        F.avg("days_to_return").alias("_days"),
        F.mode(returned_reason, True).alias("top_return_reason"))
    revenue, refund = F.round("_revenue", 2), F.round("_refund", 2)
    return agg.select(
        "product_category",
        F.col("_rows").alias("total_orders"),
        F.col("_returns").alias("total_returns"),
        pct("_returns", "_rows").alias("return_rate_pct"),
        revenue.cast("double").alias("total_revenue"),
        refund.cast("double").alias("total_refund"),
        mean_half_up("_price_sum", "_price_n").alias("avg_price"),
        half_up("_rating").alias("avg_rating"),
        half_up("_days").alias("avg_days_to_return"),
        (revenue - refund).cast("double").alias("net_revenue"),
        "top_return_reason",
    )


def build_fraud_analysis(fact: DataFrame, high: float = 0.7, medium: float = 0.4) -> DataFrame:
    """One row per person: return rate, refunds taken, average item value, the
    habitual payment method and category, and the risk tier."""
    agg = (fact.where(F.col("customer_unique_id").isNotNull())
           .groupBy("customer_unique_id")
           .agg(*_base_counts(),
                F.sum("refund_amount").alias("_refund"),
                F.sum("total_revenue").alias("_revenue"),
                F.count("total_revenue").alias("_revenue_n"),
                F.mode("payment_method", True).alias("most_used_payment"),
                F.mode("product_category", True).alias("most_returned_category")))
    rate_pct = pct("_returns", "_rows")
    return agg.select(
        "customer_unique_id",
        F.col("_rows").alias("total_orders"),
        F.col("_returns").alias("total_returns"),
        rate_pct.alias("return_rate_pct"),
        half_up("_refund").alias("total_refund_taken"),
        mean_half_up("_revenue", "_revenue_n").alias("avg_order_value"),
        "most_used_payment",
        "most_returned_category",
        risk_tier("_returns", "_rows", high, medium).alias("fraud_flag"),
        rate_pct.alias("risk_score"),
    )


def order_month(col: str = "order_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def build_revenue_leakage(fact: DataFrame) -> DataFrame:
    """One row per purchase month: revenue, refunds, returns, net revenue,
    return rate and refund share of revenue."""
    agg = (fact.where(F.col("order_date").isNotNull())
           .groupBy(order_month().alias("order_month"))
           .agg(*_base_counts(),
                F.sum("total_revenue").alias("_revenue"),
                F.sum("refund_amount").alias("_refund"),
                F.sum("net_revenue").alias("_net")))
    return agg.select(
        "order_month",
        F.col("_rows").alias("total_orders"),
        half_up("_revenue").alias("total_revenue"),
        half_up("_refund").alias("total_refund"),
        F.col("_returns").alias("total_returns"),
        half_up("_net").alias("net_revenue"),
        pct("_returns", "_rows").alias("return_rate_pct"),
        pct("_refund", "_revenue").alias("loss_pct"),
    )
