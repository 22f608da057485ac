"""Refunds granted by the return desk against money paid out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import MICROS_PER_DAY
from returnscope.operators.ranking import exact_quantiles
from returnscope.operators.returns import distinct_requests, is_approved
from returnscope.session import cut_lineage

LAG_PERCENTILES = {"p25_lag_days": 25, "median_lag_days": 50, "p75_lag_days": 75, "p90_lag_days": 90}


def refund_lag_distribution(requests: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per month of request: approved requests, how many are paid, and exact
    quantiles of the days from request to first payout.

    Lags hardly repeat, so their quantiles are found by position; no task holds
    the lags of a whole month."""
    first_paid = (payouts.where(F.col("paid_at").isNotNull())
                  .groupBy("return_id").agg(F.min("paid_at").alias("paid_at")))
    approved = (requests.where(is_approved()).groupBy("return_id")
                .agg(F.min("requested_at").alias("requested_at")))
    lags = cut_lineage(approved.join(first_paid, "return_id", "left").select(
        F.date_format("requested_at", "yyyy-MM").alias("request_month"),
        (F.unix_micros("paid_at") - F.unix_micros("requested_at")).alias("lag")))
    counts = lags.groupBy("request_month").agg(
        F.count(F.lit(1)).alias("approved_requests"), F.count("lag").alias("paid_requests"),
        (F.max("lag") / MICROS_PER_DAY).alias("max_lag_days"))
    quantiles = exact_quantiles(lags, "lag", ["request_month"], LAG_PERCENTILES)
    return counts.join(quantiles, "request_month", "left").select(
        "request_month", "approved_requests", "paid_requests",
        (F.col("approved_requests") - F.col("paid_requests")).alias("unpaid_requests"),
        *[(F.col(c) / MICROS_PER_DAY).alias(c) for c in LAG_PERCENTILES], "max_lag_days")


def reconcile_refund_payouts(requests: DataFrame, payouts: DataFrame) -> DataFrame:
    """One row per return request, also one that the return desk does not know,
    whose money paid differs from the refund granted, with the kind of issue."""
    paid = (payouts.where(F.col("paid_at").isNotNull()).distinct().groupBy("return_id")
            .agg(F.count_distinct("payout_id").alias("payouts"), F.sum("paid_amount").alias("paid")))
    approved = F.coalesce(is_approved(), F.lit(False))
    nothing = F.lit(0).cast("decimal(12,2)")
    asked = distinct_requests(requests).select(
        "return_id", "order_id", "order_item_id", approved.alias("approved"),
        F.when(approved, F.coalesce("refund_amount", nothing)).otherwise(nothing).alias("granted"))
    both = asked.join(paid, "return_id", "full").select(
        "return_id", "order_id", "order_item_id", "approved",
        F.coalesce("granted", nothing).alias("granted"),
        F.coalesce("payouts", F.lit(0).cast("long")).alias("payouts"),
        F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("paid"))
    difference = (F.col("paid") - F.col("granted")).cast("decimal(23,2)")
    issue = (F.when(F.col("approved").isNull(), "unknown request")
             .when(~F.col("approved"), "not approved")
             .when(F.col("payouts") == 0, "unpaid")
             .when(difference < 0, "underpaid").otherwise("overpaid"))
    return both.where(difference != 0).select(
        "return_id", "order_id", "order_item_id", issue.alias("issue"), "granted", "payouts",
        "paid", difference.alias("difference"))
