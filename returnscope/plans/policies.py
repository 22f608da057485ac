"""What return policies would touch, and which sellers need one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import pct
from returnscope.plans.business import is_fashion, seller_performance
from returnscope.plans.marts import order_month
from returnscope.session import cut_lineage

ANY_POLICY = "Any policy"


def repeat_returners(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """``customer_unique_id`` of people with at least ``min_orders`` orders who
    return half of their items or more."""
    people = fact.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
        F.sum("is_returned").alias("returns"))
    return people.where((F.col("orders") >= min_orders) & (F.col("returns") * 2 >= F.col("items"))
                        ).select("customer_unique_id")


def policy_recovery_estimate(fact: DataFrame, min_price: int = 200, sellers: int = 5,
                             festival_month: int = 11, late_days: int = 7) -> DataFrame:
    """Returns and refund loss under each recommended policy, how much of it no
    other policy touches, and the same for all policies together.

    Each returned row is marked with the policies it falls under. Rows are then
    summed per combination of marks, so a return under several policies counts
    once in the total."""
    fact = cut_lineage(fact.select(
        "order_id", "customer_unique_id", "seller_id", "product_category", "order_date", "price",
        "rating", "is_returned", "return_reason", "days_to_return", "refund_amount"))
    worst = seller_performance(fact, k=sellers).select("seller_id", F.lit(True).alias("worst_seller"))
    people = repeat_returners(fact).withColumn("repeat_returner", F.lit(True))
    policies = {
        "Fashion items": is_fashion(),
        "Food items": F.col("product_category").ilike("%food%"),
        f"Items from R${min_price}": F.col("price") >= min_price,
        "Top five sellers" if sellers == 5 else f"Top {sellers} sellers": F.col("worst_seller"),
        "Festival window": (F.month("order_date") == festival_month)
        & (F.col("days_to_return") > late_days),
        "Repeat returners": F.col("repeat_returner"),
    }
    marks = [f"_p{i}" for i in range(len(policies))]
    sums = (fact.where(F.col("is_returned") == 1)
            .join(worst, "seller_id", "left").join(people, "customer_unique_id", "left")
            .groupBy(*[F.coalesce(rule, F.lit(False)).alias(mark)
                       for mark, rule in zip(marks, policies.values())])
            .agg(F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("refund")))

    number = reduce(lambda a, b: a + b, [F.col(mark).cast("int") for mark in marks])
    rules = [(name, F.col(mark), F.col(mark) & (number == 1)) for name, mark in zip(policies, marks)]
    rules.append((ANY_POLICY, number > 0, number > 0))

    def money(rule):
        return F.coalesce(F.sum(F.when(rule, F.col("refund"))), F.lit(0)).cast("decimal(22,2)")

    # A total over everything has its one row even if nothing was returned.
    total = sums.agg(
        F.sum("refund").alias("all_refunds"),
        F.array(*[F.struct(
            F.lit(name).alias("policy"),
            F.coalesce(F.sum(F.when(rule, F.col("returns"))), F.lit(0)).cast("long").alias("returns"),
            money(rule).alias("refund_loss"), money(only).alias("refund_only_here"))
            for name, rule, only in rules]).alias("policies"))
    return total.select("all_refunds", F.inline("policies")).select(
        "policy", "returns", "refund_loss", "refund_only_here",
        pct("refund_loss", "all_refunds").alias("loss_share_pct"))


def seller_scorecard(fact: DataFrame) -> DataFrame:
    """Items, returns and refund loss of every seller and month, beside the
    returns to expect if each item came back as often as its category does in
    that month over all sellers."""
    goods = cut_lineage(
        fact.where(F.col("order_date").isNotNull())
        .groupBy("seller_id", order_month().alias("order_month"), "product_category")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("is_returned").alias("returns"),
             F.sum("refund_amount").alias("refund")))
    usual = goods.groupBy("order_month", "product_category").agg(
        (F.sum("returns") / F.sum("items")).alias("usual_rate"))
    score = (goods.join(usual, ["order_month", "product_category"])
             .groupBy("seller_id", "order_month")
             .agg(F.sum("items").alias("items"), F.sum("returns").alias("returns"),
                  F.sum("refund").cast("decimal(22,2)").alias("refund_loss"),
                  F.sum(F.col("items") * F.col("usual_rate")).alias("expected_returns")))
    return score.select(
        "seller_id", "order_month", "items", "returns", "refund_loss",
        pct("returns", "items").alias("return_rate_pct"), "expected_returns",
        F.when(F.col("expected_returns") > 0, F.col("returns") / F.col("expected_returns"))
        .alias("return_index"))
