"""Operational reports over the fact: distributions, control totals,
regional and monthly breakdowns, approximate sketches and order roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.exprs import half_up, mean_half_up, pct, risk_tier
from returnscope.operators.orders import RETURN_STATUSES, distinct_lines
from returnscope.operators.returns import ITEM_KEY, distinct_requests, is_approved
from returnscope.plans.business import is_fashion
from returnscope.plans.marts import order_month

UNKNOWN_REGION = "UNKNOWN"

# Buckets of how many orders a person has placed: (label, lowest, highest).
ORDER_COUNT_BUCKETS = [("1", 1, 1), ("2", 2, 2), ("3-4", 3, 4), ("5-9", 5, 9),
                       ("10+", 10, None)]


def _rows() -> Column:
    return F.count(F.lit(1))


def value_counts_fraud_flag(fraud: DataFrame) -> DataFrame:
    """People per risk tier and their share of all people."""
    tiers = fraud.groupBy("fraud_flag").agg(_rows().alias("customers"))
    # The people total is summed over the handful of tier rows, not counted
    # in a second pass over the mart.
    everyone = F.sum("customers").over(Window.partitionBy())
    return (tiers.select("fraud_flag", "customers", pct("customers", everyone).alias("share_pct"))
            .orderBy(F.desc("customers"), "fraud_flag"))


def value_counts_order_status(fact: DataFrame) -> DataFrame:
    """Item rows per order status, most frequent first."""
    return (fact.where(F.col("order_status").isNotNull())
            .groupBy("order_status").agg(_rows().alias("rows"))
            .orderBy(F.desc("rows"), "order_status"))


def top_categories_by_rows(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most item rows."""
    return (fact.groupBy("product_category").agg(_rows().alias("rows"))
            .orderBy(F.desc("rows"), F.asc("product_category")).limit(k))


def control_totals(fact: DataFrame) -> DataFrame:
    """Exact decimal totals used to reconcile loads."""
    agg = fact.agg(_rows().alias("rows"), F.sum("is_returned").alias("returns"),
                   F.sum("total_revenue").alias("_revenue"),
                   F.sum("refund_amount").alias("_refund"),
                   F.sum("net_revenue").alias("_net"))
    return agg.select(
        "rows", "returns",
        F.col("_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.col("_refund").cast("decimal(22,2)").alias("total_refund"),
        F.col("_net").cast("decimal(22,2)").alias("net_revenue"),
        pct("returns", "rows").alias("return_rate_pct"))


def sample_rows(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n fact rows with the smallest item key."""
    return (fact.select("order_id", "order_item_id", "product_category", "price",
                        "is_returned", "refund_amount")
            .orderBy("order_id", "order_item_id").limit(n))


def state_return_rates(fact: DataFrame) -> DataFrame:
    """Return rate and refund share by shopper state and purchase year."""
    state = F.coalesce(F.upper(F.trim("customer_state")), F.lit(UNKNOWN_REGION))
    agg = (fact.where(F.col("order_date").isNotNull())
           .groupBy(state.alias("customer_state"),
                    F.year("order_date").cast("int").alias("order_year"))
           .agg(_rows().alias("rows"), F.sum("is_returned").alias("returns"),
                F.sum("refund_amount").alias("_refund"),
                F.sum("total_revenue").alias("_revenue")))
    return agg.select("customer_state", "order_year", "rows", "returns",
                      pct("returns", "rows").alias("return_rate_pct"),
                      pct("_refund", "_revenue").alias("refund_share_pct"))


def seller_region_leakage(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Refund leakage per seller state with active sellers and the seller with
    the highest refund there (ties: smallest seller_id).

    Sellers are reduced first (one row per seller), so the marketplace seller
    holding a large share of rows is one row in the state roll-up.
    """
    per_seller = fact.groupBy("seller_id").agg(
        _rows().alias("_rows"), F.sum("is_returned").alias("_returns"),
        F.sum("refund_amount").alias("_refund"))
    states = merchants.select("seller_id", F.upper(F.trim("seller_state")).alias("_state"))
    located = per_seller.join(states, "seller_id", "left").withColumn(
        "seller_state", F.coalesce("_state", F.lit(UNKNOWN_REGION)))
    agg = located.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("_rows").alias("rows"), F.sum("_returns").alias("returns"),
        F.sum("_refund").alias("_refund"),
        F.min(F.struct((-F.col("_refund")).alias("neg"), F.col("seller_id").alias("id")))
        .getField("id").alias("worst_seller"))
    return agg.select("seller_state", "sellers", "rows", "returns",
                      half_up("_refund").alias("total_refund"), "worst_seller")


def approx_customers_by_month(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct people per purchase month."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(order_month().alias("order_month"))
            .agg(_rows().alias("rows"),
                 F.approx_count_distinct("customer_unique_id", rsd).alias("approx_customers")))


def approx_rating_median_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of item ratings per category (rank error about
    1/accuracy of the category's rows)."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    agg = fact.groupBy("product_category").agg(_rows().alias("rows"), q.alias("_q"))
    return agg.select("product_category", "rows",
                      F.col("_q")[0].cast("double").alias("q1"),
                      F.col("_q")[1].cast("double").alias("median"),
                      F.col("_q")[2].cast("double").alias("q3"))


def approx_price_quantiles_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price deciles per category, for choosing price bands."""
    levels = [i / 10 for i in range(1, 10)]
    agg = fact.groupBy("product_category").agg(
        _rows().alias("rows"),
        F.percentile_approx(F.col("price").cast("double"), levels, accuracy).alias("deciles"))
    return agg.select("product_category", "rows",
                      F.col("deciles").cast("array<double>").alias("deciles"))


def late_delivery_by_month(fact: DataFrame) -> DataFrame:
    """Share of delivered items that arrived late and their return rate, per
    purchase month."""
    late = F.col("is_late_delivery") == 1
    agg = (fact.where(F.col("delivery_date").isNotNull() & F.col("order_date").isNotNull())
           .groupBy(order_month().alias("order_month"))
           .agg(_rows().alias("delivered"), F.sum("is_late_delivery").alias("late"),
                F.count_if(late & (F.col("is_returned") == 1)).alias("_late_returns"),
                F.sum("delivery_delay_days").alias("_delay")))
    return agg.select("order_month", "delivered", "late",
                      pct("late", "delivered").alias("late_pct"),
                      pct("_late_returns", "late").alias("late_return_rate_pct"),
                      mean_half_up("_delay", "delivered").alias("avg_delay_days"))


def payment_method_returns(fact: DataFrame) -> DataFrame:
    """Return rate and refund loss per payment method."""
    agg = fact.groupBy("payment_method").agg(
        _rows().alias("rows"), F.sum("is_returned").alias("returns"),
        F.sum("refund_amount").alias("_refund"), F.sum("total_revenue").alias("_revenue"),
        F.count("total_revenue").alias("_revenue_n"))
    return agg.select("payment_method", "rows", "returns",
                      pct("returns", "rows").alias("return_rate_pct"),
                      half_up("_refund").alias("total_refund"),
                      mean_half_up("_revenue", "_revenue_n").alias("avg_order_value"))


def order_totals(fact: DataFrame) -> DataFrame:
    """Item rows rolled up to whole orders."""
    agg = fact.groupBy("order_id").agg(
        _rows().alias("items"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("order_revenue"),
        F.sum("refund_amount").cast("decimal(22,2)").alias("order_refund"),
        F.sum("is_returned").alias("returned_items"),
        F.count_distinct("product_category").alias("product_categories"))
    return agg.select("order_id", "items", "order_revenue", "order_refund", "returned_items",
                      (F.col("returned_items") > 0).alias("any_returned"),
                      "product_categories")


def category_monthly_returns(fact: DataFrame) -> DataFrame:
    """Return rate and refund per category and purchase month."""
    agg = (fact.where(F.col("order_date").isNotNull())
           .groupBy("product_category", order_month().alias("order_month"))
           .agg(_rows().alias("rows"), F.sum("is_returned").alias("returns"),
                F.sum("refund_amount").alias("_refund")))
    return agg.select("product_category", "order_month", "rows", "returns",
                      pct("returns", "rows").alias("return_rate_pct"),
                      half_up("_refund").alias("total_refund"))


def _order_count_bucket(n: Column) -> Column:
    expr = None
    for label, lo, hi in ORDER_COUNT_BUCKETS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def repeat_buyer_returns(fact: DataFrame) -> DataFrame:
    """Return rate by how many orders a person has placed. People are reduced
    to one row each before bucketing."""
    people = (fact.where(F.col("customer_unique_id").isNotNull())
              .groupBy("customer_unique_id")
              .agg(F.count_distinct("order_id").alias("_orders"), _rows().alias("_rows"),
                   F.sum("is_returned").alias("_returns")))
    agg = people.groupBy(_order_count_bucket(F.col("_orders")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rows").alias("rows"),
        F.sum("_returns").alias("returns"))
    return agg.select("bucket", "customers", "rows", "returns",
                      pct("returns", "rows").alias("return_rate_pct"))


def quick_fashion_returns(fact: DataFrame, max_days: float = 2) -> DataFrame:
    """Fashion and clothing returns made within ``max_days`` days, per category
    and reason, with their share of the category's returns.

    One pass: returns are aggregated per (category, quick, reason) and each
    category's return count is a window over that small result."""
    quick = F.coalesce(F.col("days_to_return") <= max_days, F.lit(False))
    groups = (fact.where((F.col("is_returned") == 1) & is_fashion())
              .groupBy("product_category", quick.alias("_quick"),
                       F.when(quick, F.col("return_reason")).alias("return_reason"))
              .agg(_rows().alias("quick_returns"), F.sum("refund_amount").alias("_refund")))
    category_returns = F.sum("quick_returns").over(Window.partitionBy("product_category"))
    return (groups.withColumn("_cat_returns", category_returns)
            .where(F.col("_quick"))
            .select("product_category", "return_reason", "quick_returns",
                    half_up("_refund").alias("total_refund"),
                    pct("quick_returns", "_cat_returns").alias("share_of_category_returns_pct")))


def refund_exceeds_payment(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Approved refunds larger than what the item line was charged, or whose
    line is unknown or unpriced."""
    approved = (distinct_requests(requests)
                .where(is_approved() & F.col("refund_amount").isNotNull())
                .select("return_id", *ITEM_KEY, "refund_amount"))
    charged = (distinct_lines(lines)
               .select(*ITEM_KEY, (F.col("price") + F.col("freight_value"))
                       .cast("decimal(13,2)").alias("charged"), F.lit(True).alias("_line")))
    joined = approved.join(charged, ITEM_KEY, "left")
    flag = (F.col("_line").isNull() | F.col("charged").isNull()
            | (F.col("refund_amount") > F.col("charged")))
    return joined.where(flag).select("return_id", *ITEM_KEY, "refund_amount", "charged")


def monthly_reason_mix(fact: DataFrame) -> DataFrame:
    """Returned rows per purchase month and return reason, with their share
    of the month's returns and refunds: shows which reasons drive a month's
    leakage."""
    returned = fact.where((F.col("is_returned") == 1) & F.col("order_date").isNotNull())
    per_reason = (returned.groupBy(order_month().alias("order_month"), "return_reason")
                  .agg(_rows().alias("returns"), F.sum("refund_amount").alias("_refund")))
    month = Window.partitionBy("order_month")       # a few reasons each
    totals = per_reason.select("*", F.sum("returns").over(month).alias("_month_returns"),
                               F.sum("_refund").over(month).alias("_month_refund"))
    return totals.select("order_month", "return_reason", "returns",
                         pct("returns", "_month_returns").alias("share_of_returns_pct"),
                         half_up("_refund").alias("total_refund"),
                         pct("_refund", "_month_refund").alias("share_of_refund_pct"))


def seller_return_reason_mix(fact: DataFrame, min_rows: int = 50) -> DataFrame:
    """Each return reason's count, refund and share of a seller's returned
    rows, for sellers with more than ``min_rows`` rows, next to the seller's
    rows and return rate: sellers whose returns gather on one reason point
    to a listing or quality problem.

    One pass: rows are aggregated per (seller, returned, reason) and each
    seller's totals are windows over that small result, so the marketplace
    seller holding a large share of lines is a handful of rows by then.
    """
    returned = F.col("is_returned") == 1
    groups = fact.groupBy("seller_id", returned.alias("_returned"),
                          F.when(returned, F.col("return_reason")).alias("return_reason")
                          ).agg(_rows().alias("returns"), F.sum("refund_amount").alias("_refund"))
    seller = Window.partitionBy("seller_id")
    totals = groups.select(
        "*", F.sum("returns").over(seller).alias("seller_rows"),
        F.sum(F.when(F.col("_returned"), F.col("returns"))).over(seller).alias("_seller_returns"))
    return (totals.where(F.col("_returned") & (F.col("seller_rows") > min_rows))
            .select("seller_id", "return_reason", "returns",
                    half_up("_refund").alias("total_refund"),
                    pct("returns", "_seller_returns").alias("share_of_seller_returns_pct"),
                    "seller_rows",
                    pct("_seller_returns", "seller_rows").alias("seller_return_rate_pct"))
            .orderBy("seller_id", F.desc("returns"), "return_reason"))


def review_score_after_return(fact: DataFrame) -> DataFrame:
    """Per category, the average rating of kept and of returned item rows
    and the gap between the two rounded averages (kept minus returned): a
    large gap says returns there come with unhappy reviews. Ratings are the
    fact's (the order's first scored review, else the median rating)."""
    returned = F.col("is_returned") == 1
    agg = fact.groupBy("product_category").agg(
        F.count(F.when(~returned, 1)).alias("kept_rows"),
        F.count(F.when(returned, 1)).alias("returned_rows"),
        F.avg(F.when(~returned, F.col("rating"))).alias("_kept"),
        F.avg(F.when(returned, F.col("rating"))).alias("_returned"))
    kept, back = half_up("_kept"), half_up("_returned")
    gap = (kept.cast("decimal(5,2)") - back.cast("decimal(5,2)")).cast("double")
    return agg.select("product_category", "kept_rows", "returned_rows",
                      kept.alias("kept_avg_rating"), back.alias("returned_avg_rating"),
                      gap.alias("rating_gap"))


def customer_risk_changes(fact: DataFrame, requests: DataFrame, late_days: int = 30,
                          high: float = 0.7, medium: float = 0.4) -> DataFrame:
    """People whose risk tier differs between the on-time view and the final
    view of their returns. The on-time view counts an item as returned when
    its order was canceled or unavailable or an approved request for it
    reached the feed within ``late_days`` days of being made; the final view
    is the fact's, with every request that has arrived. Both views cover the
    same item rows, so a changed tier is due to late requests alone.

    One extra join on the item key (the items with an on-time approved
    request) and one grouped aggregate per person.
    """
    in_time = F.col("ingested_at") <= F.col("requested_at") + F.expr(
        f"INTERVAL {int(late_days)} DAYS")
    on_time = (requests.where(is_approved() & in_time)
               .select(*ITEM_KEY).distinct().withColumn("_on_time", F.lit(True)))
    flag = (F.col("order_status").isin(*RETURN_STATUSES) | F.col("_on_time").isNotNull())
    agg = (fact.where(F.col("customer_unique_id").isNotNull())
           .join(on_time, ITEM_KEY, "left")
           .groupBy("customer_unique_id")
           .agg(_rows().alias("total_orders"),
                F.sum(F.when(flag, 1).otherwise(0)).alias("returns_on_time"),
                F.sum("is_returned").alias("returns_final")))
    before = risk_tier("returns_on_time", "total_orders", high, medium)
    after = risk_tier("returns_final", "total_orders", high, medium)
    return (agg.select("customer_unique_id", "total_orders", "returns_on_time", "returns_final",
                       (F.col("returns_final") - F.col("returns_on_time")).alias("late_returns"),
                       before.alias("risk_tier_on_time"), after.alias("risk_tier_final"))
            .where(F.col("risk_tier_on_time") != F.col("risk_tier_final"))
            .orderBy("customer_unique_id"))


def return_window_days(fact: DataFrame) -> DataFrame:
    """Per category, over returned rows whose days to return are known: the
    median and 90th percentile of the buyer's days to return, of calendar
    days from purchase to delivery and of the two together (purchase to
    return request), to size return windows per category.

    Percentiles are exact (linear interpolation between neighbours); each
    keeps one value->count map per category, bounded by the distinct day
    counts, so no category's rows are gathered or sorted in one task.
    """
    rows = fact.where((F.col("is_returned") == 1) & F.col("days_to_return").isNotNull())
    delivery = F.datediff(F.to_date("delivery_date"), F.to_date("order_date")).cast("double")
    total = delivery + F.col("days_to_return")
    p = F.lit(0.5), F.lit(0.9)
    return (rows.groupBy("product_category")
            .agg(_rows().alias("returns"),
                 F.percentile("days_to_return", p[0]).alias("p50_days_to_return"),
                 F.percentile("days_to_return", p[1]).alias("p90_days_to_return"),
                 F.percentile(delivery, p[0]).alias("p50_delivery_days"),
                 F.percentile(delivery, p[1]).alias("p90_delivery_days"),
                 F.percentile(total, p[0]).alias("p50_purchase_to_return_days"),
                 F.percentile(total, p[1]).alias("p90_purchase_to_return_days"))
            .orderBy("product_category"))
