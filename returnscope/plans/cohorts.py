"""Customers over time, and one table of totals for every choice of dimensions.

People are first reduced to one row per month, so that someone with very many
orders is a handful of rows by the time their months are put in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.exprs import price_band, risk_tier
from returnscope.operators.returns import ITEM_KEY, distinct_requests, is_approved
from returnscope.plans.business import PRICE_RANGE_EDGES, PRICE_RANGE_LABELS
from returnscope.plans.reports import UNKNOWN_REGION
from returnscope.session import cut_lineage

MONEY_SUM = "decimal(22,2)"
DIMENSIONS = ["order_month", "product_category", "customer_state", "price_range"]
ALL, UNKNOWN_MONTH = "All", "Unknown"


def _month_number(at: str) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


def _month_text(number: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def _of_known_people(fact: DataFrame) -> DataFrame:
    return fact.where("customer_unique_id IS NOT NULL AND order_date IS NOT NULL").withColumn(
        "month", _month_number("order_date"))


def cohort_net_value(fact: DataFrame) -> DataFrame:
    """What people won in a month (that of their first order) bring in by months
    since then, apart for those who returned something of their first order.

    Orders placed at the very same first moment count as the first order
    together. Everybody is active in month 0, which gives the cohort's size."""
    monthly = _of_known_people(fact).groupBy("customer_unique_id", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        *[F.sum(c).alias(c) for c in ("total_revenue", "refund_amount", "net_revenue")],
        # The earliest time, with 0 if anything bought then came back.
        F.min(F.struct("order_date", (1 - F.col("is_returned")).alias("kept"))).alias("first"))
    person = Window.partitionBy("customer_unique_id")
    dated = monthly.withColumn("first", F.min("first").over(person)).select(
        "*", _month_number("first.order_date").alias("cohort"),
        (F.col("first.kept") == 0).alias("first_order_returned"))
    totals = dated.groupBy("cohort", "first_order_returned",
                           (F.col("month") - F.col("cohort")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("refund_amount").cast(MONEY_SUM).alias("refund"), F.sum("net_revenue").alias("net"))
    group = Window.partitionBy("cohort", "first_order_returned")
    so_far = group.orderBy("months_later").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        _month_text("cohort").alias("cohort_month"), "first_order_returned", "months_later",
        F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(group)
        .alias("cohort_customers"),
        "active_customers", "orders", "revenue", "refund",
        F.sum("net").over(so_far).cast(MONEY_SUM).alias("net_so_far"))


def risk_tier_backtest(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Returns per month by the risk tier that each buyer had when the month began.

    The tier rests on items ordered and approved requests received before the
    month, so nothing that happens later can change it."""
    received = (distinct_requests(requests).where(is_approved()).groupBy(*ITEM_KEY)
                .agg(F.min("ingested_at").alias("received")))
    # From the month after this one on, the item is known to have come back.
    known = F.when(F.col("received").isNotNull(),
                   F.greatest(F.col("month"), _month_number("received")))
    grouped = (_of_known_people(fact).join(received, ITEM_KEY, "left")
               .groupBy("customer_unique_id", "month", known.alias("known"))
               .agg(F.count(F.lit(1)).alias("items"), F.sum("is_returned").alias("returns"),
                    F.sum("refund_amount").alias("refund")))
    bought = F.struct("month", "items", "returns", "refund", F.lit(0).cast("long").alias("came_back"))
    returned = F.struct(F.col("known").alias("month"), F.lit(0).cast("long").alias("items"),
                        F.lit(0).cast("long").alias("returns"), (F.col("refund") * 0).alias("refund"),
                        F.col("items").alias("came_back"))
    monthly = (grouped.select("customer_unique_id", F.inline(F.array(bought, returned)))
               .where(F.col("month").isNotNull()).groupBy("customer_unique_id", "month")
               .agg(*[F.sum(c).alias(c) for c in ("items", "returns", "refund", "came_back")]))
    earlier = (Window.partitionBy("customer_unique_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, -1))
    tier = F.coalesce(risk_tier(F.sum("came_back").over(earlier), F.sum("items").over(earlier)),
                      F.lit("New"))
    return (monthly.withColumn("tier", tier).where(F.col("items") > 0)
            .groupBy(_month_text("month").alias("order_month"), "tier")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("items").alias("items"),
                 F.sum("returns").alias("returns"),
                 F.sum("refund").cast(MONEY_SUM).alias("refund_loss"))
            .withColumn("return_rate", F.col("returns") / F.col("items")))


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Totals for every subset of month, category, state and price range.

    Sums are added up once over all dimensions and then rolled up. Orders and
    people are counted in each subset, as they can't be added up: someone who
    buys in two months is one person in a row that spans both."""
    rows = fact.select(
        F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit(UNKNOWN_MONTH)).alias("order_month"),
        "product_category",
        F.coalesce(F.upper(F.trim("customer_state")), F.lit(UNKNOWN_REGION)).alias("customer_state"),
        price_band("price", PRICE_RANGE_EDGES, PRICE_RANGE_LABELS).alias("price_range"),
        "order_id", "customer_unique_id", "is_returned", "total_revenue", "refund_amount")
    base = cut_lineage(rows.groupBy(*DIMENSIONS, "order_id", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("is_returned").alias("returns"),
        F.sum("total_revenue").alias("revenue"), F.sum("refund_amount").alias("refund")))
    sums = ["items", "returns", "revenue", "refund"]
    subset = F.grouping_id().alias("subset")

    def counted(column: str, name: str) -> DataFrame:
        some = base.where(F.col(column).isNotNull()).select(*DIMENSIONS, column).distinct()
        return some.cube(*DIMENSIONS).agg(subset, F.count_distinct(column).alias(name))

    totals = base.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in sums])
    parts = (totals.cube(*DIMENSIONS).agg(subset, *[F.sum(c).alias(c) for c in sums])
             .unionByName(counted("order_id", "orders"), True)
             .unionByName(counted("customer_unique_id", "customers"), True))
    # The first dimension has the highest bit; a set bit says that it is left out.
    used = [F.col("subset").bitwiseAND(1 << bit) == 0 for bit in reversed(range(len(DIMENSIONS)))]
    return (parts.groupBy("subset", *DIMENSIONS)
            .agg(*[F.sum(c).alias(c) for c in [*sums, "orders", "customers"]])
            .where(F.col("items") > 0)
            .select(F.concat_ws(",", *[F.when(u, F.lit(d)) for u, d in zip(used, DIMENSIONS)])
                    .alias("dimensions"),
                    *[F.when(u, F.col(d)).otherwise(ALL).alias(d) for u, d in zip(used, DIMENSIONS)],
                    "items", "orders", F.coalesce("customers", F.lit(0)).alias("customers"), "returns",
                    F.col("revenue").cast(MONEY_SUM).alias("revenue"),
                    F.col("refund").cast(MONEY_SUM).alias("refund")))
