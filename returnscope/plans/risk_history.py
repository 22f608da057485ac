"""What was known about a buyer at a given moment.

Features for predicting returns must not look ahead: only orders placed and
return requests received before a moment may count at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.exprs import MICROS_PER_DAY, parse_ts
from returnscope.operators.orders import distinct_lines
from returnscope.operators.returns import ITEM_KEY, distinct_requests, is_approved
from returnscope.session import cut_lineage

MONEY_SUM = "decimal(22,2)"
COUNTED = {"orders": "long", "items": "long", "returned_items": "long", "refund": MONEY_SUM}


def _buyer_events(purchases: DataFrame, lines: DataFrame, shoppers: DataFrame,
                  requests: DataFrame) -> DataFrame:
    """One row per moment at which something about a buyer becomes known: an
    order is placed, or a return of an item already ordered arrives."""
    people = shoppers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    orders = (purchases.select("order_id", "customer_id",
                               parse_ts("order_purchase_timestamp").alias("order_date"))
              .where(F.col("order_date").isNotNull())
              .join(people, "customer_id", "left").drop("customer_id"))
    items = distinct_lines(lines.select(*ITEM_KEY))
    placed = orders.join(items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items")),
                         "order_id", "left")

    # A request only tells something once its order is placed as well.
    arrived = F.greatest("ingested_at", "order_date")
    returns = (distinct_requests(requests).where(is_approved())
               .join(items, ITEM_KEY, "left_semi")
               .groupBy(*ITEM_KEY, "ingested_at")
               .agg(F.sum(F.coalesce("refund_amount", F.lit(0).cast("decimal(12,2)"))).alias("refund")))
    known = orders.where(F.col("customer_unique_id").isNotNull()).select(
        "order_id", "order_date", "customer_unique_id")
    refunds = returns.join(known, "order_id").select(
        "customer_unique_id", arrived.alias("at"), "refund")
    returned = (returns.groupBy(*ITEM_KEY).agg(F.min("ingested_at").alias("ingested_at"))
                .join(known, "order_id")
                .select("customer_unique_id", arrived.alias("at"), F.lit(1).alias("returned_items")))
    placed = placed.select("customer_unique_id", F.col("order_date").alias("at"), "order_id",
                           F.lit(1).alias("orders"), F.coalesce("items", F.lit(0)).alias("items"))
    events = placed.unionByName(refunds, True).unionByName(returned, True)
    return events.select(
        "customer_unique_id", "order_id", F.unix_micros("at").alias("at"),
        *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in COUNTED.items()],
        F.when(F.col("order_id").isNotNull(), F.unix_micros("at")).alias("last_order"))


def order_time_risk_features(purchases: DataFrame, lines: DataFrame, shoppers: DataFrame,
                             requests: DataFrame) -> DataFrame:
    """Per order with a readable purchase time: the buyer's earlier orders and
    items, the returns and refunds known of them and the days since the last
    order, all as of just before this one. What happens at the same moment does
    not count. Orders of an unknown buyer have nulls.

    A buyer's running totals are added up in two steps, first over whole days
    and then within each day, so that a buyer with very many orders is shared
    out over many tasks."""
    events = cut_lineage(_buyer_events(purchases, lines, shoppers, requests))
    known = events.where(F.col("customer_unique_id").isNotNull()).withColumn(
        "day", F.floor(F.col("at") / MICROS_PER_DAY))
    totals = [F.sum(c).alias(c) for c in COUNTED] + [F.max("last_order").alias("last_order")]
    earlier_days = Window.partitionBy("customer_unique_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    columns = [*COUNTED, "last_order"]
    # What earlier days add up to comes in as a first row of the day.
    start = (known.groupBy("customer_unique_id", "day").agg(*totals)
             .select("customer_unique_id", "day", F.lit(None).cast("string").alias("order_id"),
                     F.lit(-(1 << 62)).alias("at"),
                     *[(F.max(c) if c == "last_order" else F.sum(c)).over(earlier_days).alias(c)
                       for c in columns]))
    before = Window.partitionBy("customer_unique_id", "day").orderBy("at").rangeBetween(
        Window.unboundedPreceding, -1)
    so_far = known.unionByName(start).select(
        "order_id", "customer_unique_id", "at",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast(kind).alias(c)
          for c, kind in COUNTED.items()],
        F.max("last_order").over(before).alias("last_order"))
    nobody = events.where(F.col("customer_unique_id").isNull()).select(
        "order_id", "customer_unique_id", "at",
        *[F.lit(None).cast(kind).alias(c) for c, kind in COUNTED.items()],
        F.lit(None).cast("long").alias("last_order"))
    return (so_far.where(F.col("order_id").isNotNull()).unionByName(nobody).select(
        "order_id", "customer_unique_id", F.timestamp_micros("at").alias("order_date"),
        F.col("orders").alias("prior_orders"), F.col("items").alias("prior_items"),
        F.col("returned_items").alias("prior_returned_items"),
        F.col("refund").alias("prior_refund"),
        F.floor((F.col("at") - F.col("last_order")) / MICROS_PER_DAY).cast("long")
        .alias("days_since_last_order")))
