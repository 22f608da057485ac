"""Order-level operators: status and date cleaning, delivery delay, the
orders-to-lines join and the removal of incomplete item rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import floor_days_between, norm_key, parse_ts

ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# Order statuses that count as a return of every line of the order.
RETURN_STATUSES = ("canceled", "unavailable")

LINE_COLUMNS = ["order_item_id", "product_id", "seller_id", "price", "freight_value"]


def clean_orders(purchases: DataFrame) -> DataFrame:
    """order_id, customer_id, normalised order_status and the parsed purchase,
    delivered-customer and estimated-delivery times."""
    return purchases.select(
        "order_id",
        "customer_id",
        norm_key("order_status").alias("order_status"),
        parse_ts("order_purchase_timestamp").alias("order_date"),
        parse_ts("order_delivered_customer_date").alias("delivery_date"),
        parse_ts("order_estimated_delivery_date").alias("estimated_date"),
    )


def parse_order_dates(purchases: DataFrame) -> DataFrame:
    """All five order time columns parsed; ``bad_dates`` counts the non-null
    texts that did not parse."""
    parsed = [parse_ts(c).alias(c) for c in ORDER_TIME_COLUMNS]
    bad = sum((F.when(F.col(c).isNotNull() & parse_ts(c).isNull(), 1).otherwise(0)
               for c in ORDER_TIME_COLUMNS), F.lit(0))
    return purchases.select("order_id", *parsed, bad.cast("int").alias("bad_dates"))


def delivery_delay(delivered: str = "delivery_date", estimated: str = "estimated_date"):
    """(delay in floored whole days, 0 when a date is missing; late flag)."""
    delay = F.coalesce(floor_days_between(delivered, estimated), F.lit(0).cast("long"))
    return delay, F.when(delay > 0, 1).otherwise(0)


def late_delivery_flags(purchases: DataFrame) -> DataFrame:
    """Per order: delay in days against the promised date, late flag and a
    printable delivery label ('Not Delivered' when no valid delivery time)."""
    orders = clean_orders(purchases)
    delay, late = delivery_delay()
    return orders.select(
        "order_id",
        delay.alias("delivery_delay_days"),
        late.alias("is_late_delivery"),
        F.coalesce(F.date_format("delivery_date", "yyyy-MM-dd HH:mm:ss"),
                   F.lit("Not Delivered")).alias("delivery_date_label"),
    )


def normalize_order_status(purchases: DataFrame) -> DataFrame:
    """Orders per normalised status and how many raw spellings map to it."""
    return (purchases.groupBy(norm_key("order_status").alias("order_status"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("order_status").alias("raw_variants")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct item lines. A re-sent batch repeats whole rows (rows with the
    same (order_id, order_item_id) are copies), so removing exact repeats
    leaves one row per item; a plain distinct plans as a hash aggregate with
    no aggregation buffers."""
    return lines.distinct()


def join_orders_items(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with each of its stored lines; item-less orders keep one row
    with empty line columns. Lines of unknown orders are dropped."""
    return (purchases.select("order_id", "customer_id", "order_status")
            .join(lines.select("order_id", *LINE_COLUMNS), "order_id", "left"))


def drop_incomplete_items(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """One-row report of how many order-item rows lack a product or a price
    (net revenue is null exactly when price is) and are removed."""
    rows = join_orders_items(purchases, lines)
    incomplete = F.col("product_id").isNull() | F.col("price").isNull()
    return rows.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(incomplete).alias("rows_dropped"),
        F.count_if(F.col("order_item_id").isNull()).alias("orders_without_lines"),
    ).select("rows_in", "rows_dropped",
             (F.col("rows_in") - F.col("rows_dropped")).alias("rows_kept"),
             "orders_without_lines")
