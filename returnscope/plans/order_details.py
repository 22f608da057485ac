"""The order-item fact table (``order_details``).

One row per distinct item line of a known order that has a product and a
price, joined with its person, first scored review, first payment type,
readable category, delivery delay and return fields.

Plan shape: every order-keyed input (item lines, orders, the review pick,
the payment pick, the approved-request pick) is hashed by order_id exactly
once; the line de-duplication, the per-item request pick and all five joins
then run on that one partitioning. The item-key join reuses it when
``spark.sql.requireAllClusterKeysForCoPartition`` is false (the library's
session default; an order has only a handful of items, so clustering by
order_id alone cannot skew). Shopper and catalog lookups follow; AQE turns
them into broadcasts only when their measured size allows and splits skewed
partitions otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.operators.catalog import UNKNOWN_CATEGORY, clean_category_names
from returnscope.operators.orders import clean_orders, delivery_delay, distinct_lines
from returnscope.operators.payments import first_payment_type
from returnscope.operators.returns import (
    ITEM_KEY, first_approved_request, first_approved_requests_at, return_fields)
from returnscope.operators.reviews import first_scored_review, median_rating
from returnscope.schemas import ORDER_DETAILS_COLUMNS
from returnscope.sources.feeds import Feeds

UNKNOWN_PAYMENT = "Unknown"
PEOPLE_COLUMNS = ["customer_id", "customer_city", "customer_state"]
REQUEST_COLUMNS = ["has_request", "req_reason", "req_days", "req_refund"]


def order_item_fact(purchases: DataFrame, lines: DataFrame, shoppers: DataFrame,
                    reviews: DataFrame, payments: DataFrame, catalog: DataFrame,
                    category_names: DataFrame, requests: DataFrame) -> DataFrame:
    """The fact with the extra person columns some reports need
    (customer_id, customer_city, customer_state) next to the order_details
    columns."""
    return with_returns(joined_items(purchases, lines, shoppers, reviews, payments, catalog,
                                     category_names,
                                     first_approved_request(requests.repartition("order_id"))))


def joined_items(purchases: DataFrame, lines: DataFrame, shoppers: DataFrame,
                 reviews: DataFrame, payments: DataFrame, catalog: DataFrame,
                 category_names: DataFrame, returned: DataFrame) -> DataFrame:
    """The fact's columns that don't depend on returns, and those of ``returned``,
    which has at most one row per item."""
    orders = clean_orders(purchases)
    scored = first_scored_review(reviews)
    median = median_rating(purchases, lines, scored).scalar()

    items = (distinct_lines(lines
                            .where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
                            .repartition("order_id"))
             .select(*ITEM_KEY, "product_id", "seller_id", "price", "freight_value"))
    # One row per key, so that the planner leaves out lookups a report does not use.
    people = shoppers.select("customer_id", "customer_unique_id", "customer_city",
                             "customer_state").dropDuplicates(["customer_id"])
    categories = clean_category_names(catalog, category_names).dropDuplicates(["product_id"])
    joined = (items
              .join(orders, "order_id", "inner")
              .join(scored, "order_id", "left")
              .join(first_payment_type(payments), "order_id", "left")
              .join(returned, ITEM_KEY, "left")
              .join(people, "customer_id", "left")
              .join(categories, "product_id", "left"))

    delay, late = delivery_delay()
    total_revenue = (F.col("price") + F.col("freight_value")).cast("decimal(13,2)")
    return joined.select(
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        F.coalesce("product_category", F.lit(UNKNOWN_CATEGORY)).alias("product_category"),
        "order_date",
        "delivery_date",
        "order_status",
        "price",
        "freight_value",
        total_revenue.alias("total_revenue"),
        F.coalesce("payment_type", F.lit(UNKNOWN_PAYMENT)).alias("payment_method"),
        F.coalesce("review_rating", median).alias("rating"),
        delay.alias("delivery_delay_days"),
        late.alias("is_late_delivery"),
        *PEOPLE_COLUMNS,
        *[c for c in returned.columns if c not in ITEM_KEY],
    )


def with_returns(items: DataFrame) -> DataFrame:
    """The fact from ``joined_items`` with the columns of ``first_approved_request``."""
    fields = return_fields()
    people = [c for c in items.columns if c in PEOPLE_COLUMNS]
    return items.select(
        *[c for c in items.columns if c not in (*people, *REQUEST_COLUMNS)],
        *[expr.alias(name) for name, expr in fields.items()],
        (F.col("total_revenue") - fields["refund_amount"]).cast("decimal(14,2)").alias("net_revenue"),
        *people)


def build_order_details(purchases: DataFrame, lines: DataFrame, shoppers: DataFrame,
                        reviews: DataFrame, payments: DataFrame, catalog: DataFrame,
                        category_names: DataFrame, requests: DataFrame) -> DataFrame:
    """The order_details table: the fact with its published columns."""
    return order_item_fact(purchases, lines, shoppers, reviews, payments, catalog,
                           category_names, requests).select(*ORDER_DETAILS_COLUMNS)


def fact_from_feeds(feeds: Feeds, requests: DataFrame | None = None) -> DataFrame:
    """The wide fact from a set of feeds (optionally with another return feed)."""
    return order_item_fact(feeds.purchases, feeds.purchase_lines, feeds.shoppers,
                           feeds.order_reviews, feeds.order_payments,
                           feeds.product_catalog, feeds.category_names,
                           feeds.return_requests if requests is None else requests)


def items_at_closes(feeds: Feeds, closes: list[dt.datetime]) -> DataFrame:
    """All that order_details needs at each of several closes, joined once: see
    ``details_at_close``."""
    return joined_items(feeds.purchases, feeds.purchase_lines, feeds.shoppers,
                        feeds.order_reviews, feeds.order_payments, feeds.product_catalog,
                        feeds.category_names, first_approved_requests_at(
                            feeds.return_requests.repartition("order_id"), closes)
                        ).drop(*PEOPLE_COLUMNS)


def details_at_close(items: DataFrame, number: int) -> DataFrame:
    """order_details with the requests that had arrived before a close, given by
    its place in the list that ``items_at_closes`` got."""
    known = F.get("known", F.lit(number))
    return with_returns(items.withColumns({c: known[c] for c in REQUEST_COLUMNS}).drop("known")
                        ).select(*ORDER_DETAILS_COLUMNS)
