"""Return-desk operators: request de-duplication, day repair and the return
fields attached to each order item."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import clean_reason, norm_key
from returnscope.operators.orders import RETURN_STATUSES

ITEM_KEY = ["order_id", "order_item_id"]
NOT_RETURNED = "Not Returned"
UNKNOWN_REASON = "Unknown"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per return_id: a repeated delivery repeats the whole row, so
    removing exact repeats is enough (a hash aggregate without buffers)."""
    return requests.distinct()


def dedupe_return_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with the number of requests of the same item and a
    flag on the item's earliest request (ties: smallest return_id).

    Per-item facts are aggregated first and joined back, so an item with very
    many requests is reduced map-side instead of buffered in one window.
    """
    rows = distinct_requests(requests)
    per_item = rows.groupBy(*ITEM_KEY).agg(
        F.count_distinct("return_id").alias("requests_for_item"),
        F.min(F.struct("requested_at", "return_id")).getField("return_id").alias("first_id"),
    )
    return (rows.join(per_item, ITEM_KEY, "left")
            .select(*requests.columns, "requests_for_item",
                    (F.col("return_id") == F.col("first_id")).alias("is_first")))


def repair_return_days(requests: DataFrame) -> DataFrame:
    """Distinct requests with the sign of negative days-to-return repaired."""
    return distinct_requests(requests).select(
        "return_id", "order_id", "order_item_id", "days_to_return",
        F.abs("days_to_return").alias("days_to_return_clean"))


def days_to_return_range(requests: DataFrame) -> DataFrame:
    """Raw and repaired min/max days-to-return and the count of negatives."""
    rows = distinct_requests(requests).where(F.col("days_to_return").isNotNull())
    d = F.col("days_to_return")
    return rows.agg(F.min(d).alias("raw_min"), F.max(d).alias("raw_max"),
                    F.min(F.abs(d)).alias("clean_min"), F.max(F.abs(d)).alias("clean_max"),
                    F.count_if(d < 0).alias("negatives"))


def is_approved(status: str = "return_status"):
    return norm_key(status) == F.lit("approved")


def first_approved_request(requests: DataFrame) -> DataFrame:
    """Per item, the earliest approved request (ties: smallest return_id) with
    its reason, days and refund. Exact repeats cannot change a min."""
    pick = F.min(F.struct("requested_at", "return_id", "return_reason",
                          "days_to_return", "refund_amount")).alias("req")
    return (requests.where(is_approved())
            .groupBy(*ITEM_KEY).agg(pick)
            .select(*ITEM_KEY,
                    F.lit(True).alias("has_request"),
                    F.col("req.return_reason").alias("req_reason"),
                    F.col("req.days_to_return").alias("req_days"),
                    F.col("req.refund_amount").alias("req_refund")))


def first_approved_requests_at(requests: DataFrame, closes: list[dt.datetime]) -> DataFrame:
    """Per item ``known``: for each close, the columns of ``first_approved_request``
    over the requests that had arrived before it (null if none had)."""
    request = F.struct("requested_at", "return_id", "return_reason", "days_to_return", "refund_amount")
    picks = F.array(*[F.min(F.when(F.col("ingested_at") < F.lit(close), request))
                      for close in closes])
    known = F.transform("picks", lambda req: F.when(req.isNotNull(), F.struct(
        F.lit(True).alias("has_request"), req["return_reason"].alias("req_reason"),
        req["days_to_return"].alias("req_days"), req["refund_amount"].alias("req_refund"))))
    return (requests.where(is_approved()).groupBy(*ITEM_KEY).agg(picks.alias("picks"))
            .select(*ITEM_KEY, known.alias("known")))


def return_fields(order_status: str = "order_status"):
    """Column expressions for the return fields of an item row that carries
    its normalised order status and the columns of ``first_approved_request``
    (null when the item has no approved request)."""
    has_request = F.col("has_request").isNotNull()
    returned = F.col(order_status).isin(*RETURN_STATUSES) | has_request
    is_returned = F.when(returned, 1).otherwise(0)
    reason = (F.when(~returned, F.lit(NOT_RETURNED))
              .when(has_request, F.coalesce(clean_reason("req_reason"), F.lit(UNKNOWN_REASON)))
              .otherwise(F.lit(UNKNOWN_REASON)))
    days = (F.when(~returned, F.lit(0.0))
            .when(has_request, F.abs("req_days"))
            .otherwise(F.lit(None).cast("double")))
    refund = F.when(returned & has_request,
                    F.coalesce("req_refund", F.lit(0).cast("decimal(12,2)"))
                    ).otherwise(F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)")
    return {
        "is_returned": is_returned,
        "return_reason": reason,
        "days_to_return": days,
        "refund_amount": refund,
    }


def attach_return_fields(purchases: DataFrame, lines: DataFrame,
                         requests: DataFrame) -> DataFrame:
    """Each distinct priced item line of a known order with its return outcome,
    reason, days, refund and net revenue."""
    from returnscope.operators.orders import clean_orders, distinct_lines

    orders = clean_orders(purchases).select("order_id", "order_status")
    items = (distinct_lines(lines).where(F.col("price").isNotNull())
             .select(*ITEM_KEY, "price", "freight_value"))
    joined = (items.join(first_approved_request(requests), ITEM_KEY, "left")
              .join(orders, "order_id", "inner"))
    fields = return_fields()
    return joined.select(
        *ITEM_KEY,
        *[expr.alias(name) for name, expr in fields.items()],
        (F.col("price") + F.col("freight_value") - fields["refund_amount"])
        .cast("decimal(14,2)").alias("net_revenue"),
    )
