"""Features as known when an order was placed."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from returnscope.plans.risk_history import order_time_risk_features
from returnscope.schemas import RAW_SCHEMAS
from returnscope.sources.feeds import Feeds
from tests.compare import assert_same_rows


def _time(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _frame(spark, feed, rows):
    schema = RAW_SCHEMAS[feed]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def _features(spark, orders, items, requests):
    purchases = [{"order_id": o, "customer_id": f"c-{o}", "order_purchase_timestamp": at}
                 for o, _, at in orders]
    shoppers = [{"customer_id": f"c-{o}", "customer_unique_id": who} for o, who, _ in orders if who]
    lines = [{"order_id": o, "order_item_id": i} for o, i in items]
    asked = [{"return_id": n, "order_id": o, "order_item_id": i, "return_status": status,
              "refund_amount": None if refund is None else Decimal(refund), "ingested_at": _time(at)}
             for n, (o, i, status, refund, at) in enumerate(requests)]
    rows = order_time_risk_features(
        _frame(spark, "purchases", purchases), _frame(spark, "purchase_lines", lines),
        _frame(spark, "shoppers", shoppers), _frame(spark, "return_requests", asked)).collect()
    return {r.order_id: tuple(r)[3:] for r in rows}


def test_only_earlier_moments_count(spark):
    orders = [("a", "p", "2023-01-01 10:00:00"), ("b", "p", "2023-01-01 12:00:00"),
              ("same", "p", "2023-01-01 12:00:00"), ("c", "p", "2023-01-05 11:59:59"),
              ("d", None, "2023-01-05 00:00:00"), ("bad", "p", "05/01/2023 10:00")]
    items = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("d", 1)]
    requests = [("a", 1, " Approved", "5.00", "2023-01-01 12:00:00"),   # when b is placed: too late for b
                ("a", 1, "approved", "2.50", "2023-01-02 00:00:00"),    # a second one for the item
                ("a", 2, "rejected", "9.00", "2023-01-01 11:00:00"),
                ("b", 1, "approved", None, "2022-12-31 00:00:00"),      # came before its order
                ("a", 7, "approved", "1.00", "2023-01-01 11:00:00")]    # no such item
    assert _features(spark, orders, items, requests) == {
        "a": (0, 0, 0, Decimal("0.00"), None),
        "b": (1, 2, 0, Decimal("0.00"), 0), "same": (1, 2, 0, Decimal("0.00"), 0),
        "c": (3, 3, 2, Decimal("7.50"), 3),
        "d": (None, None, None, None, None)}


def test_what_arrives_later_changes_no_earlier_row(spark, sf001):
    feeds = Feeds(spark, sf001)
    moment = _time("2022-08-01")
    text = F.lit("2022-08-01 00:00:00")
    sides = [feeds.purchases, feeds.purchase_lines, feeds.shoppers, feeds.return_requests]
    known = [feeds.purchases.where(F.col("order_purchase_timestamp") < text), feeds.purchase_lines,
             feeds.shoppers, feeds.return_requests.where(F.col("ingested_at") < F.lit(moment))]
    before = order_time_risk_features(*known)
    after = order_time_risk_features(*sides).where(F.col("order_date") < F.lit(moment))
    rows = [tuple(r) for r in before.collect()]
    assert len(rows) > 500 and any(r[5] for r in rows)
    assert_same_rows([tuple(r) for r in after.collect()], rows)
