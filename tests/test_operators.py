"""Operators on small literal rows, covering ties, nulls and edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from returnscope.operators.payments import dedupe_payments
from returnscope.operators.returns import attach_return_fields
from returnscope.operators.reviews import dedupe_reviews
from returnscope.plans import business
from returnscope.schemas import RAW_SCHEMAS

T0 = dt.datetime(2022, 3, 1, 10, 0)


def feed(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_dedupe_reviews_tie_breaks(spark):
    rows = [("r2", "o1", 3, None, None, T0, T0), ("r1", "o1", None, None, None, T0, T0),
            ("r1", "o1", 2, None, None, T0, T0), ("r9", "o2", 5, None, None, T0, T0),
            ("r8", "o2", 1, None, None, T0 + dt.timedelta(days=1), T0)]
    got = {r.order_id: (r.review_id, r.review_score)
           for r in dedupe_reviews(feed(spark, "order_reviews", rows)).collect()}
    assert got == {"o1": ("r1", 2), "o2": ("r9", 5)}


def test_dedupe_payments_repeats_and_ties(spark):
    rows = [("o1", 1, "voucher", 1, Decimal("10.00")), ("o1", 1, "voucher", 1, Decimal("10.00")),
            ("o1", 2, "credit_card", 3, Decimal("5.50")),
            ("o2", 1, "debit_card", 1, Decimal("1.00")), ("o2", 1, "bank_slip", 1, Decimal("2.00"))]
    got = {r.order_id: (r.payment_type, r.payment_parts, r.total_paid)
           for r in dedupe_payments(feed(spark, "order_payments", rows)).collect()}
    assert got == {"o1": ("voucher", 2, Decimal("15.50")), "o2": ("bank_slip", 1, Decimal("3.00"))}


def test_attach_return_fields_cases(spark):
    purchases = feed(spark, "purchases", [
        ("o1", "c1", "delivered", "2022-01-01 00:00:00", None, None, None, "2022-01-05 00:00:00"),
        ("o2", "c2", " CANCELED", "2022-01-01 00:00:00", None, None, None, "2022-01-05 00:00:00"),
    ])
    lines = feed(spark, "purchase_lines", [
        ("o1", 1, "p", "s", T0, Decimal("10.00"), Decimal("1.00")),
        ("o1", 1, "p", "s", T0, Decimal("10.00"), Decimal("1.00")),
        ("o1", 2, "p", "s", T0, Decimal("20.00"), Decimal("0.00")),
        ("o1", 3, "p", "s", T0, None, Decimal("0.00")),
        ("o2", 1, "p", "s", T0, Decimal("30.00"), Decimal("2.00")),
        ("o9", 1, "p", "s", T0, Decimal("30.00"), Decimal("2.00")),
    ])
    requests = feed(spark, "return_requests", [
        (1, "o1", 1, T0 + dt.timedelta(days=2), "  wrong   SIZE ", "Approved ", -3.5,
         Decimal("4.00"), T0),
        (2, "o1", 1, T0 + dt.timedelta(days=1), "Late delivery", "rejected", 1.0, None, T0),
        (3, "o1", 1, T0 + dt.timedelta(days=5), "Other", "approved", 1.0, Decimal("9.00"), T0),
        (1, "o1", 1, T0 + dt.timedelta(days=2), "  wrong   SIZE ", "Approved ", -3.5,
         Decimal("4.00"), T0),
    ])
    got = {(r.order_id, r.order_item_id): tuple(r)[2:]
           for r in attach_return_fields(purchases, lines, requests).collect()}
    assert got == {
        ("o1", 1): (1, "Wrong size", 3.5, Decimal("4.00"), Decimal("7.00")),
        ("o1", 2): (0, "Not Returned", 0.0, Decimal("0.00"), Decimal("20.00")),
        ("o2", 1): (1, "Unknown", None, Decimal("0.00"), Decimal("32.00")),
    }


def _fact_rows(spark, rows):
    schema = ("customer_unique_id string, product_category string, seller_id string, "
              "price decimal(12,2), is_returned int, return_reason string, "
              "refund_amount decimal(12,2), rating double, days_to_return double, "
              "total_revenue decimal(13,2), order_id string")
    return spark.createDataFrame(rows, schema)


def test_mode_ties_take_smallest(spark):
    reasons = ["b", "a", "a", "b", None, None, None]
    rows = [("c", "Cat", "s1", Decimal("10.00"), 1, r, Decimal("1.00"), 4.0, 1.0,
             Decimal("10.00"), f"o{i}") for i, r in enumerate(reasons)]
    top = business.seller_performance(_fact_rows(spark, rows), min_rows=0).first()
    assert top.top_return_reason == "a"


def test_quartiles_six_people(spark):
    fraud = spark.createDataFrame(
        [(f"p{i}", 1, 1, 100.0, float(100 - i), 1.0, "x", "y", "High Risk", 100.0)
         for i in range(6)] + [("q", 1, 0, 0.0, 500.0, 1.0, "x", "y", "Low Risk", 0.0)],
        "customer_unique_id string, total_orders long, total_returns long, "
        "return_rate_pct double, total_refund_taken double, avg_order_value double, "
        "most_used_payment string, most_returned_category string, fraud_flag string, "
        "risk_score double")
    got = [r.refund_quartile for r in business.high_risk_refund_quartiles(fraud).orderBy(
        F.desc("total_refund_taken")).collect()]
    assert got == [1, 1, 2, 2, 3, 4]


def test_rank_ties_share_rank(spark):
    rows = []
    for cat, returned in [("A", [1, 0]), ("B", [1, 0]), ("C", [0, 0, 1])]:
        for i, r in enumerate(returned):
            rows.append(("c", cat, "s", Decimal("10.00"), r, "x", Decimal("0.00"), 4.0, 0.0,
                         Decimal("10.00"), f"{cat}{i}"))
    ranks = {r.product_category: r.fraud_rank
             for r in business.category_return_rank(_fact_rows(spark, rows)).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}


def test_band_rates_null_band_sorts_first(spark):
    rows = [("c", "HasCheap", "s", Decimal("10.00"), 1, "x", Decimal("0"), 4.0, 0.0,
             Decimal("10.00"), "o1"),
            ("c", "NoCheap", "s", Decimal("60.00"), 0, "x", Decimal("0"), 4.0, 0.0,
             Decimal("60.00"), "o2")]
    got = business.category_price_band_rates(_fact_rows(spark, rows)).collect()
    assert [r.product_category for r in got] == ["NoCheap", "HasCheap"]
    assert got[0].fraud_rate_0_50 is None and got[1].fraud_rate_0_50 == 100.0


def test_fashion_filter_needs_return_and_pattern(spark):
    rows = [("c", "Fashion Bags", "s", Decimal("10.00"), 0, "Not Returned", Decimal("0"), 4.0,
             0.0, Decimal("10.00"), "o1"),
            ("c", "Kids CLOTH Sets", "s", Decimal("10.00"), 1, "Wrong size", Decimal("2.00"),
             4.0, 1.5, Decimal("10.00"), "o2"),
            ("c", "Books", "s", Decimal("10.00"), 1, "Wrong size", Decimal("2.00"), 4.0, 1.5,
             Decimal("10.00"), "o3")]
    got = business.fashion_return_reasons(_fact_rows(spark, rows)).collect()
    assert [(r.product_category, r.total_returns) for r in got] == [("Kids CLOTH Sets", 1)]


def test_trend_compares_with_previous_existing_month(spark):
    leak = spark.createDataFrame(
        [("2022-01", 1, 10.0, 1.25, 1, 8.75, 100.0, 12.5),
         ("2022-03", 1, 10.0, 3.5, 1, 6.5, 100.0, 35.0)],
        "order_month string, total_orders long, total_revenue double, total_refund double, "
        "total_returns long, net_revenue double, return_rate_pct double, loss_pct double")
    got = [r.refund_change_vs_last_month for r in business.monthly_refund_trend(leak).collect()]
    assert got == [None, 2.25]


def test_monthly_reason_mix_shares(spark):
    from returnscope.plans.reports import monthly_reason_mix

    rows = spark.createDataFrame(
        [("o1", dt.datetime(2022, 1, 3), 1, "Wrong size", Decimal("3.00")),
         ("o2", dt.datetime(2022, 1, 9), 1, "Wrong size", Decimal("1.00")),
         ("o3", dt.datetime(2022, 1, 9), 1, "Changed mind", Decimal("0.00")),
         ("o4", dt.datetime(2022, 1, 9), 0, "Not Returned", Decimal("0.00")),
         ("o5", None, 1, "Wrong size", Decimal("5.00"))],
        "order_id string, order_date timestamp, is_returned int, return_reason string, "
        "refund_amount decimal(12,2)")
    got = {(r.order_month, r.return_reason): (r.returns, r.share_of_returns_pct, r.total_refund,
                                              r.share_of_refund_pct)
           for r in monthly_reason_mix(rows).collect()}
    assert got == {("2022-01", "Wrong size"): (2, 66.67, 4.0, 100.0),
                   ("2022-01", "Changed mind"): (1, 33.33, 0.0, 0.0)}
