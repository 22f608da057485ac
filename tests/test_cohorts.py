"""Cohorts, tiers as of a month's beginning and the dashboard's totals."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from returnscope.plans import cohorts, jobs
from returnscope.schemas import RAW_SCHEMAS
from returnscope.sources.feeds import Feeds
from tests.compare import assert_same_rows

FACT = ("order_id string, order_item_id int, customer_unique_id string, order_date timestamp,"
        " is_returned int, price decimal(12,2), total_revenue decimal(13,2),"
        " refund_amount decimal(12,2), net_revenue decimal(14,2), product_category string,"
        " customer_state string")


def _time(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture
def fact(spark):
    def build(rows):
        return spark.createDataFrame(
            [(order, item, who, at and _time(at), back, Decimal(60), Decimal(60), Decimal(60 * back),
              Decimal(60 - 60 * back), "Toys", " sp") for order, item, who, at, back in rows], FACT)
    return build


def test_cohorts_by_first_order(fact):
    rows = cohorts.cohort_net_value(fact([
        ("a", 1, "p", "2022-12-31 23:59:59", 0), ("b", 1, "p", "2022-12-31 23:59:59", 1),
        ("c", 1, "p", "2023-02-01", 0), ("c", 2, "p", "2023-02-01", 0),
        ("d", 1, "q", "2022-12-01", 0), ("e", 1, "q", "2022-12-02", 1),
        ("f", 1, None, "2022-12-01", 0), ("g", 1, "q", None, 0)])).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("2022-12", False, 0, 1, 1, 2, 120, 60, 60),
        ("2022-12", True, 0, 1, 1, 2, 120, 60, 60), ("2022-12", True, 2, 1, 1, 1, 120, 0, 180)]


def test_tier_rests_on_what_was_known(spark, fact):
    requests = [("a", 1, " Approved ", "2023-01-31 23:59:59"), ("a", 2, "approved", "2023-02-01"),
                ("a", 3, "rejected", "2023-01-02"), ("b", 1, "approved", "2022-01-01")]
    schema = RAW_SCHEMAS["return_requests"]
    asked = spark.createDataFrame([tuple({
        "return_id": i, "order_id": o, "order_item_id": n, "return_status": s, "ingested_at": _time(at)
    }.get(f.name) for f in schema) for i, (o, n, s, at) in enumerate(requests)], schema)
    rows = cohorts.risk_tier_backtest(fact([
        ("a", 1, "p", "2023-01-01", 1), ("a", 2, "p", "2023-01-01", 1), ("b", 1, "p", "2023-02-01", 1),
        ("c", 1, "p", "2023-03-01", 0), ("a", 3, "q", "2023-01-31", 0), ("d", 1, "q", "2023-03-31", 1)]),
        asked).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("2023-01", "New", 2, 3, 2, 120, 2 / 3), ("2023-02", "Medium Risk", 1, 1, 1, 60, 1.0),
        ("2023-03", "High Risk", 1, 1, 0, 0, 0.0), ("2023-03", "Low Risk", 1, 1, 1, 60, 1.0)]


def test_later_orders_and_requests_change_no_tier(spark, sf001):
    details, requests = jobs.order_details(spark, sf001), Feeds(spark, sf001).return_requests
    moment = F.lit(_time("2022-08-01"))
    sizes = ["order_month", "tier", "customers", "items"]
    before = cohorts.risk_tier_backtest(details.where(F.col("order_date") < moment),
                                        requests.where(F.col("ingested_at") < moment))
    after = cohorts.risk_tier_backtest(details, requests).where("order_month < '2022-08'")
    rows = [tuple(r) for r in before.select(sizes).collect()]
    assert len({r[1] for r in rows}) > 2
    assert_same_rows([tuple(r) for r in after.select(sizes).collect()], rows)


def test_dashboard_counts_people_once(fact):
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in cohorts.dashboard_cube(fact([
        ("a", 1, "p", "2023-01-01", 1), ("a", 2, "p", "2023-01-01", 0), ("b", 1, "p", "2023-02-01", 0),
        ("c", 1, None, None, 0)])).collect()}
    assert len({key[0] for key in rows}) == 16
    assert rows["", "All", "All", "All", "All"] == (4, 3, 1, 1, 240, 60)
    assert rows["order_month", "2023-01", "All", "All", "All"] == (2, 1, 1, 1, 120, 60)
    assert rows["order_month,customer_state", "Unknown", "All", "SP", "All"] == (1, 1, 0, 0, 60, 0)
