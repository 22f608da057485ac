"""Policies, sellers and payouts: totals that must balance."""

from pyspark.sql import functions as F

from returnscope.plans import jobs
from returnscope.sources.feeds import Feeds


def test_policies_without_any_return(spark, sf001):
    from returnscope.plans.policies import policy_recovery_estimate

    rows = policy_recovery_estimate(jobs.order_details(spark, sf001).where("is_returned = 0")).collect()
    assert len(rows) == 7
    assert all((r.returns, r.refund_loss, r.loss_share_pct) == (0, 0, None) for r in rows)


def test_expected_returns_balance_in_every_month(spark, sf001):
    months = jobs.seller_scorecard(spark, sf001).groupBy("order_month").agg(
        F.sum("returns").alias("real"), F.sum("expected_returns").alias("expected")).collect()
    assert len(months) == 36 and all(abs(r.real - r.expected) < 1e-6 for r in months)


def test_differences_sum_to_paid_less_granted(spark, sf001):
    feeds = Feeds(spark, sf001)
    paid = feeds.refund_payouts.distinct().where("paid_at IS NOT NULL").agg(F.sum("paid_amount")).first()[0]
    granted = (feeds.return_requests.distinct().where("lower(trim(return_status)) = 'approved'")
               .agg(F.sum("refund_amount")).first()[0])
    issues = jobs.reconcile_refund_payouts(spark, sf001)
    assert issues.agg(F.sum("difference")).first()[0] == paid - granted
    assert {r.issue for r in issues.select("issue").distinct().collect()} >= {"unpaid", "overpaid"}


def test_repeated_payouts_change_no_lag(spark, sf001):
    from returnscope.plans.payouts import refund_lag_distribution

    feeds = Feeds(spark, sf001)
    twice = refund_lag_distribution(feeds.return_requests.unionByName(feeds.return_requests),
                                    feeds.refund_payouts.unionByName(feeds.refund_payouts))
    once = refund_lag_distribution(feeds.return_requests, feeds.refund_payouts)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_expected_returns_of_listings_balance_in_every_quarter(spark, sf001):
    listings = jobs.listing_review(spark, sf001)
    groups = listings.groupBy("product_category", "order_quarter").agg(
        F.sum("returns").alias("real"), F.sum("expected_returns").alias("expected")).collect()
    assert len(groups) > 100 and all(abs(g.real - g.expected) < 1e-6 for g in groups)
    assert listings.count() == listings.select("seller_id", "product_id", "order_quarter").distinct().count()
