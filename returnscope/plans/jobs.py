"""Runnable jobs: each takes a session and the folder holding the raw feeds
and returns the job's result as a DataFrame.

These are the entry points a scheduler or ``python -m returnscope <job> <folder>`` calls;
the building blocks they compose live in ``operators`` and ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnscope.operators import catalog, orders, payments, returns, reviews, risk
from returnscope.plans import business, cohorts, listings, marts, payouts, policies, reports, risk_history
from returnscope.plans.order_details import fact_from_feeds
from returnscope.schemas import ORDER_DETAILS_COLUMNS
from returnscope.sources.feeds import Feeds
from returnscope.sources.tables import PublishedTable, stored_table


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return fact_from_feeds(Feeds(spark, base))


def _order_details(spark: SparkSession, base: str) -> DataFrame:
    return _fact(spark, base).select(*ORDER_DETAILS_COLUMNS)


# The session setting spark.returnscope.warehouse names a folder of published
# tables. Reports then read its order_details instead of building the fact from
# the feeds each time; those that need more columns still build it.

WAREHOUSE = "spark.returnscope.warehouse"


def _details(spark: SparkSession, base: str) -> DataFrame:
    stored = spark.conf.get(WAREHOUSE, None)
    if stored:
        return stored_table(spark, stored, "order_details")
    return _fact(spark, base)


# Fact-table based business questions.

def health_check(spark: SparkSession, base: str) -> DataFrame:
    return business.health_check(_details(spark, base))


def category_return_rank(spark: SparkSession, base: str) -> DataFrame:
    return business.category_return_rank(_details(spark, base))


def high_risk_refund_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return business.high_risk_refund_quartiles(marts.build_fraud_analysis(_details(spark, base)))


def price_range_performance(spark: SparkSession, base: str) -> DataFrame:
    return business.price_range_performance(_details(spark, base))


def category_price_band_counts(spark: SparkSession, base: str) -> DataFrame:
    return business.category_price_band_counts(_details(spark, base))


def category_price_band_rates(spark: SparkSession, base: str) -> DataFrame:
    return business.category_price_band_rates(_details(spark, base))


def high_return_categories(spark: SparkSession, base: str) -> DataFrame:
    return business.high_return_categories(_details(spark, base))


def category_band_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return business.category_band_breakdown(_details(spark, base))


def quick_return_categories(spark: SparkSession, base: str) -> DataFrame:
    return business.quick_return_categories(_details(spark, base))


def serial_returner_signals(spark: SparkSession, base: str) -> DataFrame:
    return business.serial_returner_signals(_details(spark, base))


def fashion_return_reasons(spark: SparkSession, base: str) -> DataFrame:
    return business.fashion_return_reasons(_details(spark, base))


def reason_share_high_return_categories(spark: SparkSession, base: str) -> DataFrame:
    return business.reason_share_high_return_categories(_details(spark, base))


def seller_performance(spark: SparkSession, base: str) -> DataFrame:
    return business.seller_performance(_details(spark, base))


def monthly_refund_trend(spark: SparkSession, base: str) -> DataFrame:
    return business.monthly_refund_trend(marts.build_revenue_leakage(_details(spark, base)))


# Marts (computed; the publishing jobs in ``publish`` write them).

def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    return marts.build_customer_profile(_fact(spark, base))


def product_analysis(spark: SparkSession, base: str) -> DataFrame:
    return marts.build_product_analysis(_fact(spark, base))


def fraud_analysis(spark: SparkSession, base: str) -> DataFrame:
    return marts.build_fraud_analysis(_fact(spark, base))


def revenue_leakage(spark: SparkSession, base: str) -> DataFrame:
    return marts.build_revenue_leakage(_fact(spark, base))


def order_details(spark: SparkSession, base: str) -> DataFrame:
    return _order_details(spark, base)


# Cleaning and de-duplication steps.

def attach_return_fields(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return returns.attach_return_fields(f.purchases, f.purchase_lines, f.return_requests)


def join_orders_items(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return orders.join_orders_items(f.purchases, f.purchase_lines)


def dedupe_reviews(spark: SparkSession, base: str) -> DataFrame:
    return reviews.dedupe_reviews(Feeds(spark, base).order_reviews)


def dedupe_payments(spark: SparkSession, base: str) -> DataFrame:
    return payments.dedupe_payments(Feeds(spark, base).order_payments)


def parse_order_dates(spark: SparkSession, base: str) -> DataFrame:
    return orders.parse_order_dates(Feeds(spark, base).purchases)


def late_delivery_flags(spark: SparkSession, base: str) -> DataFrame:
    return orders.late_delivery_flags(Feeds(spark, base).purchases)


def clean_category_names(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return catalog.clean_category_names(f.product_catalog, f.category_names)


def fill_rating_median(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return reviews.fill_rating_median(f.purchases, f.purchase_lines, f.order_reviews)


def repair_return_days(spark: SparkSession, base: str) -> DataFrame:
    return returns.repair_return_days(Feeds(spark, base).return_requests)


def drop_incomplete_items(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return orders.drop_incomplete_items(f.purchases, f.purchase_lines)


def normalize_order_status(spark: SparkSession, base: str) -> DataFrame:
    return orders.normalize_order_status(Feeds(spark, base).purchases)


def customer_fraud_tier(spark: SparkSession, base: str) -> DataFrame:
    return risk.customer_fraud_tier(_details(spark, base))


def dedupe_return_requests(spark: SparkSession, base: str) -> DataFrame:
    return returns.dedupe_return_requests(Feeds(spark, base).return_requests)


def days_to_return_range(spark: SparkSession, base: str) -> DataFrame:
    return returns.days_to_return_range(Feeds(spark, base).return_requests)


# Reports.

def value_counts_fraud_flag(spark: SparkSession, base: str) -> DataFrame:
    return reports.value_counts_fraud_flag(marts.build_fraud_analysis(_details(spark, base)))


def value_counts_order_status(spark: SparkSession, base: str) -> DataFrame:
    return reports.value_counts_order_status(_details(spark, base))


def top_categories_by_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_categories_by_rows(_details(spark, base))


def control_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.control_totals(_details(spark, base))


def sample_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.sample_rows(_details(spark, base))


def state_return_rates(spark: SparkSession, base: str) -> DataFrame:
    return reports.state_return_rates(_fact(spark, base))


def seller_region_leakage(spark: SparkSession, base: str) -> DataFrame:
    return reports.seller_region_leakage(_details(spark, base), Feeds(spark, base).merchants)


def approx_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_customers_by_month(_details(spark, base))


def approx_rating_median_by_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_rating_median_by_category(_details(spark, base))


def approx_price_quantiles_by_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_price_quantiles_by_category(_details(spark, base))


def late_delivery_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_delivery_by_month(_details(spark, base))


def payment_method_returns(spark: SparkSession, base: str) -> DataFrame:
    return reports.payment_method_returns(_details(spark, base))


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.order_totals(_details(spark, base))


def category_monthly_returns(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_monthly_returns(_details(spark, base))


def repeat_buyer_returns(spark: SparkSession, base: str) -> DataFrame:
    return reports.repeat_buyer_returns(_details(spark, base))


def quick_fashion_returns(spark: SparkSession, base: str) -> DataFrame:
    return reports.quick_fashion_returns(_details(spark, base))


def refund_exceeds_payment(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return reports.refund_exceeds_payment(f.purchase_lines, f.return_requests)


# Publishing. The session setting spark.returnscope.target names the folder that
# published tables and exports go to; each run then replaces what the last one
# left there. Without it, and for all other jobs, a call writes below a new
# folder of the shared work folder.

TARGET = "spark.returnscope.target"


def _run_root(spark: SparkSession, purpose: str) -> str:
    from returnscope.session import new_run_dir

    target = spark.conf.get(TARGET, None)
    if target and purpose in ("warehouse", "export", "upsert", "leakage", "reporting", "segments"):
        return f"{target.rstrip('/')}/{purpose}"
    return new_run_dir(spark, purpose)


def build_order_details(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import publish_table

    return publish_table(spark, base, _run_root(spark, "warehouse"), "order_details")


def build_customer_profile(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import publish_table

    return publish_table(spark, base, _run_root(spark, "warehouse"), "customer_profile")


def build_product_analysis(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import publish_table

    return publish_table(spark, base, _run_root(spark, "warehouse"), "product_analysis")


def build_fraud_analysis(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import publish_table

    return publish_table(spark, base, _run_root(spark, "warehouse"), "fraud_analysis")


def build_revenue_leakage(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import publish_table

    return publish_table(spark, base, _run_root(spark, "warehouse"), "revenue_leakage")


def load_marts(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import load_marts as run

    return run(spark, base, root=_run_root(spark, "warehouse"))


def publish_closes(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import publish_closes as run

    return run(spark, base, _run_root(spark, "closes"))


def export_marts_csv(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.publish import export_marts_csv as run

    return run(spark, base, _run_root(spark, "export"))


def ingest_raw_sources(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.sources.ingest import ingest_raw_sources as run

    return run(spark, base, _run_root(spark, "ingest"))


def upsert_late_returns(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.incremental import upsert_late_returns as run

    return run(spark, base, _run_root(spark, "upsert"))


def incremental_revenue_leakage(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.incremental import incremental_revenue_leakage as run

    return run(spark, base, _run_root(spark, "leakage"))


def refresh_reporting_warehouse(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.reporting import refresh_reporting_warehouse as run

    return run(spark, base, _run_root(spark, "reporting"))


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators.segments import customer_segments as run

    people, summary = run(marts.build_customer_profile(_fact(spark, base)))
    PublishedTable(spark, _run_root(spark, "segments"), "segment_summary").publish(summary)
    return people


# Profiles.

def profile_shapes(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators.quality import profile_shapes as run

    tables = Feeds(spark, base).all()
    tables["order_details"] = _order_details(spark, base)
    return run(tables)


def profile_nulls(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators.quality import profile_nulls as run

    return run(Feeds(spark, base).all())


# Simulation from the value pools.

def _flags(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    f = Feeds(spark, base)
    return enrich.simulate_return_flag(f.purchases, f.purchase_lines)


def simulate_return_flag(spark: SparkSession, base: str) -> DataFrame:
    return _flags(spark, base).select("order_id", "order_item_id", "is_returned")


def enrich_return_reason(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    return enrich.enrich_return_reason(_flags(spark, base), Feeds(spark, base).return_survey)


def enrich_days_to_return(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    return enrich.enrich_days_to_return(_flags(spark, base), Feeds(spark, base).return_survey)


def enrich_demographics(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    return enrich.enrich_demographics(_flags(spark, base), Feeds(spark, base).return_survey)


def enrich_refund(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    return enrich.enrich_refund(_flags(spark, base), Feeds(spark, base).refund_ledger)


def enrich_churn(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    return enrich.enrich_churn(_flags(spark, base), Feeds(spark, base).shopper_activity)


def donor_refund_pool(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    return enrich.refund_pool(Feeds(spark, base).refund_ledger)


def donor_reason_pool(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators import enrich

    return enrich.donor_reason_pool(Feeds(spark, base).return_survey)


def build_simulated_master(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.simulated import build_simulated_master as run

    return run(Feeds(spark, base))


def simulated_revenue_leakage(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.plans.simulated import simulated_revenue_leakage as run

    f = Feeds(spark, base)
    return run(f.purchases, f.purchase_lines, f.refund_ledger)


# Models.

def return_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators.models import return_propensity

    return return_propensity(_fact(spark, base))


def churn_model(spark: SparkSession, base: str) -> DataFrame:
    from returnscope.operators.models import churn_probability

    return churn_probability(Feeds(spark, base).shopper_activity)


def monthly_reason_mix(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_reason_mix(_details(spark, base))


def seller_return_reason_mix(spark: SparkSession, base: str) -> DataFrame:
    return reports.seller_return_reason_mix(_details(spark, base))


def review_score_after_return(spark: SparkSession, base: str) -> DataFrame:
    return reports.review_score_after_return(_details(spark, base))


def customer_risk_changes(spark: SparkSession, base: str) -> DataFrame:
    feeds = Feeds(spark, base)
    return reports.customer_risk_changes(fact_from_feeds(feeds), feeds.return_requests)


def return_window_days(spark: SparkSession, base: str) -> DataFrame:
    return reports.return_window_days(_details(spark, base))


# Refund money, policies and sellers.

def refund_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return business.refund_quartiles(marts.build_fraud_analysis(_details(spark, base)))


def order_time_risk_features(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return risk_history.order_time_risk_features(f.purchases, f.purchase_lines, f.shoppers,
                                                 f.return_requests)


def refund_lag_distribution(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return payouts.refund_lag_distribution(f.return_requests, f.refund_payouts)


def reconcile_refund_payouts(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return payouts.reconcile_refund_payouts(f.return_requests, f.refund_payouts)


def policy_recovery_estimate(spark: SparkSession, base: str) -> DataFrame:
    return policies.policy_recovery_estimate(_details(spark, base))


def seller_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return policies.seller_scorecard(_details(spark, base))


def cohort_net_value(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.cohort_net_value(_details(spark, base))


def risk_tier_backtest(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.risk_tier_backtest(_details(spark, base), Feeds(spark, base).return_requests)


def dashboard_cube(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.dashboard_cube(_fact(spark, base))


def listing_review(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return listings.listing_review(_details(spark, base), f.product_catalog, f.category_names)
