"""The reporting warehouse: the fact, the marts and the business reports that a
returns team reads, renewed together from the raw feeds.

The fact is built from the feeds once. Everything after it reads the stored
tables, so all reports of a run agree with each other. Readers switch to the
new tables at once when the last one is complete."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from returnscope.plans import business, marts
from returnscope.plans.order_details import fact_from_feeds
from returnscope.schemas import ORDER_DETAILS_COLUMNS
from returnscope.sources.feeds import Feeds
from returnscope.sources.tables import Release, TableSet

# Each report: the table that answers it, how, and the columns that name a row.
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], list[str]]] = {
    "health_check": ("order_details", business.health_check, []),
    "category_return_rank": (
        "order_details", business.category_return_rank, ["product_category"]),
    "high_risk_refund_quartiles": (
        "fraud_analysis", business.high_risk_refund_quartiles, ["customer_unique_id"]),
    "price_range_performance": (
        "order_details", business.price_range_performance, ["price_range"]),
    "category_price_band_counts": (
        "order_details", business.category_price_band_counts, ["product_category"]),
    "category_price_band_rates": (
        "order_details", business.category_price_band_rates, ["product_category"]),
    "high_return_categories": (
        "order_details", business.high_return_categories, ["product_category"]),
    "category_band_breakdown": (
        "order_details", business.category_band_breakdown, ["product_category"]),
    # The summary per category and the one for the platform are the breakdown
    # under the names that their readers know.
    "category_band_summary": (
        "category_band_breakdown", lambda stored: stored, ["product_category"]),
    "quick_return_categories": (
        "order_details", business.quick_return_categories, ["product_category"]),
    "serial_returner_signals": (
        "order_details", business.serial_returner_signals, ["customer_unique_id"]),
    "fashion_return_reasons": (
        "order_details", business.fashion_return_reasons, ["product_category", "return_reason"]),
    "reason_share_high_return_categories": (
        "order_details", business.reason_share_high_return_categories,
        ["product_category", "return_reason"]),
    "seller_performance": ("order_details", business.seller_performance, ["seller_id"]),
    "platform_band_summary": (
        "category_band_breakdown", lambda stored: stored, ["product_category"]),
    "monthly_refund_trend": ("revenue_leakage", business.monthly_refund_trend, ["order_month"]),
}


def _with_places(details: DataFrame, feeds: Feeds) -> DataFrame:
    """The stored fact with city and state of each order, which only the
    customer profile needs."""
    people = feeds.shoppers.select("customer_id", "customer_city",
                                   "customer_state").dropDuplicates(["customer_id"])
    places = feeds.purchases.select("order_id", "customer_id").join(people, "customer_id", "left")
    return details.join(places.drop("customer_id"), "order_id", "left")


def write_warehouse(feeds: Feeds, release: Release) -> None:
    """Write order_details, the four marts and all reports to ``release``."""
    details = release.write("order_details",
                            fact_from_feeds(feeds).select(*ORDER_DETAILS_COLUMNS))
    release.write("customer_profile", marts.build_customer_profile(_with_places(details, feeds)))
    release.write("product_analysis", marts.build_product_analysis(details))
    release.write("fraud_analysis", marts.build_fraud_analysis(details))
    release.write("revenue_leakage", marts.build_revenue_leakage(details))
    for name, (source, report, _) in REPORTS.items():
        release.write(name, report(release.read(source)))


def measures(name: str, report: DataFrame, key: list[str]) -> DataFrame:
    """``report, row_key, measure, value``: a row for each figure of a report.

    ``row_key`` joins the values of ``key`` with ``|``, nulls as empty text, and
    is ``all`` for a report of one row."""
    figures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in key]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key]
    return report.select(
        F.lit(name).alias("report"), (F.concat_ws("|", *parts) if key else F.lit("all")).alias("row_key"),
        *[F.col(c).cast("double").alias(c) for c in figures],
    ).unpivot(["report", "row_key"], figures, "measure", "value")


def refresh_reporting_warehouse(spark: SparkSession, base: str, root: str,
                                fmt: str | None = None) -> DataFrame:
    """Renew the warehouse below ``root`` from the feeds in ``base`` (Parquet,
    or header CSV with ``fmt="csv"``); returns all figures of all reports.

    A run that fails or is stopped leaves the last warehouse in place. Running
    it again writes all tables anew, so old and new ones never mix."""
    tables = TableSet(spark, root)
    release = tables.new_release()
    write_warehouse(Feeds(spark, base, fmt), release)
    tables.commit(release)
    return reduce(DataFrame.unionByName, [measures(name, release.read(name), key)
                                          for name, (_, _, key) in REPORTS.items()])
