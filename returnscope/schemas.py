"""Declared schemas of the raw feeds and the published tables.

Feeds are read with these schemas (never inferred), so a changed upstream
type fails at read time instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "purchases": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", StringType()),
        ("order_approved_at", StringType()),
        ("order_delivered_carrier_date", StringType()),
        ("order_delivered_customer_date", StringType()),
        ("order_estimated_delivery_date", StringType()),
    ),
    "purchase_lines": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "shoppers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampType()),
        ("review_answer_timestamp", TimestampType()),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "product_catalog": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_length", IntegerType()),
        ("product_description_length", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
    ),
    "category_names": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
    "merchants": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "return_requests": _schema(
        ("return_id", LongType()),
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("requested_at", TimestampType()),
        ("return_reason", StringType()),
        ("return_status", StringType()),
        ("days_to_return", DoubleType()),
        ("refund_amount", MONEY),
        ("ingested_at", TimestampType()),
    ),
    "return_survey": _schema(
        ("response_id", LongType()),
        ("Return_Reason", StringType()),
        ("Return_Status", StringType()),
        ("User_Age", IntegerType()),
        ("User_Gender", StringType()),
        ("Discount_Applied", DoubleType()),
        ("Days_to_Return", DoubleType()),
    ),
    "refund_ledger": _schema(
        ("txn_id", LongType()),
        ("txn_ts", TimestampType()),
        ("Refunds", MONEY),
    ),
    "shopper_activity": _schema(
        ("activity_id", LongType()),
        ("session_count", IntegerType()),
        ("avg_session_minutes", DoubleType()),
        ("Churn", IntegerType()),
    ),
    "refund_payouts": _schema(
        ("payout_id", LongType()),
        ("return_id", LongType()),
        ("paid_at", TimestampType()),
        ("paid_amount", MONEY),
    ),
}

# Columns each feed must carry for a row to be usable (nulls there mean a
# broken record, which ingestion quarantines).
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "purchases": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                  "order_estimated_delivery_date"],
    "purchase_lines": ["order_id", "order_item_id", "seller_id", "shipping_limit_date",
                       "freight_value"],
    "shoppers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                 "customer_city", "customer_state"],
    "order_reviews": ["review_id", "order_id", "review_creation_date",
                      "review_answer_timestamp"],
    "order_payments": ["order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"],
    "product_catalog": ["product_id"],
    "category_names": ["product_category_name", "product_category_name_english"],
    "merchants": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "return_requests": ["return_id", "order_id", "order_item_id", "requested_at",
                        "return_status", "ingested_at"],
    "return_survey": ["response_id", "Return_Status", "Discount_Applied"],
    "refund_ledger": ["txn_id", "txn_ts"],
    "shopper_activity": ["activity_id", "session_count", "avg_session_minutes"],
}

# The feeds of the marketplace itself, which are ingested and profiled together.
# Payouts come from the payment provider and are reconciled on their own.
RAW_FEEDS: list[str] = [name for name in RAW_SCHEMAS if name != "refund_payouts"]

# Column order of the order-item fact table.
ORDER_DETAILS_COLUMNS: list[str] = [
    "order_id", "order_item_id", "customer_unique_id", "product_id", "seller_id",
    "product_category", "order_date", "delivery_date", "order_status", "price",
    "freight_value", "total_revenue", "payment_method", "rating", "delivery_delay_days",
    "is_late_delivery", "is_returned", "return_reason", "days_to_return", "refund_amount",
    "net_revenue",
]

MART_NAMES: list[str] = [
    "order_details", "customer_profile", "product_analysis", "fraud_analysis",
    "revenue_leakage",
]
