"""Payment operators: one payment method per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type",
                   "payment_installments", "payment_value"]


def first_payment_type(payments: DataFrame) -> DataFrame:
    """order_id and the type of its payment part with the lowest sequential
    (ties: alphabetically smallest type). Repeated rows cannot change a min."""
    pick = F.min(F.struct(F.col("payment_sequential").alias("seq"),
                          F.col("payment_type").alias("ptype"))).alias("pick")
    return (payments.groupBy("order_id").agg(pick)
            .select("order_id", F.col("pick.ptype").alias("payment_type")))


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """Per order: first payment type, number of payment parts and the total
    paid over distinct payment rows.

    The rows are shuffled once by order; the exact-duplicate removal and the
    per-order totals then run on that same partitioning.
    """
    distinct_rows = payments.select(*PAYMENT_COLUMNS).repartition("order_id").distinct()
    pick = F.min(F.struct(F.col("payment_sequential").alias("seq"),
                          F.col("payment_type").alias("ptype"))).alias("pick")
    return (distinct_rows.groupBy("order_id")
            .agg(pick,
                 F.count_distinct("payment_sequential").alias("payment_parts"),
                 F.sum("payment_value").alias("total_paid"))
            .select("order_id", F.col("pick.ptype").alias("payment_type"),
                    "payment_parts", "total_paid"))
