"""Stand-in return attributes drawn from unrelated value pools.

When the return desk feed is missing, return outcome, reason, days, refund,
demographics and churn can be simulated per item row from pools (the returns
survey, the refund ledger, app activity). A draw picks one pool row with
equal probability, using a hash of (seed, attribute, row key): the same seed
and input give the same values under any partitioning, retry or executor
loss.

Pool rows get a dense index 0..n-1 without a global sort: rows are hashed
into buckets, numbered inside each bucket, and offset by the sizes of the
earlier buckets (a table with one row per bucket). The draw is then an
equi-join of the target's drawn index with the pool index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.sampling import seeded_index, seeded_uniform
from returnscope.operators.orders import RETURN_STATUSES, clean_orders, distinct_lines

ITEM_KEY = ["order_id", "order_item_id"]
DEFAULT_SEED = 42
RETURN_PROBABILITY = 0.2
INDEX_BUCKETS = 256


def dense_index(pool: DataFrame, key: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """``pool`` with ``_idx`` numbering its rows 0..n-1 by (bucket, key).

    The numbering depends only on the key values, not on partitioning.
    """
    bucketed = pool.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n"))
                           .alias("_off"))
    numbered = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    return (numbered.join(F.broadcast(offsets), "_b")
            .select(*pool.columns, (F.col("_off") + F.col("_r")).alias("_idx")))


def draw(targets: DataFrame, pool: DataFrame, pool_key: str, value: Column, name: str,
         seed: int = DEFAULT_SEED, target_key: list[str] | None = None) -> DataFrame:
    """``targets`` with a column ``name`` holding ``value`` of one pool row
    drawn per target row (every pool row equally likely)."""
    target_key = target_key or ITEM_KEY
    values = pool.select(pool_key, value.alias(name))
    indexed = dense_index(values, pool_key)
    # The index keeps every pool row, so its size is the pool's row count.
    size = values.select(F.count(F.lit(1))).scalar()
    picked = targets.withColumn(f"_{name}_idx", seeded_index(seed, name, target_key, size))
    return (picked.join(indexed.select(F.col("_idx").alias(f"_{name}_idx"), name),
                        f"_{name}_idx", "left")
            .drop(f"_{name}_idx"))


def return_flag(status: Column, seed: int = DEFAULT_SEED,
                probability: float = RETURN_PROBABILITY) -> Column:
    """Stand-in return flag of an item row: lines of cancelled or unavailable
    orders are returns, others with ``probability``, drawn per line."""
    drawn = seeded_uniform(seed, "is_returned", ITEM_KEY) < probability
    return F.when(status.isin(*RETURN_STATUSES) | drawn, 1).otherwise(0)


def simulate_return_flag(purchases: DataFrame, lines: DataFrame,
                         seed: int = DEFAULT_SEED,
                         probability: float = RETURN_PROBABILITY) -> DataFrame:
    """Each distinct line of a known order with its ``order_date`` and a
    stand-in return flag."""
    orders = clean_orders(purchases).select("order_id", "order_date", "order_status")
    items = distinct_lines(lines).join(orders, "order_id", "inner")
    return items.withColumn("is_returned", return_flag(F.col("order_status"), seed, probability)
                            ).drop("order_status")


def reason_pool(survey: DataFrame) -> DataFrame:
    return survey.where(F.col("Return_Reason").isNotNull()).select("response_id", "Return_Reason")


def refund_pool(ledger: DataFrame) -> DataFrame:
    """Refunds paid out in the ledger, as positive amounts."""
    return (ledger.where(F.col("Refunds") < 0)
            .select("txn_id", (-F.col("Refunds")).cast("decimal(12,2)").alias("refund")))


# Each ``add_`` function adds drawn columns to item rows that have a return flag.

def add_return_reason(rows: DataFrame, survey: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    drawn = draw(rows, reason_pool(survey), "response_id", F.col("Return_Reason"),
                 "drawn_reason", seed)
    return drawn.withColumn("return_reason", F.when(F.col("is_returned") == 1, F.col("drawn_reason"))
                            .otherwise(F.lit("Not Returned"))).drop("drawn_reason")


def add_days_to_return(rows: DataFrame, survey: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    pool = survey.where(F.col("Days_to_Return").isNotNull())
    drawn = draw(rows, pool, "response_id", F.col("Days_to_Return"), "drawn_days", seed)
    return drawn.withColumn("days_to_return", F.when(F.col("is_returned") == 1, F.abs("drawn_days"))
                            .otherwise(F.lit(0.0))).drop("drawn_days")


def add_refund(rows: DataFrame, ledger: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Refund drawn from refunds paid out, independent of price; net revenue
    is price + freight - refund."""
    drawn = draw(rows, refund_pool(ledger), "txn_id", F.col("refund"), "drawn_refund", seed)
    refund = (F.when(F.col("is_returned") == 1, F.round("drawn_refund", 2))
              .otherwise(F.lit(0)).cast("decimal(12,2)"))
    return (drawn.withColumn("refund_amount", refund)
            .withColumn("net_revenue", (F.col("price") + F.col("freight_value")
                                        - F.col("refund_amount")).cast("decimal(14,2)"))
            .drop("drawn_refund"))


def add_demographics(rows: DataFrame, survey: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Age, gender and discount drawn separately per item row."""
    for column, name in (("User_Age", "customer_age"), ("User_Gender", "customer_gender"),
                         ("Discount_Applied", "discount_applied")):
        rows = draw(rows, survey.where(F.col(column).isNotNull()), "response_id",
                    F.col(column), name, seed)
    return rows.withColumn("customer_age", F.col("customer_age").cast("int"))


def add_churn(rows: DataFrame, activity: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    pool = activity.where(F.col("Churn").isNotNull())
    return draw(rows, pool, "activity_id", F.col("Churn").cast("int"), "churn", seed)


def enrich_return_reason(flags: DataFrame, survey: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return add_return_reason(flags, survey, seed).select(*ITEM_KEY, "return_reason")


def enrich_days_to_return(flags: DataFrame, survey: DataFrame,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    return add_days_to_return(flags, survey, seed).select(*ITEM_KEY, "days_to_return")


def enrich_demographics(flags: DataFrame, survey: DataFrame,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    return add_demographics(flags, survey, seed).select(
        *ITEM_KEY, "customer_age", "customer_gender", "discount_applied")


def enrich_refund(flags: DataFrame, ledger: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return add_refund(flags, ledger, seed).select(*ITEM_KEY, "refund_amount", "net_revenue")


def enrich_churn(flags: DataFrame, activity: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return add_churn(flags, activity, seed).select(*ITEM_KEY, "churn")


def donor_reason_pool(survey: DataFrame) -> DataFrame:
    """Survey reasons as stored, with their count and share of non-null reasons."""
    from returnscope.functions.exprs import pct

    everyone = F.sum("responses").over(Window.partitionBy())
    return (reason_pool(survey).groupBy(F.col("Return_Reason").alias("return_reason"))
            .agg(F.count(F.lit(1)).alias("responses"))
            .select("return_reason", "responses", pct("responses", everyone).alias("share_pct")))
