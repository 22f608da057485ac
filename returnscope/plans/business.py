"""Business questions over the order-item fact and the marts.

Thresholds are keyword arguments with the team's usual values as defaults.
Every top-k ends with the group key as the last sort key, so the rows a
limit keeps never depend on shuffle order; Spark plans ``orderBy + limit`` as
a distributed top-k (TakeOrderedAndProject), never a global sort.
Windows only run over already aggregated, bounded results (categories,
months, a top-k).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.exprs import COUNT_DECIMAL, half_up, mean_half_up, pct, price_band
from returnscope.operators.ranking import ntile_of, with_positions
from returnscope.session import cut_lineage

# Price bands of the item price (lower bound included) used by the reports.
PRICE_RANGE_EDGES = [50, 100, 200, 500]
PRICE_RANGE_LABELS = ["1. Under R$50", "2. R$50-100", "3. R$100-200", "4. R$200-500",
                      "5. Above R$500"]
FIVE_BANDS = [("0_50", None, 50), ("50_100", 50, 100), ("100_200", 100, 200),
              ("200_500", 200, 500), ("500_plus", 500, None)]
THREE_BANDS = [("0_50", None, 50), ("50_200", 50, 200), ("200_plus", 200, None)]

# Category text that marks fashion and clothing (matched case-insensitively).
FASHION_PATTERNS = ("%fashion%", "%cloth%")


def _rows() -> Column:
    return F.count(F.lit(1))


def _returned() -> Column:
    return F.col("is_returned") == 1


def _in_band(lo, hi) -> Column:
    p = F.col("price")
    cond = p.isNotNull()
    if lo is not None:
        cond = cond & (p >= F.lit(Decimal(lo)))
    if hi is not None:
        cond = cond & (p < F.lit(Decimal(hi)))
    return cond


def _band_counts(bands) -> list[Column]:
    out = []
    for name, lo, hi in bands:
        out.append(F.count_if(_in_band(lo, hi)).alias(f"orders_{name}"))
        out.append(F.count_if(_in_band(lo, hi) & _returned()).alias(f"returns_{name}"))
    return out


def _rate_above(returns: str, rows: str, min_rate: float) -> Column:
    """Exact test 100 * returns / rows > min_rate."""
    return (F.col(returns).cast(COUNT_DECIMAL) * 100
            > F.col(rows).cast(COUNT_DECIMAL) * F.lit(Decimal(str(min_rate))))


def is_fashion(category: str = "product_category") -> Column:
    """Whether a row's category is fashion or clothing."""
    cat = F.col(category)
    cond = None
    for pattern in FASHION_PATTERNS:
        c = cat.ilike(pattern)
        cond = c if cond is None else cond | c
    return cond


def health_check(fact: DataFrame) -> DataFrame:
    """One row: item rows, revenue, refund loss, net revenue, return rate and
    refund share of revenue."""
    agg = fact.agg(_rows().alias("_rows"), F.sum("is_returned").alias("_returns"),
                   F.sum("total_revenue").alias("_revenue"),
                   F.sum("refund_amount").alias("_refund"),
                   F.sum("net_revenue").alias("_net"))
    return agg.select(
        F.col("_rows").alias("total_orders"),
        half_up("_revenue").alias("total_revenue"),
        half_up("_refund").alias("total_refund_loss"),
        half_up("_net").alias("net_revenue"),
        pct("_returns", "_rows").alias("return_rate_pct"),
        pct("_refund", "_revenue").alias("loss_pct"),
    )


def category_return_rank(fact: DataFrame, k: int = 15) -> DataFrame:
    """The k categories with the highest return rate and each one's rank by
    unrounded rate among all categories (equal rates share a rank)."""
    agg = fact.groupBy("product_category").agg(
        _rows().alias("total_orders"), F.sum("is_returned").alias("total_returns"),
        F.sum("refund_amount").alias("_refund"), F.avg("rating").alias("_rating"))
    rate = F.col("total_returns") / F.col("total_orders")
    ranked = agg.select(
        "product_category", "total_orders", "total_returns",
        pct("total_returns", "total_orders").alias("return_rate_pct"),
        half_up("_refund").alias("total_refund_loss"),
        half_up("_rating").alias("avg_rating"),
        mean_half_up("_refund", "total_orders").alias("avg_loss_per_order"),
        F.rank().over(Window.orderBy(rate.desc())).cast("long").alias("fraud_rank"))
    return ranked.orderBy(F.desc("return_rate_pct"), F.asc("product_category")).limit(k)


def high_risk_refund_quartiles(fraud: DataFrame, k: int = 20,
                               tier: str = "High Risk") -> DataFrame:
    """High Risk people cut into four refund quartiles (by refund taken
    descending, ties person ascending; sizes differ by at most one, larger
    groups first), listing the k who took the most.

    Only the top k rows need their position, so the population is never
    sorted in one task: a distributed top-k gives positions 1..k and a scalar
    count of the population gives the quartile sizes. Both read the High
    Risk rows, which are stored once in the shared folder so the mart (and
    the fact beneath it) is not computed twice.
    """
    risky = cut_lineage(fraud.where(F.col("fraud_flag") == tier))
    population = risky.select(F.count(F.lit(1))).scalar()
    top = risky.orderBy(F.desc("total_refund_taken"), F.asc("customer_unique_id")).limit(k)
    pos = F.row_number().over(
        Window.orderBy(F.desc("total_refund_taken"), F.asc("customer_unique_id")))
    return (top.withColumn("_pos", pos)
            .withColumn("refund_quartile", ntile_of(F.col("_pos"), population, 4))
            .drop("_pos"))


def refund_quartiles(fraud: DataFrame, tier: str = "High Risk") -> DataFrame:
    """The refund quartile of every High Risk person, with the place in the list
    by refund taken descending, ties person ascending. The first 20 are those of
    ``high_risk_refund_quartiles``."""
    ranked = with_positions(
        fraud.where(F.col("fraud_flag") == tier).select("customer_unique_id", "total_refund_taken"),
        [F.desc("total_refund_taken"), F.asc("customer_unique_id")], position="refund_position")
    return ranked.select("customer_unique_id", "total_refund_taken", "refund_position",
                         ntile_of(F.col("refund_position"), F.col("group_size"), 4)
                         .alias("refund_quartile"))


def price_range_performance(fact: DataFrame) -> DataFrame:
    """Rows, returns, return rate and refund loss per price band."""
    band = price_band("price", PRICE_RANGE_EDGES, PRICE_RANGE_LABELS)
    agg = (fact.where(F.col("price").isNotNull())
           .groupBy(band.alias("price_range"))
           .agg(_rows().alias("total_orders"), F.sum("is_returned").alias("total_returns"),
                F.sum("refund_amount").alias("_refund")))
    return agg.select("price_range", "total_orders", "total_returns",
                      pct("total_returns", "total_orders").alias("return_rate_pct"),
                      half_up("_refund").alias("total_refund_loss")).orderBy("price_range")


def category_band_aggregate(fact: DataFrame, bands=FIVE_BANDS) -> DataFrame:
    """Per category: rows, returns, refund, rating and per-band row and return
    counts (one pass, conditional counts generated from the band list)."""
    return fact.groupBy("product_category").agg(
        _rows().alias("total_orders"), F.sum("is_returned").alias("total_returns"),
        F.sum("refund_amount").alias("_refund"), F.avg("rating").alias("_rating"),
        *_band_counts(bands))


def category_price_band_counts(fact: DataFrame, k: int = 20) -> DataFrame:
    """Category x five price bands matrix of rows and returns for the k
    categories with the most returns."""
    agg = category_band_aggregate(fact, FIVE_BANDS)
    band_cols = [c for name, _, _ in FIVE_BANDS for c in (f"orders_{name}", f"returns_{name}")]
    return (agg.select("product_category", "total_orders", *band_cols, "total_returns",
                       pct("total_returns", "total_orders").alias("overall_return_rate_pct"))
            .orderBy(F.desc("total_returns"), F.asc("product_category")).limit(k))


def category_price_band_rates(fact: DataFrame, k: int = 20) -> DataFrame:
    """Return rate per price band inside each category; the k categories with
    the highest rate under 50 (categories without such rows first)."""
    agg = category_band_aggregate(fact, FIVE_BANDS)
    rates = [pct(f"returns_{name}", f"orders_{name}").alias(f"fraud_rate_{name}")
             for name, _, _ in FIVE_BANDS]
    return (agg.select("product_category", "total_orders", *rates,
                       pct("total_returns", "total_orders").alias("overall_return_rate_pct"))
            .orderBy(F.desc_nulls_first("fraud_rate_0_50"), F.asc("product_category"))
            .limit(k))


def high_return_categories(fact: DataFrame, min_rate: float = 22) -> DataFrame:
    """Categories whose return rate exceeds ``min_rate`` percent, with refund
    loss, rating and row/return counts in three price bands."""
    agg = category_band_aggregate(fact, THREE_BANDS)
    band_cols = [c for name, _, _ in THREE_BANDS for c in (f"orders_{name}", f"returns_{name}")]
    return (agg.where(_rate_above("total_returns", "total_orders", min_rate))
            .select("product_category", "total_orders", "total_returns",
                    pct("total_returns", "total_orders").alias("return_rate_pct"),
                    half_up("_refund").alias("total_refund_loss"),
                    half_up("_rating").alias("avg_rating"), *band_cols)
            .orderBy(F.desc("return_rate_pct"), F.asc("product_category")))


def category_band_breakdown(fact: DataFrame, min_rows: int = 100) -> DataFrame:
    """Return rate, refund loss and rating per category with more than
    ``min_rows`` rows, with return rates in three price bands."""
    agg = category_band_aggregate(fact, THREE_BANDS)
    rates = [pct(f"returns_{name}", f"orders_{name}").alias(f"return_pct_{name}")
             for name, _, _ in THREE_BANDS]
    return (agg.where(F.col("total_orders") > min_rows)
            .select("product_category", "total_orders", "total_returns",
                    pct("total_returns", "total_orders").alias("return_rate_pct"),
                    half_up("_refund").alias("total_refund_loss"),
                    half_up("_rating").alias("avg_rating"), *rates)
            .orderBy(F.desc("return_rate_pct"), F.asc("product_category")))


def quick_return_categories(fact: DataFrame, min_rows: int = 200, k: int = 15) -> DataFrame:
    """Categories with more than ``min_rows`` rows ranked by the share of
    their returns made within two days."""
    d = F.col("days_to_return")
    agg = fact.groupBy("product_category").agg(
        _rows().alias("total_orders"), F.sum("is_returned").alias("total_returns"),
        F.count_if(_returned() & (d >= 0) & (d <= 1)).alias("same_day_returns"),
        F.count_if(_returned() & (d > 1) & (d <= 2)).alias("two_day_returns"),
        F.count_if(_returned() & (d <= 2)).alias("_quick"),
        F.avg("rating").alias("_rating"), F.sum("refund_amount").alias("_refund"))
    return (agg.where(F.col("total_orders") > min_rows)
            .select("product_category", "total_orders", "total_returns", "same_day_returns",
                    "two_day_returns", half_up("_rating").alias("avg_rating"),
                    half_up("_refund").alias("total_refund_loss"),
                    pct("_quick", "total_returns").alias("quick_return_fraud_pct"))
            .orderBy(F.desc_nulls_first("quick_return_fraud_pct"), F.asc("product_category"))
            .limit(k))


def serial_returner_signals(fact: DataFrame, min_orders: int = 3, min_rate: float = 0.5,
                            k: int = 20) -> DataFrame:
    """People with at least ``min_orders`` orders who return at least
    ``min_rate`` of their items: the k who took the most refund, with their
    category and reason habits. Rows without a person form one group.

    Categories come from a fixed name list, so a person's category sets stay
    small even for the row group without a person; counting them as set
    sizes leaves orders as the only distinct count, which Spark plans as a
    two-step aggregate instead of multiplying every row per distinct count.
    """
    agg = fact.groupBy("customer_unique_id").agg(
        _rows().alias("_rows"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("is_returned").alias("total_returns"),
        F.size(F.collect_set("product_category")).cast("long").alias("categories_ordered"),
        F.size(F.collect_set(F.when(_returned(), F.col("product_category"))))
        .cast("long").alias("categories_returned"),
        F.sum("refund_amount").alias("_refund"),
        F.sum("price").alias("_price_sum"), F.count("price").alias("_price_n"),
        F.avg("rating").alias("_rating"),
        F.mode("return_reason", True).alias("top_return_reason"),
        F.mode("product_category", True).alias("most_ordered_category"))
    keep = ((F.col("total_orders") >= min_orders)
            & (F.col("total_returns").cast(COUNT_DECIMAL)
               >= F.col("_rows").cast(COUNT_DECIMAL) * F.lit(Decimal(str(min_rate)))))
    return (agg.where(keep)
            .select("customer_unique_id", "total_orders", "total_returns",
                    pct("total_returns", "_rows").alias("return_rate_pct"),
                    "categories_ordered", "categories_returned",
                    half_up("_refund").alias("total_refund_taken"),
                    mean_half_up("_price_sum", "_price_n").alias("avg_order_value"),
                    half_up("_rating").alias("avg_rating"),
                    "top_return_reason", "most_ordered_category")
            .orderBy(F.desc("total_refund_taken"), F.asc_nulls_first("customer_unique_id"))
            .limit(k))


def _reason_stats() -> list[Column]:
    return [_rows().alias("total_returns"),
            F.sum("price").alias("_price_sum"), F.count("price").alias("_price_n"),
            F.avg("rating").alias("_rating"), F.sum("refund_amount").alias("_refund"),
            F.avg("days_to_return").alias("_days")]


def _reason_aggregate(returned_rows: DataFrame) -> DataFrame:
    return returned_rows.groupBy("product_category", "return_reason").agg(*_reason_stats())


def _reason_columns() -> list[Column]:
    return [F.col("product_category"), F.col("return_reason"), F.col("total_returns"),
            mean_half_up("_price_sum", "_price_n").alias("avg_price"),
            half_up("_rating").alias("avg_rating"),
            half_up("_refund").alias("total_refund_loss"),
            half_up("_days").alias("avg_days_to_return")]


def fashion_return_reasons(fact: DataFrame) -> DataFrame:
    """Return reasons in fashion and clothing categories with counts, price,
    rating, refund loss and days to return."""
    rows = fact.where(_returned() & is_fashion())
    return (_reason_aggregate(rows).select(*_reason_columns())
            .orderBy("product_category", F.desc("total_returns"), "return_reason"))


def reason_share_high_return_categories(fact: DataFrame, min_rate: float = 22) -> DataFrame:
    """Return reasons and their share of returns inside categories whose
    return rate exceeds ``min_rate`` percent.

    One pass over the fact: rows are aggregated per (category, returned,
    reason), and each category's row and return totals come from a window
    over that small result (a category has only a handful of reasons), so
    the fact is neither read twice nor joined with itself.
    """
    returned = _returned()
    groups = fact.groupBy("product_category", returned.alias("_returned"),
                          F.when(returned, F.col("return_reason")).alias("return_reason")
                          ).agg(*_reason_stats())
    category = Window.partitionBy("product_category")
    totals = groups.select(
        "*", F.sum("total_returns").over(category).alias("_rows"),
        F.sum(F.when(F.col("_returned"), F.col("total_returns"))).over(category)
        .alias("_returns"))
    reasons = totals.where(F.col("_returned") & _rate_above("_returns", "_rows", min_rate))
    return (reasons.select(*_reason_columns(),
                           pct("total_returns", "_returns").alias("reason_pct"))
            .orderBy(F.asc("product_category"), F.desc("total_returns"), "return_reason"))


def seller_performance(fact: DataFrame, min_rows: int = 50, k: int = 15) -> DataFrame:
    """The k sellers with more than ``min_rows`` rows and the highest return
    rate, with refund loss, rating, typical reason and category."""
    agg = fact.groupBy("seller_id").agg(
        _rows().alias("total_orders"), F.sum("is_returned").alias("total_returns"),
        F.sum("refund_amount").alias("_refund"), F.avg("rating").alias("_rating"),
        F.mode("return_reason", True).alias("top_return_reason"),
        F.mode("product_category", True).alias("top_category"))
    return (agg.where(F.col("total_orders") > min_rows)
            .select("seller_id", "total_orders", "total_returns",
                    pct("total_returns", "total_orders").alias("return_rate_pct"),
                    half_up("_refund").alias("total_refund_loss"),
                    half_up("_rating").alias("avg_rating"),
                    "top_return_reason", "top_category")
            .orderBy(F.desc("return_rate_pct"), F.asc("seller_id")).limit(k))


def monthly_refund_trend(leakage: DataFrame) -> DataFrame:
    """Monthly leakage with the change in refunds against the previous month
    present in the data (a missing calendar month is skipped)."""
    refund = F.col("total_refund").cast("decimal(22,2)")
    change = refund - F.lag(refund, 1).over(Window.orderBy("order_month"))
    return (leakage.select("order_month", "total_orders", "total_revenue", "total_refund",
                           "net_revenue", "return_rate_pct", "loss_pct",
                           half_up(change).alias("refund_change_vs_last_month"))
            .orderBy("order_month"))
