"""Review operators: one review per order and the rating used per item.

Picking "the first" review is a ``min`` over a struct of the ordering keys
grouped by order: it aggregates partially on the map side, so an order with
very many reviews never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """The earliest created review of each order (ties: smallest review_id,
    a scored review before an unscored one, then the lowest score)."""
    pick = F.min(F.struct(
        F.col("review_creation_date").alias("created"),
        F.col("review_id").alias("review_id"),
        F.col("review_score").isNull().alias("unscored"),
        F.col("review_score").alias("score"),
    )).alias("pick")
    return reviews.groupBy("order_id").agg(pick).select(
        "order_id",
        F.col("pick.review_id").alias("review_id"),
        F.col("pick.score").alias("review_score"),
        F.col("pick.created").alias("review_creation_date"),
    )


def first_scored_review(reviews: DataFrame) -> DataFrame:
    """order_id and the score of its earliest created scored review (ties:
    smallest review_id, lowest score)."""
    pick = F.min(F.struct(
        F.col("review_creation_date").alias("created"),
        F.col("review_id").alias("review_id"),
        F.col("review_score").alias("score"),
    )).alias("pick")
    return (reviews.where(F.col("review_score").isNotNull())
            .groupBy("order_id").agg(pick)
            .select("order_id", F.col("pick.score").cast("double").alias("review_rating")))


def median_rating(purchases: DataFrame, lines: DataFrame, scored: DataFrame) -> DataFrame:
    """One-row, one-column frame with the median review rating over all
    order-item rows (item-less orders once, repeated lines as often as they
    occur), taken before incomplete rows are dropped.

    Each order contributes its score weighted by its number of stored lines
    (at least 1), so the exact median comes from a frequency-weighted
    percentile instead of a per-row sort.
    """
    line_counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    weighted = (purchases.select("order_id")
                .join(line_counts, "order_id", "left")
                .join(scored, "order_id", "inner")
                .select("review_rating",
                        F.coalesce("n_lines", F.lit(1)).cast("long").alias("weight")))
    return weighted.agg(
        F.percentile("review_rating", F.lit(0.5), F.col("weight")).cast("double")
        .alias("median_rating"))


def fill_rating_median(purchases: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each distinct order item with its order's first scored review rating,
    or the global median rating when the order has none."""
    from returnscope.operators.orders import distinct_lines

    scored = first_scored_review(reviews)
    median = median_rating(purchases, lines, scored).scalar()
    items = distinct_lines(lines).join(purchases.select("order_id"), "order_id", "left_semi")
    return (items.select("order_id", "order_item_id")
            .join(scored, "order_id", "left")
            .select("order_id", "order_item_id",
                    F.coalesce("review_rating", median).alias("rating")))
