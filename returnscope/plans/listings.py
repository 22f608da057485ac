"""How each seller's product listings do, and what may be wrong with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.operators.catalog import clean_category_names
from returnscope.operators.returns import UNKNOWN_REASON
from returnscope.session import cut_lineage


def listing_review(fact: DataFrame, catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Returns of every listing (a seller's product) per quarter beside those to
    expect if it came back as often as its category does in that quarter, and its
    photos and length of description beside the category's medians.

    The fact is read once, into one row per listing and quarter; rates per
    category come from these rows."""
    reason = F.when((F.col("is_returned") == 1) & (F.col("return_reason") != UNKNOWN_REASON),
                    F.col("return_reason"))
    listings = cut_lineage(
        fact.where(F.col("order_date").isNotNull())
        .groupBy("seller_id", "product_id", "product_category",
                 F.concat(F.date_format("order_date", "yyyy"), F.lit("-Q"), F.quarter("order_date"))
                 .alias("order_quarter"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("is_returned").alias("returns"),
             F.sum("refund_amount").cast("decimal(22,2)").alias("refund_loss"),
             F.mode(reason, True).alias("top_return_reason")))
    rates = listings.groupBy("product_category", "order_quarter").agg(
        (F.sum("returns") / F.sum("items")).alias("rate"))

    looks = {"photos": "product_photos_qty", "description_length": "product_description_length"}
    goods = clean_category_names(catalog, names, *looks.values())
    usual = goods.groupBy("product_category").agg(
        *[F.median(c).alias(f"usual_{name}") for name, c in looks.items()])
    return (listings.join(rates, ["product_category", "order_quarter"])
            .join(usual, "product_category", "left")
            .join(goods.drop("product_category"), "product_id", "left")
            .select("seller_id", "product_id", "order_quarter", "product_category", "items", "returns",
                    "refund_loss", (F.col("items") * F.col("rate")).alias("expected_returns"),
                    "top_return_reason", *[F.col(c).alias(name) for name, c in looks.items()],
                    *[f"usual_{name}" for name in looks]))
