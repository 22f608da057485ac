"""Product category cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import norm_key, title_words

# Label for products whose source category is missing or has no English name.
UNKNOWN_CATEGORY = "Others"


def clean_category_names(catalog: DataFrame, names: DataFrame, *others: str) -> DataFrame:
    """product_id, its readable English category and ``others``, further columns
    of the catalog: the source name is matched trimmed and case-insensitively,
    then '_' becomes a space and each word is capitalised. Unknown or missing
    source names become 'Others'.

    The name list is small, so the planner broadcasts it from its measured
    size; no hint is needed, and a large list would fall back to a shuffle
    join on its own."""
    english = names.select(norm_key("product_category_name").alias("category_key"),
                           F.col("product_category_name_english").alias("english"))
    keyed = catalog.select("product_id", *others,
                           norm_key("product_category_name").alias("category_key"))
    return (keyed.join(english, "category_key", "left")
            .select("product_id",
                    title_words(F.coalesce("english", F.lit(UNKNOWN_CATEGORY)))
                    .alias("product_category"), *others))
