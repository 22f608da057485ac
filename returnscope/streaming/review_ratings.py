"""Average first-review rating per category, kept current from the review
feed.

The stream keeps each order's first review (earliest created; ties smallest
review_id, scored before unscored, lowest score) as aggregation state and
emits only the orders whose pick may have changed. Each micro-batch merges
those into the per-order pick table and updates per-category totals (scored
lines and score sum) by a delta: the changed orders' item lines count with
their new score and against their old one. Only the changed orders are
joined to the item lines, so a batch costs its own size plus one pruned scan
of the lines, not a recompute over all orders. Integer totals keep the
averages equal to a recompute. A late answer only changes its own order's
pick, so it counts as if it had arrived on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnscope.functions.exprs import half_up
from returnscope.operators.catalog import UNKNOWN_CATEGORY, clean_category_names
from returnscope.operators.orders import distinct_lines
from returnscope.sources.feeds import Feeds
from returnscope.sources.tables import PublishedTable
from returnscope.streaming.runner import read_feed_stream, start

PICKS = "order_first_review"
RESULT = "category_ratings"


def first_review_updates(reviews: DataFrame) -> DataFrame:
    pick = F.min(F.struct(
        F.col("review_creation_date").alias("created"), F.col("review_id").alias("review_id"),
        F.col("review_score").isNull().alias("unscored"), F.col("review_score").alias("score")))
    return (reviews.groupBy("order_id").agg(pick.alias("pick"))
            .select("order_id", F.col("pick.score").alias("review_score")))


def category_ratings(picks: DataFrame, lines: DataFrame, catalog: DataFrame,
                     category_names: DataFrame) -> DataFrame:
    """Scored lines and average score per category from per-order picks."""
    scored = picks.where(F.col("review_score").isNotNull())
    items = distinct_lines(lines).select("order_id", "order_item_id", "product_id")
    cats = clean_category_names(catalog, category_names)
    rows = (items.join(scored, "order_id", "inner")
            .join(cats, "product_id", "left")
            .select(F.coalesce("product_category", F.lit(UNKNOWN_CATEGORY))
                    .alias("product_category"), "review_score"))
    return (rows.groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("scored_lines"), F.avg("review_score").alias("_avg"))
            .select("product_category", "scored_lines", half_up("_avg").alias("avg_rating")))


def score_changes(new_picks: DataFrame, old_picks: DataFrame | None) -> DataFrame:
    """Per order whose score changes, what each of its item lines adds to the
    scored lines (1, 0 or -1) and to the score sum."""
    new = new_picks.select("order_id", F.col("review_score").alias("new"))
    if old_picks is None:
        both = new.withColumn("old", F.lit(None).cast("int"))
    else:
        both = new.join(old_picks.select("order_id", F.col("review_score").alias("old")),
                        "order_id", "left")
    return (both.where(~F.col("new").eqNullSafe(F.col("old")))
            .select("order_id",
                    (F.col("new").isNotNull().cast("int")
                     - F.col("old").isNotNull().cast("int")).alias("d_lines"),
                    (F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("d_sum")))


def total_changes(new_picks: DataFrame, old_picks: DataFrame | None, lines: DataFrame,
                  catalog: DataFrame, category_names: DataFrame) -> DataFrame:
    """Per category, the change in scored lines and score sum when the orders
    of ``new_picks`` move from their ``old_picks`` score to the new one.

    Only the keys of the lines are shuffled, once by order; sums per product then
    meet the catalog."""
    items = distinct_lines(lines.select("order_id", "order_item_id", "product_id")
                           .join(score_changes(new_picks, old_picks), "order_id"))
    products = items.groupBy("product_id").agg(F.sum("d_lines").alias("d_lines"),
                                               F.sum("d_sum").alias("d_sum"))
    return (products.join(clean_category_names(catalog, category_names), "product_id", "left")
            .groupBy(F.coalesce("product_category", F.lit(UNKNOWN_CATEGORY))
                     .alias("product_category"))
            .agg(F.sum("d_lines").alias("d_lines"), F.sum("d_sum").alias("d_sum")))


def apply_changes(totals: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Previous per-category totals plus ``changes``; categories left without
    a scored line drop out."""
    if totals is None:
        merged = changes.select("product_category", F.col("d_lines").alias("scored_lines"),
                                F.col("d_sum").alias("score_sum"))
    else:
        merged = (totals.select("product_category", "scored_lines", "score_sum")
                  .join(changes, "product_category", "full")
                  .select("product_category",
                          (F.coalesce("scored_lines", F.lit(0))
                           + F.coalesce("d_lines", F.lit(0))).alias("scored_lines"),
                          (F.coalesce("score_sum", F.lit(0))
                           + F.coalesce("d_sum", F.lit(0))).alias("score_sum")))
    avg = F.col("score_sum").cast("double") / F.col("scored_lines").cast("double")
    return (merged.where(F.col("scored_lines") > 0)
            .select("product_category", "scored_lines", "score_sum",
                    half_up(avg).alias("avg_rating")))


def start_review_ratings(spark: SparkSession, source_path: str, base: str, state_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """``base`` holds the static feeds (lines, catalog, category names).

    Batch ``b`` commits version ``b + 1`` of both state tables; a retried
    batch finds its versions committed (or only the picks) and redoes only
    what is missing, always from the versions before its own.
    """
    picks = PublishedTable(spark, state_dir, PICKS)
    result = PublishedTable(spark, state_dir, RESULT)
    feeds = Feeds(spark, base)

    def commit(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if result.has_version(version):
            return
        staged = f"{state_dir}/batches/{version}"
        changed.write.mode("overwrite").parquet(staged)
        changed = spark.read.parquet(staged)
        previous = picks.version_before(version)
        old = picks.read(previous) if previous is not None else None
        if not picks.has_version(version):
            merged = changed
            if old is not None:
                merged = old.join(changed.select("order_id"), "order_id",
                                  "left_anti").unionByName(changed)
            picks.publish(merged, version=version)
        before = result.version_before(version)
        totals = result.read(before) if before is not None else None
        changes = total_changes(changed, old, feeds.purchase_lines, feeds.product_catalog,
                                feeds.category_names)
        result.publish(apply_changes(totals, changes), version=version)

    stream = read_feed_stream(spark, "order_reviews", source_path, max_files_per_trigger)
    return start(first_review_updates(stream), "update", commit,
                 f"{state_dir}/checkpoint", available_now)


def read_review_ratings(spark: SparkSession, state_dir: str) -> DataFrame:
    return (PublishedTable(spark, state_dir, RESULT).read()
            .select("product_category", "scored_lines", "avg_rating"))
