"""Streams stopped and restarted from their checkpoint give the batch result."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from returnscope.operators.reviews import dedupe_reviews
from returnscope.sources.feeds import read_feed
from returnscope.streaming import line_dedupe, return_refunds, review_ratings
from tests.compare import assert_same_rows


def _land_in_two_runs(spark, df, order_cols, start, chunks=4):
    """Write ``df`` as ``chunks`` arriving files; run the stream after the
    first half has landed and again (restarted) after the rest."""
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    ordered = df.withColumn("_k", F.ntile(chunks).over(Window.orderBy(*order_cols)))
    landing = f"{root}/landing"
    for k in range(1, chunks + 1):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append") \
            .parquet(landing)
        if k in (chunks // 2, chunks):
            start(landing, f"{root}/state").awaitTermination()
    return f"{root}/state"


def test_return_refunds_stream_matches_batch(spark, sf001):
    requests = read_feed(spark, sf001, "return_requests")
    state = _land_in_two_runs(
        spark, requests, ["ingested_at", "return_id"],
        lambda src, st: return_refunds.start_return_refunds(spark, src, st, 1))
    got = return_refunds.read_return_refunds(spark, state)
    want = return_refunds.refunds_by_request_month(requests)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_state_partitions_follow_the_cores(spark):
    from returnscope.schemas import RAW_SCHEMAS

    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    row = dict.fromkeys(RAW_SCHEMAS["return_requests"].names) | {"return_id": 1}
    spark.createDataFrame([row], RAW_SCHEMAS["return_requests"]).write.parquet(f"{root}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = return_refunds.start_return_refunds(spark, f"{root}/landing", f"{root}/state")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]]
    assert stores and set(stores) == {12}


def test_line_dedupe_stream_counts_copies(spark, odd):
    lines = read_feed(spark, odd, "purchase_lines")
    state = _land_in_two_runs(
        spark, lines.withColumn("_pos", F.monotonically_increasing_id()), ["_pos"],
        lambda src, st: line_dedupe.start_line_dedupe(spark, src, st, 1))
    got = line_dedupe.read_lines(spark, state)
    want = (lines.groupBy("order_id", "order_item_id")
            .agg(F.min(F.struct("product_id", "seller_id", "price", "freight_value")).alias("v"),
                 F.count(F.lit(1)).alias("copies_seen"))
            .select("order_id", "order_item_id", "v.*", "copies_seen"))
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in want.select(*got.columns).collect()])


def test_review_ratings_stream_matches_batch(spark, odd):
    reviews = read_feed(spark, odd, "order_reviews")
    state = _land_in_two_runs(
        spark, reviews, ["review_answer_timestamp", "review_id"],
        lambda src, st: review_ratings.start_review_ratings(spark, src, odd, st, 1))
    got = review_ratings.read_review_ratings(spark, state)
    picks = dedupe_reviews(reviews).select("order_id", "review_score")
    want = review_ratings.category_ratings(
        picks, read_feed(spark, odd, "purchase_lines"), read_feed(spark, odd, "product_catalog"),
        read_feed(spark, odd, "category_names"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_review_rating_totals_follow_changed_picks(spark):
    from returnscope.schemas import RAW_SCHEMAS

    lines = spark.createDataFrame([
        ("o1", 1, "pA", "s1", None, None, None),
        ("o1", 1, "pA", "s1", None, None, None),  # re-sent copy counts once
        ("o1", 2, "pB", "s1", None, None, None),
        ("o2", 1, "pA", "s2", None, None, None),
        ("o3", 1, "pC", "s2", None, None, None),  # product without a catalog row
    ], RAW_SCHEMAS["purchase_lines"])
    catalog = spark.createDataFrame([("pA", "cama", 1, 1, 1, 1), ("pB", "brinq ", 1, 1, 1, 1)],
                                    RAW_SCHEMAS["product_catalog"])
    names = spark.createDataFrame([("cama", "bed_bath"), ("brinq", "toys")],
                                  RAW_SCHEMAS["category_names"])
    schema = "order_id string, review_score int"
    steps = [
        [("o1", 4), ("o2", 2), ("o3", None)],
        [("o1", 1), ("o2", None), ("o3", 5)],  # a score changes, one is lost, one appears
        [("o3", None), ("o1", 1)],  # an unchanged pick re-emitted; Others loses its only line
    ]
    current: dict[str, int | None] = {}
    old, totals = None, None
    for step in steps:
        changed = spark.createDataFrame(step, schema)
        changes = review_ratings.total_changes(changed, old, lines, catalog, names)
        totals = review_ratings.apply_changes(totals, changes)
        current.update(dict(step))
        old = spark.createDataFrame(list(current.items()), schema)
        want = review_ratings.category_ratings(old, lines, catalog, names)
        assert_same_rows(
            [tuple(r) for r in totals.select("product_category", "scored_lines",
                                             "avg_rating").collect()],
            [tuple(r) for r in want.collect()])
        if step is steps[1]:
            assert sorted(tuple(r) for r in want.collect()) == [
                ("Bed Bath", 1, 1.0), ("Others", 1, 5.0), ("Toys", 1, 1.0)]
    assert sorted(r[0] for r in totals.collect()) == ["Bed Bath", "Toys"]


def test_review_rating_totals_read_only_keys_of_lines(spark, sf001):
    picks = spark.createDataFrame([("o1", 4)], "order_id string, review_score int")
    changes = review_ratings.total_changes(
        picks, None, read_feed(spark, sf001, "purchase_lines"),
        read_feed(spark, sf001, "product_catalog"), read_feed(spark, sf001, "category_names"))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "order_item_id" in plan
    for column in ("price", "freight_value", "seller_id", "shipping_limit_date"):
        assert column not in plan


def test_unchanged_review_scores_change_no_totals(spark):
    schema = "order_id string, review_score int"
    old = spark.createDataFrame([("o1", 4), ("o2", None), ("o3", 2), ("o4", 3), ("o5", None)], schema)
    new = spark.createDataFrame([("o1", 4), ("o2", None), ("o3", 5), ("o4", None), ("o5", 1),
                                 ("o6", 2), ("o7", None)], schema)
    got = sorted(tuple(r) for r in review_ratings.score_changes(new, old).collect())
    assert got == [("o3", 0, 3), ("o4", -1, -3), ("o5", 1, 1), ("o6", 1, 2)]
