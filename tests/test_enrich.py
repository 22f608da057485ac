"""Seeded draws: dense pool index, partition independence and shares."""

import math

from pyspark.sql import functions as F

from returnscope.operators import enrich
from returnscope.plans.simulated import build_simulated_master
from returnscope.sources.feeds import Feeds


def test_dense_index_is_a_permutation(spark):
    pool = spark.range(0, 5000).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    idx = [r[0] for r in enrich.dense_index(pool, "k", buckets=16).select("_idx").collect()]
    assert sorted(idx) == list(range(5000))


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    f = Feeds(spark, sf001)
    one = enrich.enrich_return_reason(
        enrich.simulate_return_flag(f.purchases.coalesce(1), f.purchase_lines.coalesce(1)),
        f.return_survey)
    many = enrich.enrich_return_reason(
        enrich.simulate_return_flag(f.purchases.repartition(7), f.purchase_lines.repartition(5)),
        f.return_survey.repartition(3))
    assert sorted(one.collect()) == sorted(many.collect())


def test_simulated_flag_share(spark, sf001):
    f = Feeds(spark, sf001)
    flags = enrich.simulate_return_flag(f.purchases, f.purchase_lines)
    status = f.purchases.select("order_id", F.lower(F.trim("order_status")).alias("s"))
    other = flags.join(status, "order_id").where(~F.col("s").isin("canceled", "unavailable"))
    n, ones = other.agg(F.count(F.lit(1)), F.sum("is_returned")).first()
    assert abs(ones / n - 0.2) <= 3 * math.sqrt(0.16 / n)
    forced = flags.join(status, "order_id").where(F.col("s").isin("canceled", "unavailable"))
    assert forced.where(F.col("is_returned") != 1).count() == 0


def test_reason_shares_follow_pool(spark, sf001):
    f = Feeds(spark, sf001)
    flags = enrich.simulate_return_flag(f.purchases, f.purchase_lines).withColumn(
        "is_returned", F.lit(1))
    drawn = enrich.enrich_return_reason(flags, f.return_survey)
    n = drawn.count()
    got = {r[0]: r[1] / n for r in drawn.groupBy("return_reason").count().collect()}
    pool = enrich.reason_pool(f.return_survey)
    m = pool.count()
    want = {r[0]: r[1] / m for r in pool.groupBy("Return_Reason").count().collect()}
    for reason, share in want.items():
        assert abs(got.get(reason, 0.0) - share) <= 0.01 + 3 / math.sqrt(n)


def _all_returned(spark, sf001):
    f = Feeds(spark, sf001)
    return f, enrich.simulate_return_flag(f.purchases, f.purchase_lines).withColumn(
        "is_returned", F.lit(1))


def _means_agree(drawn, pool, column, value):
    """Both means within four standard errors of the draw."""
    mean, n = drawn.agg(F.avg(column), F.count(column)).first()
    want, spread = pool.agg(F.avg(value), F.stddev(value)).first()
    assert abs(float(mean) - float(want)) <= 4 * float(spread) / math.sqrt(n) + 0.005


def test_drawn_numbers_follow_their_pools(spark, sf001):
    f, rows = _all_returned(spark, sf001)
    survey = f.return_survey
    _means_agree(enrich.enrich_days_to_return(rows, survey), survey, "days_to_return",
                 F.abs("Days_to_Return"))
    _means_agree(enrich.enrich_refund(rows, f.refund_ledger), f.refund_ledger.where("Refunds < 0"),
                 "refund_amount", -F.col("Refunds"))
    _means_agree(enrich.enrich_churn(rows, f.shopper_activity), f.shopper_activity, "churn",
                 F.col("Churn"))
    people = enrich.enrich_demographics(rows, survey).cache()
    _means_agree(people, survey, "customer_age", F.col("User_Age"))
    women = "Female"
    _means_agree(people.withColumn("w", (F.col("customer_gender") == women).cast("int")),
                 survey.where("User_Gender IS NOT NULL"), "w",
                 (F.col("User_Gender") == women).cast("int"))


def test_rows_without_a_return_get_no_days_and_no_refund(spark, sf001):
    f, rows = _all_returned(spark, sf001)
    kept = rows.withColumn("is_returned", F.lit(0))
    assert enrich.enrich_days_to_return(kept, f.return_survey).where("days_to_return != 0").isEmpty()
    assert enrich.enrich_refund(kept, f.refund_ledger).where("refund_amount != 0").isEmpty()


def test_simulated_master_has_the_drawn_values(spark, sf001):
    f = Feeds(spark, sf001)
    flags = enrich.simulate_return_flag(f.purchases, f.purchase_lines)
    master = build_simulated_master(f)
    columns = ["order_id", "order_item_id", "is_returned", "refund_amount", "churn"]
    alone = (flags.select(*columns[:3])
             .join(enrich.enrich_refund(flags, f.refund_ledger), columns[:2])
             .join(enrich.enrich_churn(flags, f.shopper_activity), columns[:2]).select(columns))
    assert master.count() > 0
    assert master.select(columns).exceptAll(alone).isEmpty()
