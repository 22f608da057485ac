import numpy as np
import pytest
from pyspark.sql import functions as F

from returnscope.operators.ranking import exact_quantiles, ntile_of, with_positions
from returnscope.plans import jobs


@pytest.fixture(scope="module")
def values(spark):
    """Two thirds of all rows in one group, many equal values, a null group."""
    rng = np.random.default_rng(2)
    rows = [("large" if i % 3 else [None, "b", "c"][i % 9 // 3], i, float(rng.integers(0, 40)))
            for i in range(3000)]
    return rows, spark.createDataFrame(rows, "kind string, id long, value double").repartition(7)


def test_positions_equal_a_sort(values):
    rows, df = values
    got = with_positions(df, [F.desc("value"), F.asc("id")], ["kind"]).collect()
    want = []
    for kind in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == kind), key=lambda r: (-r[2], r[1]))
        want += [(*r, at + 1, len(own)) for at, r in enumerate(own)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    everyone = with_positions(df, [F.desc("value"), F.asc("id")]).orderBy("position").collect()
    assert [r.id for r in everyone] == [r[1] for r in sorted(rows, key=lambda r: (-r[2], r[1]))]
    assert [r.position for r in everyone] == list(range(1, 3001))


def test_quantiles_equal_numpy(values):
    rows, df = values
    got = exact_quantiles(df.unionByName(df.limit(1).withColumn("value", F.lit(None).cast("double"))),
                          "value", ["kind"], {"low": 10, "middle": 50, "high": 99}).collect()
    assert len(got) == 4
    for r in got:
        own = [value for kind, _, value in rows if kind == r.kind]
        np.testing.assert_allclose([r.low, r.middle, r.high], np.percentile(own, [10, 50, 99]))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 7, 8, 103])
def test_tiles_equal_ntile(spark, size):
    df = spark.range(1, size + 1).select(
        ntile_of(F.col("id"), F.lit(size), 4).alias("ours"), F.expr("ntile(4) OVER (ORDER BY id)").alias("sql"))
    assert df.where("ours != sql").count() == 0


def test_no_task_numbers_all_high_risk_people(spark, odd):
    plan = jobs.refund_quartiles(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(_bucket" in plan


def test_first_positions_are_the_top_list(spark, sf001):
    everyone = {(r.customer_unique_id, r.refund_quartile)
                for r in jobs.refund_quartiles(spark, sf001).where("refund_position <= 20").collect()}
    top = jobs.high_risk_refund_quartiles(spark, sf001).collect()
    assert everyone == {(r.customer_unique_id, r.refund_quartile) for r in top}
