"""Column helpers on literal rows: rounding, parsing, bands, tiers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from returnscope.functions.exprs import (
    clean_reason,
    floor_days_between,
    half_up,
    mean_half_up,
    parse_ts,
    pct,
    price_band,
    risk_tier,
    title_words,
)
from returnscope.plans.business import PRICE_RANGE_EDGES, PRICE_RANGE_LABELS


def test_pct_rounds_half_away_from_zero_exactly(spark):
    rows = [(1, 8), (2, 3), (1, 6), (1, 800), (3, 800), (0, 5), (5, 0), (1, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [12.5, 66.67, 16.67, 0.13, 0.38, 0.0, None, 33.33]


def test_pct_of_money_sums(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")),
                                (Decimal("0.01"), Decimal("0.00"))],
                               "r decimal(22,2), v decimal(22,2)")
    assert [r[0] for r in df.select(pct("r", "v")).collect()] == [12.5, None]


def test_mean_and_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2, 4.005), (Decimal("10.00"), 3, 2.675)],
                               "s decimal(22,2), n long, x double")
    got = df.select(mean_half_up("s", "n"), half_up("x")).collect()
    assert [tuple(r) for r in got] == [(0.03, 4.01), (3.33, 2.68)]


def test_parse_ts_rejects_other_layouts(spark):
    texts = ["2021-01-05 10:00:00", "05/12/2023 07:06", "0000-00-00 00:00:00",
             "2099-13-40 25:61:00", "", "N/A", None, "2021-02-30 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_ts("s")).collect()]
    assert got[0] == dt.datetime(2021, 1, 5, 10, 0, 0)
    assert got[1:] == [None] * 7


def test_floor_days_between(spark):
    est = dt.datetime(2022, 5, 10, 12, 0)
    rows = [(est - dt.timedelta(hours=12), est), (est + dt.timedelta(hours=12), est),
            (est + dt.timedelta(hours=24), est), (None, est)]
    df = spark.createDataFrame(rows, "d timestamp, e timestamp")
    assert [r[0] for r in df.select(floor_days_between("d", "e")).collect()] == [-1, 0, 1, None]


def test_title_words_and_reason(spark):
    df = spark.createDataFrame([("kitchen_appliances_2", "  wrong   SIZE "),
                                ("Fashion_Rainwear_2", None)], "c string, r string")
    got = df.select(title_words("c"), clean_reason("r")).collect()
    assert [tuple(r) for r in got] == [("Kitchen Appliances 2", "Wrong size"),
                                       ("Fashion Rainwear 2", None)]


def test_price_band_edges(spark):
    prices = ["49.99", "50", "99.99", "100", "200", "500", None]
    df = spark.createDataFrame([(Decimal(p) if p else None,) for p in prices], "p decimal(12,2)")
    got = [r[0] for r in df.select(price_band("p", PRICE_RANGE_EDGES, PRICE_RANGE_LABELS))
           .collect()]
    assert [g[0] if g else None for g in got] == ["1", "2", "2", "3", "4", "5", None]


def test_risk_tier_bounds(spark):
    df = spark.createDataFrame([(2, 5), (7, 10), (3, 10), (0, 0)], "r long, n long")
    got = [r[0] for r in df.select(risk_tier("r", "n")).collect()]
    assert got == ["Medium Risk", "High Risk", "Low Risk", None]


def test_helpers_stay_in_codegen(spark):
    df = spark.range(3).select(pct(F.col("id"), F.lit(3)).alias("p"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_risk_tier_fractional_thresholds(spark):
    df = spark.createDataFrame([(0, 1), (1, 3), (1, 2), (2, 3)], "r long, n long")
    got = [r[0] for r in df.select(risk_tier("r", "n")).collect()]
    assert got == ["Low Risk", "Low Risk", "Medium Risk", "Medium Risk"]
