"""Late-arriving return requests: merged and refreshed tables must equal a
full rebuild, and repeating a batch or going on after a stop must change nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from returnscope.operators.returns import ITEM_KEY
from returnscope.plans import incremental, jobs
from returnscope.schemas import RAW_FEEDS
from returnscope.sources.feeds import Feeds, read_feed
from returnscope.sources.tables import KeyedTable, MonthlyTable
from tests.compare import assert_same_rows

RETURN_COLS = incremental.RETURN_COLUMNS


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_late_returns_equals_rebuild_also_after_a_stop(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    full = _rows(jobs.order_details(spark, sf001).select(*ITEM_KEY, *RETURN_COLS))

    # The run stops after its first update has written files but not committed them.
    def stopping(table, df, gone=None):
        df.limit(1).write.parquet(f"{table.path}/data/v2")
        raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "change", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.upsert_late_returns(spark, sf001, root)
    monkeypatch.undo()
    table = KeyedTable(spark, f"{root}/order_lines", ITEM_KEY, ["order_month"])
    assert table.read().count() == len(full)

    assert_same_rows(_rows(incremental.upsert_late_returns(spark, sf001, root)), full)
    requests = Feeds(spark, sf001).return_requests
    assert incremental.merge_late_returns(Feeds(spark, sf001), table, requests, requests) == 0


def test_upsert_writes_only_changed_lines(spark, sf001):
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    merged = _rows(incremental.upsert_late_returns(spark, sf001, root))
    assert_same_rows(merged, _rows(jobs.order_details(spark, sf001).select(*ITEM_KEY, *RETURN_COLS)))
    first, *changes = KeyedTable(spark, f"{root}/order_lines", ITEM_KEY, ["order_month"]).parts()
    late = Feeds(spark, sf001).return_requests.where(F.col("ingested_at") >= F.lit(incremental.DEFAULT_CUTOFF))
    assert first.rows == len(merged) and len(changes) == 2
    assert 0 < sum(part.rows for part in changes) <= late.select(*ITEM_KEY).distinct().count()


@pytest.fixture(scope="module")
def growing_feeds(spark, sf001):
    """A folder with half of the orders, and one with all of them and some new prices."""
    root = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    early = F.col("order_id") < "8"
    for name in RAW_FEEDS:
        feed = read_feed(spark, sf001, name)
        half = feed.where(early) if name in ("purchases", "purchase_lines") else feed
        if name == "purchase_lines":
            half = half.withColumn("price", F.when(F.col("order_id") < "1", F.col("price") + 1)
                                   .otherwise(F.col("price")).cast("decimal(12,2)"))
        half.write.parquet(f"{root}/half/{name}.parquet")
    return f"{root}/half", sf001


def test_tables_follow_new_orders_and_prices(spark, growing_feeds):
    half, whole = growing_feeds
    root = tempfile.mkdtemp(prefix="growing-", dir="/tmp")
    for folder in (half, whole, half):
        lines = incremental.upsert_late_returns(spark, folder, root)
        details = jobs.order_details(spark, folder)
        assert_same_rows(_rows(lines), _rows(details.select(*ITEM_KEY, *RETURN_COLS)))
        stored = KeyedTable(spark, f"{root}/order_lines", ITEM_KEY, ["order_month"]).read()
        assert_same_rows(_rows(stored.select(details.columns)), _rows(details))
        assert_same_rows(_rows(incremental.incremental_revenue_leakage(spark, folder, root)),
                         _rows(jobs.revenue_leakage(spark, folder)))


def test_lines_change_come_and_go(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["order_month"])
    schema = "id long, v string, order_month string"

    def lines(*rows):
        return spark.createDataFrame([(i, v, f"2023-0{m}") for i, v, m in rows], schema)

    def now():
        return sorted((r.id, r.v, r.order_month) for r in table.read().select("id", "v", "order_month").collect())

    table.create(lines(*[(i, "a", 1 + i % 3) for i in range(30)]))
    assert table.change(lines((1, "b", 2), (40, "new", 5))) == 2
    assert table.change(lines((1, None, 9)), lines((2, "a", 3))) == 2
    want = [(i, "a", f"2023-0{1 + i % 3}") for i in range(30) if i not in (1, 2)]
    assert now() == sorted([*want, (1, None, "2023-09"), (40, "new", "2023-05")])
    assert len(table.parts()) == 3
    assert table.change(lines(*[(i, "c", 1) for i in range(3, 6)])) == 3       # a fifth has changed
    assert [part.full for part in table.parts()] == [True]
    target = lines((1, None, 9), (3, "x", 1))
    assert table.bring_to(target) == len(want) + 2 - 1 and now() == [(1, None, "2023-09"), (3, "x", "2023-01")]
    assert table.bring_to(target) == 0


def test_incremental_leakage_equals_rebuild_and_writes_only_changed_months(spark, sf001):
    root = tempfile.mkdtemp(prefix="leakage-", dir="/tmp")
    kept = incremental.incremental_revenue_leakage(spark, sf001, root, batches=3)
    full = jobs.revenue_leakage(spark, sf001)
    assert kept.columns == full.columns
    assert_same_rows(_rows(kept), _rows(full))

    table, feeds = MonthlyTable(spark, f"{root}/revenue_leakage"), Feeds(spark, sf001)
    before = table.versions()
    rejected = feeds.return_requests.where(F.lower(F.trim("return_status")) == "rejected")
    assert rejected.count() > 0
    assert incremental.refresh_leakage_months(spark, feeds, table, feeds.return_requests,
                                              rejected) == []
    assert table.versions() == before
