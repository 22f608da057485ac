"""Sinks: CSV round trip, per-table status, atomic versions, ingestion."""

import tempfile

from pyspark.sql import functions as F

from returnscope.plans.publish import export_marts_csv
from returnscope.sources.ingest import ingest_raw_sources
from returnscope.sources.sinks import WarehouseTarget, load_tables, read_csv, write_csv
from returnscope.sources.tables import PublishedTable
from tests.compare import assert_same_rows


def test_csv_round_trip_with_awkward_text(spark):
    # Made-up text with commas, quotes, line breaks and empty strings.
    rows = [("a,b", 'say "hi"', 1.5), ("line\nbreak", "", None), (None, "x", 2.25)]
    df = spark.createDataFrame(rows, "s string, t string, d double")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_export_marts_reads_back(spark, odd):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    report = {r.table_name: (r.rows_written, r.rows_read_back)
              for r in export_marts_csv(spark, odd, out).collect()}
    assert set(report) == {"order_details", "customer_profile", "product_analysis",
                           "fraud_analysis", "revenue_leakage"}
    assert all(w == b for w, b in report.values())


def test_load_tables_continues_after_failure(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")

    def broken():
        raise RuntimeError("source unavailable")

    report = load_tables(spark, {"good": lambda: spark.range(3), "bad": broken,
                                 "also_good": lambda: spark.range(2)}, WarehouseTarget(root))
    got = {r.table_name: (r.rows_written, r.status) for r in report.collect()}
    assert got == {"good": (3, "ok"), "bad": (0, "failed"), "also_good": (2, "ok")}


def test_published_versions_are_idempotent(spark):
    table = PublishedTable(spark, tempfile.mkdtemp(prefix="tbl-", dir="/tmp"), "t")
    assert table.publish(spark.range(5), version=1) == (1, 5)
    assert table.publish(spark.range(9), version=1) == (1, 5)
    table.publish(spark.range(7))
    assert table.current_version() == 2 and table.read().count() == 7


def test_ingest_is_repeatable(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    first = [tuple(r) for r in ingest_raw_sources(spark, odd, out).collect()]
    again = [tuple(r) for r in ingest_raw_sources(spark, odd, out).collect()]
    assert first == again
    for name, read, valid, rejected in first:
        assert read == valid + rejected
    assert_same_rows(first, again)


def test_feeds_read_from_header_csv(spark, odd):
    from returnscope.schemas import RAW_FEEDS
    from returnscope.sources.feeds import read_feed

    folder = tempfile.mkdtemp(prefix="feeds-csv-", dir="/tmp")
    for name in RAW_FEEDS:
        write_csv(read_feed(spark, odd, name), f"{folder}/{name}.csv")
    for name in RAW_FEEDS:
        original = read_feed(spark, odd, name)
        from_csv = read_feed(spark, folder, name, fmt="csv")
        assert from_csv.schema == original.schema
        assert_same_rows([tuple(r) for r in from_csv.collect()],
                         [tuple(r) for r in original.collect()])


def test_named_target_is_replaced_by_each_run(spark, data_root, tmp_path):
    from returnscope.plans import jobs
    from returnscope.sources.tables import PublishedTable

    spark.conf.set(jobs.TARGET, str(tmp_path))
    try:
        for folder in ("sf0.01", "sf0.001"):
            rows = jobs.build_revenue_leakage(spark, f"{data_root}/{folder}").collect()
            stored = PublishedTable(spark, f"{tmp_path}/warehouse", "revenue_leakage")
            assert sorted(map(str, stored.read().collect())) == sorted(map(str, rows))
        assert stored.current_version() == 2
    finally:
        spark.conf.unset(jobs.TARGET)


def test_cause_of_a_failed_table_is_logged(spark, caplog):
    from returnscope.sources.sinks import WarehouseTarget, load_tables

    def broken():
        raise ValueError("no such feed")

    assert load_tables(spark, {"t": broken}, WarehouseTarget("unused")).first()["status"] == "failed"
    assert "no such feed" in caplog.text


def test_old_versions_go_unless_somebody_reads_them(spark, tmp_path):
    earlier = PublishedTable(spark, str(tmp_path), "t")
    earlier.publish(spark.range(1))
    table = PublishedTable(spark, str(tmp_path), "t")
    for rows in (2, 3, 4):
        table.publish(spark.range(rows))

    def stored():
        return sorted(int(p.name.split("=")[1]) for p in (tmp_path / "t/data").iterdir())

    with table.reading(2) as slow:
        assert table.expire(keep=1) == [3]
        assert slow.count() == 2 and stored() == [1, 2, 4]
    with table.reading() as newest:
        assert table.expire(keep=1) == [2] and newest.count() == 4
    # What another run has published is not this one's to remove.
    assert stored() == [1, 4] and table.expire(keep=1) == []


def test_storage_follows_what_is_kept(spark, odd, tmp_path):
    from returnscope.plans import jobs
    from returnscope.plans.publish import CLOSES, publish_closes

    rows = publish_closes(spark, odd, str(tmp_path)).orderBy("closed_at").collect()
    assert len(list((tmp_path / "order_details/data").iterdir())) == len(rows) == 2
    assert [r.closed_at.month for r in rows] == [c.month for c in CLOSES[-2:]]
    whole = jobs.control_totals(spark, odd).first()
    assert rows[0]["items"] == rows[1]["items"] == whole["rows"]
    assert rows[0].refund <= rows[1].refund <= whole["total_refund"]


def test_closes_joined_once_are_as_if_built_one_by_one(spark, odd):
    from returnscope.plans.order_details import details_at_close, fact_from_feeds, items_at_closes
    from returnscope.plans.publish import CLOSES
    from returnscope.schemas import ORDER_DETAILS_COLUMNS
    from returnscope.sources.feeds import Feeds

    feeds = Feeds(spark, odd)
    items = items_at_closes(feeds, CLOSES).localCheckpoint()
    for number in (0, 3):
        known = feeds.return_requests.where(F.col("ingested_at") < F.lit(CLOSES[number]))
        want = fact_from_feeds(feeds, known).select(*ORDER_DETAILS_COLUMNS)
        got = details_at_close(items, number)
        assert got.schema.names == want.schema.names
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
