"""The reporting warehouse: same result from Parquet and CSV feeds, and readers
that never see tables of two runs."""

import pytest

from returnscope.plans import jobs, reporting
from returnscope.schemas import MART_NAMES, RAW_FEEDS
from returnscope.sources.feeds import Feeds, read_feed
from returnscope.sources.sinks import write_csv
from returnscope.sources.tables import Release, TableSet
from tests.compare import assert_same_rows, duckdb_rows


def _figures(base):
    """All figures of all reports by reference SQL."""
    out = []
    for name, (_, _, key) in reporting.REPORTS.items():
        sql = {"category_band_summary": "category_band_breakdown",
               "platform_band_summary": "category_band_breakdown"}.get(name, name)
        columns, rows = duckdb_rows(base, sql)
        for row in rows:
            values = dict(zip(columns, row))
            row_key = "|".join("" if values[k] is None else str(values[k]) for k in key) or "all"
            out += [(name, row_key, c, None if v is None else float(v)) for c, v in values.items()
                    if c not in key and not isinstance(v, str)]
    return out


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def warehouse(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reporting"))
    return root, _rows(reporting.refresh_reporting_warehouse(spark, sf001, root))


def test_tables_equal_their_own_jobs(spark, warehouse, sf001):
    release = TableSet(spark, warehouse[0]).current()
    for name in MART_NAMES:
        assert_same_rows(_rows(release.read(name)), _rows(getattr(jobs, name)(spark, sf001)))


def test_csv_feeds_give_the_same_reports(spark, odd, tmp_path):
    for name in RAW_FEEDS:
        write_csv(read_feed(spark, odd, name), f"{tmp_path}/feeds/{name}.csv")
    from_csv = reporting.refresh_reporting_warehouse(spark, f"{tmp_path}/feeds", f"{tmp_path}/a", "csv")
    assert_same_rows(_rows(from_csv),
                     _rows(reporting.refresh_reporting_warehouse(spark, odd, f"{tmp_path}/b")))
    spark.conf.set("spark.returnscope.feedFormat", "csv")
    try:
        assert_same_rows(_rows(jobs.health_check(spark, f"{tmp_path}/feeds")),
                         _rows(TableSet(spark, f"{tmp_path}/b").current().read("health_check")))
    finally:
        spark.conf.unset("spark.returnscope.feedFormat")


def test_stopped_run_leaves_the_old_tables_until_it_is_repeated(spark, data_root, tmp_path, monkeypatch):
    small, large = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    tables = TableSet(spark, str(tmp_path))
    assert tables.current() is None
    reporting.refresh_reporting_warehouse(spark, small, str(tmp_path))
    before = tables.current()
    counts = {name: before.read(name).count() for name in [*MART_NAMES, *reporting.REPORTS]}

    whole = Release.write

    def stopping(release, name, df):
        if name == "fraud_analysis":
            raise RuntimeError("stopped")
        return whole(release, name, df)

    monkeypatch.setattr(Release, "write", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        reporting.refresh_reporting_warehouse(spark, large, str(tmp_path))
    monkeypatch.undo()
    assert {name: tables.current().read(name).count() for name in counts} == counts

    reporting.refresh_reporting_warehouse(spark, large, str(tmp_path))
    after = tables.current()
    lines = jobs.order_details(spark, large).count()
    assert after.read("order_details").count() == lines > counts["order_details"]
    assert after.read("health_check").first()["total_orders"] == lines
    # Who began to read before the switch keeps tables that fit each other.
    assert before.read("order_details").count() == before.read("health_check").first()["total_orders"]

    # Other reports find the new tables by the same folder.
    spark.conf.set(jobs.WAREHOUSE, str(tmp_path))
    try:
        assert jobs.control_totals(spark, "/no/feeds").first()["rows"] == lines
    finally:
        spark.conf.unset(jobs.WAREHOUSE)


def test_places_come_back_to_the_stored_fact(spark, odd):
    feeds = Feeds(spark, odd)
    places = reporting._with_places(jobs.order_details(spark, odd), feeds)
    columns = ["order_id", "order_item_id", "customer_city", "customer_state"]
    fact = reporting.fact_from_feeds(feeds)
    assert_same_rows(_rows(places.select(columns)), _rows(fact.select(columns)))
