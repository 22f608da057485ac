"""Business reports read a published order_details table the same way they
read the fact built from the feeds."""

import inspect

import pytest

from returnscope.plans import business, jobs
from returnscope.plans.publish import write_fact
from returnscope.schemas import ORDER_DETAILS_COLUMNS
from returnscope.session import new_run_dir
from returnscope.sources.tables import PublishedTable
from tests.compare import assert_same_rows

REPORTS = sorted(
    name for name, fn in inspect.getmembers(business, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == business.__name__
    and list(inspect.signature(fn).parameters)[0] == "fact")


@pytest.fixture(scope="module")
def published(spark, odd):
    root = new_run_dir(spark, "published-test")
    fact = write_fact(spark, odd, root)
    path = f"{root}/order_details"
    fact.select(*ORDER_DETAILS_COLUMNS).write.parquet(path)
    return fact, spark.read.parquet(path)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_published_details(published, name):
    fact, details = published
    report = getattr(business, name)
    assert_same_rows([tuple(r) for r in report(details).collect()],
                     [tuple(r) for r in report(fact).collect()])


def test_reports_read_the_named_warehouse(spark, published):
    fact, details = published
    root = new_run_dir(spark, "published-test")
    PublishedTable(spark, root, "order_details").publish(details)
    spark.conf.set(jobs.WAREHOUSE, root)
    try:
        got = [jobs.health_check(spark, "/no/feeds").collect(),
               jobs.monthly_refund_trend(spark, "/no/feeds").collect()]
    finally:
        spark.conf.unset(jobs.WAREHOUSE)
    assert_same_rows([tuple(r) for r in got[0]],
                     [tuple(r) for r in business.health_check(fact).collect()])
    assert len(got[1]) > 1
