"""Publishing jobs: write the fact table and the marts, export them as CSV.

A job for a single table writes that table only. Jobs for all five write the
fact once, to the shared work folder, and build them from it instead of
recomputing the seven-way join per mart, which also cuts the lineage a lost
executor would have to replay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.plans import marts
from returnscope.plans.order_details import details_at_close, fact_from_feeds, items_at_closes
from returnscope.schemas import MART_NAMES, ORDER_DETAILS_COLUMNS
from returnscope.session import new_run_dir
from returnscope.sources.feeds import Feeds
from returnscope.sources.sinks import WarehouseTarget, load_tables, read_csv, write_csv
from returnscope.sources.tables import PublishedTable, remove_folder

MART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customer_profile": marts.build_customer_profile,
    "product_analysis": marts.build_product_analysis,
    "fraud_analysis": marts.build_fraud_analysis,
    "revenue_leakage": marts.build_revenue_leakage,
}


def write_fact(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Build the wide fact from the feeds, publish it as ``fact`` below
    ``root`` and return the written table."""
    table = PublishedTable(spark, root, "fact")
    table.publish(fact_from_feeds(Feeds(spark, base)))
    return table.read()


def publish_table(spark: SparkSession, base: str, root: str, name: str) -> DataFrame:
    """Build one of order_details / the marts, publish it below ``root`` and
    return the published rows."""
    fact = fact_from_feeds(Feeds(spark, base))
    df = fact.select(*ORDER_DETAILS_COLUMNS) if name == "order_details" else MART_BUILDERS[name](fact)
    table = PublishedTable(spark, root, name)
    table.publish(df)
    return table.read()


def mart_frames(fact: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    frames: dict[str, Callable[[], DataFrame]] = {
        "order_details": lambda: fact.select(*ORDER_DETAILS_COLUMNS)}
    for name, build in MART_BUILDERS.items():
        frames[name] = (lambda b=build: b(fact))
    return frames


def load_marts(spark: SparkSession, base: str, target=None, root: str | None = None) -> DataFrame:
    """Publish order_details and the four marts to ``target`` (a warehouse
    folder by default) and report rows and status per table."""
    root = root or new_run_dir(spark, "marts")
    fact = write_fact(spark, base, new_run_dir(spark, "stage"))
    return load_tables(spark, mart_frames(fact), target or WarehouseTarget(root))


CLOSES = [dt.datetime(2023, month, 1, tzinfo=dt.timezone.utc) for month in (1, 4, 7, 10)]


def publish_closes(spark: SparkSession, base: str, root: str,
                   closes: list[dt.datetime] = CLOSES, keep: int = 2) -> DataFrame:
    """Publish order_details as known at each close, that is with the return
    requests that had arrived, and keep only the newest ``keep`` versions.

    Only the returns differ between closes, so all else is joined once and kept
    until the last close is published. Returns items, returns and refunds of each
    version still stored, read from it. The storage used depends on ``keep``, not on the number of closes."""
    table, joined = PublishedTable(spark, root, "order_details"), new_run_dir(spark, "stage")
    (items_at_closes(Feeds(spark, base), closes).write.option("compression", "zstd")
     .parquet(joined))
    items = spark.read.parquet(joined)
    stored = {}
    for number, close in enumerate(closes):
        version, _ = table.publish(details_at_close(items, number))
        stored[version] = close
        for old in table.expire(keep):
            del stored[old]
    remove_folder(spark, joined)
    return reduce(DataFrame.unionByName, [
        table.read(version).agg(
            F.count(F.lit(1)).alias("items"),
            F.coalesce(F.sum("is_returned"), F.lit(0)).alias("returns"),
            F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("decimal(22,2)").alias("refund"))
        .select(F.lit(close).alias("closed_at"), "items", "returns", "refund")
        for version, close in stored.items()])


def export_marts_csv(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write order_details and the marts as header CSV folders below
    ``out_dir`` (overwriting) and report rows written and read back."""
    fact = write_fact(spark, base, new_run_dir(spark, "stage"))
    report = []
    for name, build in mart_frames(fact).items():
        df = build()
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        report.append((name, df.count(), back.count()))
    return spark.createDataFrame(
        report, "table_name string, rows_written bigint, rows_read_back bigint")


__all__ = ["MART_NAMES", "export_marts_csv", "load_marts", "publish_table", "write_fact"]
