"""Incremental maintenance when return requests arrive late.

Both jobs recompute from all requests seen so far for just the affected
items or months, so repeating a batch or restarting after a stop yields the
same table (nothing is added as a delta, so nothing can be counted twice).
Only lines (of the fact) or months (of the leakage table) that change are
written, and readers switch to them at once when all are complete. A run that
finds its table already there compares it with the feeds, as orders, prices or
ratings may have changed as well, and writes what differs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.exprs import parse_ts
from returnscope.operators.orders import clean_orders, distinct_lines
from returnscope.operators.returns import ITEM_KEY, first_approved_request, return_fields
from returnscope.plans.marts import build_revenue_leakage, order_month
from returnscope.plans.order_details import fact_from_feeds
from returnscope.schemas import ORDER_DETAILS_COLUMNS
from returnscope.session import cut_lineage
from returnscope.sources.feeds import Feeds
from returnscope.sources.tables import KeyedTable, MonthlyTable

DEFAULT_CUTOFF = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
RETURN_COLUMNS = ["is_returned", "return_reason", "days_to_return", "refund_amount",
                  "net_revenue"]
LEAKAGE_COLUMNS = ["order_month", "total_orders", "total_revenue", "total_refund",
                   "total_returns", "net_revenue", "return_rate_pct", "loss_pct"]


def split_by_ingest(requests: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                    batches: int = 2) -> tuple[DataFrame, list[DataFrame]]:
    """Requests ingested before ``cutoff`` and the later ones cut into
    ``batches`` arrival batches by ingest time (equal-width time slices over
    the late rows' range, computed by Spark)."""
    cut = F.lit(cutoff)
    early = requests.where(F.col("ingested_at") < cut)
    late = requests.where(F.col("ingested_at") >= cut)
    if batches <= 1:
        return early, [late]
    span = late.agg(F.unix_micros(F.max("ingested_at")).alias("hi")).first()["hi"]
    lo = int(cutoff.timestamp() * 1_000_000)
    if span is None:
        return early, [late]
    width = max(1, (span - lo) // batches + 1)
    slice_no = F.floor((F.unix_micros("ingested_at") - F.lit(lo)) / F.lit(width))
    return early, [late.where(slice_no == i) for i in range(batches)]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", F.coalesce(order_month(), F.lit("unknown")))


def _orders_of(purchases: DataFrame, items: DataFrame) -> DataFrame:
    return purchases.join(items.select("order_id").distinct(), "order_id", "left_semi")


def merge_late_returns(feeds: Feeds, table: KeyedTable, seen: DataFrame,
                       batch: DataFrame) -> int:
    """Merge one batch of late requests into the order_details ``table``;
    returns the number of lines whose return fields changed."""
    touched = batch.select(*ITEM_KEY).distinct()
    orders = clean_orders(_orders_of(feeds.purchases, touched)).select("order_id", "order_status")
    items = (distinct_lines(feeds.purchase_lines).join(touched, ITEM_KEY, "left_semi")
             .select(*ITEM_KEY, "price", "freight_value"))
    requests = seen.join(touched, ITEM_KEY, "left_semi")
    fields = return_fields()
    fresh = (items.join(first_approved_request(requests), ITEM_KEY, "left")
             .join(orders, "order_id", "inner")
             .select(*ITEM_KEY, *[e.alias(n) for n, e in fields.items()],
                     (F.col("price") + F.col("freight_value") - fields["refund_amount"])
                     .cast("decimal(14,2)").alias("net_revenue")))
    current = table.read()
    touched_months = (clean_orders(_orders_of(feeds.purchases, touched))
                      .select(F.coalesce(order_month(), F.lit("unknown")).alias("order_month"))
                      .distinct())
    now = (current.join(touched_months, "order_month", "left_semi")
           .join(touched, ITEM_KEY, "left_semi"))
    same = None
    for c in RETURN_COLUMNS:
        eq = F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        same = eq if same is None else same & eq
    others = [c for c in current.columns if c not in RETURN_COLUMNS and c not in ITEM_KEY]
    return table.change(fresh.alias("n").join(now.alias("o"), ITEM_KEY, "inner").where(~same)
                        .select(*ITEM_KEY, *[F.col(f"o.{c}").alias(c) for c in others],
                                *[F.col(f"n.{c}").alias(c) for c in RETURN_COLUMNS]))


def upsert_late_returns(spark: SparkSession, base: str, root: str,
                        cutoff: dt.datetime = DEFAULT_CUTOFF, batches: int = 2) -> DataFrame:
    """Build order_details with the requests ingested before ``cutoff``, then
    merge the later ones batch by batch; returns the merged return fields of
    every line. A table that exists is brought to the state of the feeds."""
    feeds = Feeds(spark, base)
    table = KeyedTable(spark, f"{root}/order_lines", ITEM_KEY, ["order_month"])
    if table.parts():
        table.bring_to(cut_lineage(_with_month(fact_from_feeds(feeds).select(*ORDER_DETAILS_COLUMNS))))
    else:
        early, late = split_by_ingest(feeds.return_requests, cutoff, batches)
        table.create(_with_month(fact_from_feeds(feeds, early).select(*ORDER_DETAILS_COLUMNS)))
        seen = early
        for batch in late:
            seen = seen.unionByName(batch)
            merge_late_returns(feeds, table, seen, batch)
    return table.read().select(*ITEM_KEY, *RETURN_COLUMNS)


def refresh_leakage_months(spark: SparkSession, feeds: Feeds, table: MonthlyTable,
                           seen: DataFrame, batch: DataFrame) -> list[str]:
    """Recompute the purchase months holding items of ``batch`` from all
    requests seen so far; writes and returns only those whose row changes."""
    touched_orders = batch.select("order_id").distinct()
    months = (feeds.purchases.join(touched_orders, "order_id", "left_semi")
              .select(F.date_format(parse_ts("order_purchase_timestamp"), "yyyy-MM")
                      .alias("order_month"))
              .where(F.col("order_month").isNotNull()).distinct())
    month_orders = (feeds.purchases
                    .withColumn("_m", F.date_format(parse_ts("order_purchase_timestamp"),
                                                    "yyyy-MM"))
                    .join(months.withColumnRenamed("order_month", "_m"), "_m", "left_semi")
                    .drop("_m"))
    scoped = Feeds(spark, feeds.base, feeds.fmt)
    scoped._cache["purchases"] = month_orders
    return _replace_changed(table, build_revenue_leakage(fact_from_feeds(scoped, seen)))


def _replace_changed(table: MonthlyTable, fresh: DataFrame) -> list[str]:
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in LEAKAGE_COLUMNS]
    changed = cut_lineage(fresh.alias("n").join(table.read().alias("o"), same, "left_anti"))
    return table.replace_months(changed) if changed.count() else []


def incremental_revenue_leakage(spark: SparkSession, base: str, root: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF,
                                batches: int = 2) -> DataFrame:
    """Monthly leakage built from the requests ingested before ``cutoff``,
    then kept current batch by batch by rewriting only the months that change.
    A table that exists gets every month in which it differs from the feeds."""
    feeds = Feeds(spark, base)
    table = MonthlyTable(spark, f"{root}/revenue_leakage")
    if table.versions():
        _replace_changed(table, build_revenue_leakage(fact_from_feeds(feeds)))
    else:
        early, late = split_by_ingest(feeds.return_requests, cutoff, batches)
        table.replace_months(build_revenue_leakage(fact_from_feeds(feeds, early)))
        seen = early
        for batch in late:
            seen = seen.unionByName(batch)
            refresh_leakage_months(spark, feeds, table, seen, batch)
    return table.read().select(*LEAKAGE_COLUMNS)
