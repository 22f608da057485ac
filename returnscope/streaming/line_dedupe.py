"""Item lines ingested once although the feed re-sends batches.

The stream aggregates by item key (state: one row per key with the line's
values and how many copies arrived) and emits changed keys; each
micro-batch writes only those to the line table. A repeated micro-batch writes
the same lines again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnscope.sources.tables import KeyedTable
from returnscope.streaming.runner import read_feed_stream, start

ITEM_KEY = ["order_id", "order_item_id"]
VALUES = ["product_id", "seller_id", "price", "freight_value"]
RESULT = "lines"


def line_updates(lines: DataFrame) -> DataFrame:
    pick = F.min(F.struct(*VALUES)).alias("v")
    return (lines.groupBy(*ITEM_KEY).agg(pick, F.count(F.lit(1)).alias("copies_seen"))
            .select(*ITEM_KEY, *[F.col(f"v.{c}").alias(c) for c in VALUES], "copies_seen"))


def start_line_dedupe(spark: SparkSession, source_path: str, state_dir: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    table = KeyedTable(spark, f"{state_dir}/{RESULT}", ITEM_KEY)

    def commit(changed: DataFrame, batch_id: int) -> None:
        table.change(changed)

    stream = read_feed_stream(spark, "purchase_lines", source_path, max_files_per_trigger)
    return start(line_updates(stream), "update", commit, f"{state_dir}/checkpoint",
                 available_now)


def read_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedTable(spark, f"{state_dir}/{RESULT}", ITEM_KEY).read()
