"""Approved refunds per request month, kept current from the return feed.

Late requests count in their request month however late they arrive, so
there is no watermark: the de-duplication state holds every approved
return_id seen (use the RocksDB state store at scale). The result is small
(one row per month) and is re-committed whole each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnscope.operators.returns import is_approved
from returnscope.sources.tables import PublishedTable
from returnscope.streaming.runner import read_feed_stream, start

RESULT = "return_refunds"


def refunds_by_request_month(requests: DataFrame) -> DataFrame:
    """Approved requests and refund totals per request month, each return_id
    counted once. Works on a stream or on a static frame."""
    approved = (requests.where(is_approved())
                .select("return_id", "requested_at", "refund_amount")
                .dropDuplicates(["return_id"]))
    return (approved.groupBy(F.date_format("requested_at", "yyyy-MM").alias("request_month"))
            .agg(F.count(F.lit(1)).alias("approved_requests"),
                 F.sum(F.coalesce("refund_amount", F.lit(0).cast("decimal(12,2)")))
                 .cast("decimal(22,2)").alias("refund_total")))


def start_return_refunds(spark: SparkSession, source_path: str, state_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    table = PublishedTable(spark, state_dir, RESULT)

    def commit(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch, version=batch_id + 1)

    stream = read_feed_stream(spark, "return_requests", source_path, max_files_per_trigger)
    return start(refunds_by_request_month(stream), "complete", commit,
                 f"{state_dir}/checkpoint", available_now)


def read_return_refunds(spark: SparkSession, state_dir: str) -> DataFrame:
    return PublishedTable(spark, state_dir, RESULT).read()
