"""Ingest the raw feeds: read with declared schemas, validate, write one
typed table per feed and quarantine rejected rows with their reason.

A row is rejected when a column its feed must carry is null, or, for
purchases, when the purchase time is not a valid ``yyyy-MM-dd HH:mm:ss``
time. Repeated rows and untidy text are kept: cleaning is the job of the
fact build, not of ingestion. Outputs are overwritten at fixed paths, so a
rerun on the same input gives the same tables and report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.exprs import parse_ts
from returnscope.schemas import RAW_FEEDS, REQUIRED_COLUMNS
from returnscope.sources.feeds import read_feed


def rejection_reason(name: str) -> Column:
    """Null for a valid row of feed ``name``, else the reasons joined by '; '."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED_COLUMNS[name]]
    if name == "purchases":
        ts = F.col("order_purchase_timestamp")
        checks.append(F.when(ts.isNotNull() & parse_ts(ts).isNull(),
                             F.lit("invalid order_purchase_timestamp")))
    reasons = F.concat_ws("; ", *checks)
    return F.when(reasons != "", reasons)


def ingest_feed(spark: SparkSession, base: str, name: str, out_root: str,
                fmt: str = "parquet") -> tuple[int, int]:
    """Validate and write one feed; returns (rows_valid, rows_rejected)."""
    raw = read_feed(spark, base, name, fmt)
    flagged = raw.withColumn("_reason", rejection_reason(name))
    valid_path = f"{out_root}/tables/{name}"
    rejected_path = f"{out_root}/quarantine/{name}"
    (flagged.where(F.col("_reason").isNull()).drop("_reason")
     .write.mode("overwrite").parquet(valid_path))
    (flagged.where(F.col("_reason").isNotNull())
     .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), *raw.columns)
     .write.mode("overwrite").parquet(rejected_path))
    valid = spark.read.parquet(valid_path).count()
    rejected = spark.read.parquet(rejected_path).count()
    return valid, rejected


def ingest_raw_sources(spark: SparkSession, base: str, out_root: str,
                       feeds: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Ingest every feed and report rows read, valid and rejected per feed."""
    report = []
    for name in feeds or RAW_FEEDS:
        valid, rejected = ingest_feed(spark, base, name, out_root, fmt)
        report.append((name, valid + rejected, valid, rejected))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_valid bigint, rows_rejected bigint")
