"""Read the raw marketplace feeds with their declared schemas.

A feed lives at ``{base}/{name}.parquet`` (or ``{base}/{name}.csv`` for
header CSV exports in the dialect of ``sinks.write_csv``: RFC 4180 quoting,
an unquoted empty field for null, a quoted empty field for empty text). Reading is lazy: only the
columns a query touches reach the scan, and filters are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnscope.schemas import RAW_FEEDS, RAW_SCHEMAS


# The session setting that says how feeds are stored: parquet (the default) or csv.
FEED_FORMAT = "spark.returnscope.feedFormat"


def read_feed(spark: SparkSession, base: str, name: str, fmt: str | None = None) -> DataFrame:
    """One raw feed as a DataFrame with its declared schema. Without ``fmt``
    the session setting ``spark.returnscope.feedFormat`` decides.

    Feed times are UTC; the session time zone is pinned to UTC so that month
    and year keys and printed times are UTC calendar values.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    fmt = fmt or spark.conf.get(FEED_FORMAT, "parquet")
    schema = RAW_SCHEMAS[name]
    base = base.rstrip("/")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
    if fmt == "csv":
        from returnscope.sources.sinks import read_csv

        return read_csv(spark, f"{base}/{name}.csv", schema)
    raise ValueError(f"unknown feed format {fmt!r}")


class Feeds:
    """Lazy access to the raw feeds below one folder: ``Feeds(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, base: str, fmt: str | None = None):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.base, name, self.fmt)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_FEEDS}
