"""Sinks for the fact table and the marts.

Two targets are provided: a warehouse folder of atomically published tables
(the default) and a JDBC database whose URL and credentials the caller
passes in. CSV export writes header CSV folders that read back to the same
rows with the declared schema.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from returnscope.sources.tables import PublishedTable

# CSV dialect used for exports: one header line, RFC 4180 quoting (a quote
# inside a field is doubled), empty field for null.
# Text is kept verbatim: Spark's CSV writer trims surrounding spaces unless
# told otherwise, and raw status and date texts carry meaningful spaces.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
               "multiLine": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

log = logging.getLogger(__name__)


@dataclass
class WarehouseTarget:
    """Tables published below ``root`` (replaced atomically per table)."""

    root: str

    def write(self, spark: SparkSession, name: str, df: DataFrame) -> int:
        _, rows = PublishedTable(spark, self.root, name).publish(df)
        return rows


@dataclass
class JdbcTarget:
    """A database reached over JDBC. ``url`` and ``properties`` (user,
    password, driver) come from the caller's secret store, never from code.

    Each table is written to a staging name, then swapped in by the
    ``swap`` callback when the database supports a transactional rename;
    without one the overwrite is as atomic as the database makes it.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    swap: Callable[[str, str], None] | None = None

    def write(self, spark: SparkSession, name: str, df: DataFrame) -> int:
        target = f"{name}__staging" if self.swap else name
        df.write.jdbc(self.url, target, mode="overwrite", properties=self.properties)
        if self.swap:
            self.swap(target, name)
        return df.count()


def load_tables(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]],
                target) -> DataFrame:
    """Write each built table to ``target`` and report a status per table.

    A failing table is reported as 'failed' with 0 rows and its cause is
    logged; the others are still written.
    """
    report = []
    for name, build in builders.items():
        try:
            rows = target.write(spark, name, build())
            report.append((name, int(rows), "ok"))
        except Exception:
            log.exception("table %s could not be written", name)
            report.append((name, 0, "failed"))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, status string")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as header CSV."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# When reading, an unquoted empty field (how a null is written) comes back as
# this marker and is then mapped to null, while a quoted empty field stays an
# empty string.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its declared schema."""
    options = dict(CSV_OPTIONS, nullValue=_READ_NULL_MARKER)
    return spark.read.schema(schema).options(**options).csv(path)
