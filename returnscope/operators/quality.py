"""Data-quality profiles: table shapes and per-column null counts.

Each profile is one aggregate per table, unioned into a single report, so
every table is scanned once (only the columns a profile needs are read).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.exprs import pct


def profile_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count and column names of each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))
        for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per column of each table, only columns that have nulls
    (empty strings are values, not nulls)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.select(
            F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).alias("nulls"))
                                for c in df.columns])).alias("_c"))
        parts.append(long.select("table_name", "_c.column_name", "_c.nulls", "rows"))
    report = reduce(DataFrame.unionByName, parts)
    return (report.where(F.col("nulls") > 0)
            .select("table_name", "column_name", "nulls", "rows",
                    pct("nulls", "rows").alias("null_pct")))
