"""Exact positions and quantiles in lists of any length.

A window without partitions, or with one group that holds most rows, would sort
all of them in one task. Here the rows are first dealt to buckets that follow
each other in the asked order. Each bucket is numbered by itself and shifted by
the sizes of those before it; only the list of bucket sizes is added up in one
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.session import cut_lineage


def with_positions(df: DataFrame, order: list[Column], group: list[str] | None = None,
                   position: str = "position", size: str = "group_size") -> DataFrame:
    """``df`` with each row's position in its group (from 1, without gaps) and
    the number of rows of the group, both bigint.

    ``order`` should settle every tie; rows equal in all of it can take their
    places in any order. ``group`` columns may be null. ``df`` is computed once
    and kept in the shared folder, as dealing rows by range reads it twice."""
    group = group or []
    dealt = cut_lineage(cut_lineage(df).repartitionByRange(*group, *order)
                        .withColumn("_bucket", F.spark_partition_id()))
    own = Window.partitionBy(*group)
    sizes = dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
        F.col("_bucket").alias("_b"), F.sum("_rows").over(own).alias(size),
        (F.sum("_rows").over(own.orderBy("_bucket")) - F.col("_rows")).alias("_before"))
    same = F.col("_bucket") == F.col("_b")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    inside = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(sizes, same)
            .select(*df.columns, (F.col("_before") + F.col("_inside")).alias(position), size))


def ntile_of(position: Column, size: Column, tiles: int) -> Column:
    """Number (from 1) of the consecutive group that a position falls in when
    ``size`` rows are cut into ``tiles`` groups whose sizes differ by at most
    one, larger ones first."""
    small = F.floor(size / tiles).cast("long")
    large = size % tiles
    in_large = large * (small + 1)
    return (F.when(position <= in_large, F.floor((position - 1) / (small + 1)) + 1)
            .otherwise(large + F.floor(F.try_divide(position - in_large - 1, small)) + 1)
            .cast("int"))


def exact_quantiles(df: DataFrame, value: str, group: list[str],
                    percents: dict[str, int]) -> DataFrame:
    """Per group one double column for each entry of ``percents`` (name to
    percent), interpolated linearly between neighbouring values: quantile p of n
    values lies at position 1 + p (n - 1). Rows without a value do not count."""
    ranked = with_positions(df.where(F.col(value).isNotNull()).select(*group, value),
                            [F.col(value)], group, "_position", "_size")
    columns = []
    for name, percent in percents.items():
        # In whole numbers, so that a position that is one is met exactly.
        way = F.lit(percent) * (F.col("_size") - 1)
        low, part = F.floor(way / 100) + 1, way % 100 / 100
        weight = (F.when(F.col("_position") == low, 1 - part)
                  .when(F.col("_position") == low + 1, part))
        columns.append(F.sum(F.col(value) * weight).alias(name))
    return ranked.groupBy(*group).agg(*columns)
