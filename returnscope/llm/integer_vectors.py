"""Vectors on a grid of whole numbers, so that their sums are exact and do not
depend on the order in which a cluster adds them up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def on_grid(vectors: DataFrame, scale: int, shift: int = 0, length: int | None = None) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers ``floor(scale * c) + shift``.

    Vectors that are null, hold a null or non-finite component or do not have
    ``length`` components (by default the table's most frequent number) are
    left out."""
    entries = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", entries.alias("embedding")).where(
        "forall(embedding, c -> coalesce(abs(c) < double('inf'), false))")
    if length is None:
        length = rows.agg(F.mode(F.size("embedding"), True)).first()[0] or 0

    def whole(c: Column) -> Column:
        return F.floor(c * scale).cast("long") + shift

    return rows.where(F.size("embedding") == length).select(
        "vec_id", F.transform("embedding", whole).alias("x"))


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """The vectors of a batch as rows of long."""
    values = batch.column(column).flatten().to_numpy()
    return values.reshape(batch.num_rows, -1)
