"""Texts compressed for the way through a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from returnscope.llm.stored import in_filter


# Rows handled at a time, so that a batch of long texts needs little memory.
STEP = 500


def in_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            yield batch.slice(start, STEP)


def packed_texts(docs: DataFrame, wanted=None) -> DataFrame:
    """``doc_id, size, packed``; a null text becomes an empty one. With a
    filter ``wanted`` (see ``key_filter``) only of the ids that pass it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            if wanted is not None:
                batch = batch.filter(pa.array(passing(wanted.value, batch.column(0))))
            texts = [(t.as_py() or "").encode() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())],
                names=["doc_id", "size", "packed"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, packed binary")


def passing(table: np.ndarray, ids: pa.Array) -> np.ndarray:
    """Which ids pass a filter; null ones never do."""
    return in_filter(table, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(False)


def unpacked(packed: Iterable[pa.Scalar], sizes: Iterable[pa.Scalar]) -> Iterator[str]:
    for data, size in zip(packed, sizes):
        yield pa.decompress(data.as_py(), size.as_py(), "zstd", asbytes=True).decode()
