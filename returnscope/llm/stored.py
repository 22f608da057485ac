"""Results that are read more than once, and small filters made from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.session import new_run_dir

# Size of a filter: 8 MB, whatever it is made from. It comes to the driver in
# pieces of PIECE words of 64 bits.
FILTER_BITS = 1 << 26
PIECE = 1024
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as a compressed table and read
    again: it is computed once, and a lost executor loses nothing of it."""
    path = new_run_dir(df.sparkSession, "llm")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame):
    """A broadcast bitmap of the longs in the only column of ``keys``, two bits
    for each.

    ``in_filter`` is true for all of them and for few others, so rows that
    cannot have a partner need not be shuffled for a join. The more keys, the
    more others pass; the join then drops them, so results stay the same.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).drop_null().to_numpy()
            bits = np.unique(np.concatenate([_bit(own), _bit(own, SECOND)]))
            at, starts = np.unique(bits >> np.uint64(6), return_index=True)
            ones = np.left_shift(np.uint64(1), bits & np.uint64(63))
            joined = np.bitwise_or.reduceat(ones, starts) if len(starts) else ones
            yield pa.RecordBatch.from_arrays(
                [pa.array(at.astype(np.int64)), pa.array(joined.view(np.int64))],
                names=["word", "bits"])

    def piece(key: tuple, rows: pa.Table) -> pa.Table:
        table = np.zeros(PIECE, np.int64)
        table[rows.column("word").to_numpy() % PIECE] = rows.column("bits").to_numpy()
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int64()),
                         "bits": pa.array([table.tobytes()], pa.binary())})

    pieces = (keys.mapInArrow(words, "word long, bits long").groupBy("word")
              .agg(F.bit_or("bits").alias("bits"))
              .groupBy(F.floor(F.col("word") / PIECE).alias("piece"))
              .applyInArrow(piece, "piece long, bits binary").collect())
    table = np.zeros((FILTER_BITS >> 6) // PIECE * PIECE, np.uint64)
    for row in pieces:
        table[row["piece"] * PIECE:][:PIECE] = np.frombuffer(row["bits"], np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def in_filter(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = _is_set(table, _bit(keys))
    found[found] = _is_set(table, _bit(keys[found], SECOND))
    return found


def _is_set(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return table[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) > 0


def _bit(keys: np.ndarray, factor: np.uint64 = FIRST) -> np.ndarray:
    mixed = keys.astype(np.int64).view(np.uint64) * FIRST
    return (mixed ^ (mixed >> np.uint64(32))) * factor >> np.uint64(38)
