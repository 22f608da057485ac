"""Starting a feed stream with the library's conventions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from returnscope.schemas import RAW_SCHEMAS

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State partitions of a new stream, or one per core if there are more cores.
STATE_PARTITIONS = 12


def read_feed_stream(spark: SparkSession, name: str, source_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of feed ``name`` landing
    in ``source_path`` (read with the feed's declared schema)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """While the block runs, new streams get few state partitions.

    Every batch loads and commits a state store per partition, however few rows
    it holds, so their number follows the cores and not the session's shuffle
    partitions, which large batch jobs need. A stream takes over the setting when it
    starts; one that has a checkpoint keeps the number it began with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    wanted = max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), wanted)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def start(stream: DataFrame, mode: str, on_batch: Callable[[DataFrame, int], None],
          checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a foreachBatch committer and a checkpoint.

    ``available_now`` processes what has landed and stops (scheduled runs);
    otherwise ``processing_time`` sets a continuous trigger interval.
    """
    writer = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _state_partitions(stream.sparkSession):
        return writer.start()
