"""Raw ingest: land every topic message as one row of an append-only table.

Malformed payloads, repeats and redeliveries are all kept; parsing never
fails a batch. Each row carries its partition and offset and the time of the
micro-batch that wrote it. Progress lives in the checkpoint, and the file sink
commits each batch once, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.messages import raw_rows

DEFAULT_TRIGGER = "10 seconds"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start within this block keep their state in RocksDB, so that it may outgrow the
    executors' memory. A stream that goes on from an older checkpoint stays with the store it had."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams that start within this block split their state into no more partitions than there are cores.
    Each partition commits files after every micro-batch, however few rows it holds, so over many batches a
    larger number costs more than the rows do. A stream that goes on from an older checkpoint keeps its number."""
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, before)


def raw_ingest_frame(messages: DataFrame) -> DataFrame:
    """Streaming raw rows, stamped with the micro-batch's processing time."""
    return raw_rows(messages, ingestion=F.current_timestamp())


def start_writer(frame: DataFrame, path: str | None, checkpoint: str, *, fmt: str = "parquet",
                 available_now: bool = False, trigger: str = DEFAULT_TRIGGER,
                 output_mode: str = "append", partition_by: list[str] | None = None,
                 options: dict[str, str] | None = None) -> StreamingQuery:
    """Start an append stream into ``path`` with its own checkpoint.

    ``fmt`` is a file format (``parquet``, ``json``, ``delta`` where
    installed), ``kafka`` (pass :func:`~candlewick.sources.streams.kafka_sink_options`
    as ``options``), or ``console`` for a log of rows.
    """
    writer = (frame.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if fmt not in ("kafka", "console", "memory") and path:
        writer = writer.option("path", path)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_raw_ingest(messages: DataFrame, table_dir: str, checkpoint: str, *, available_now: bool = False,
                     trigger: str = DEFAULT_TRIGGER, fmt: str = "parquet") -> StreamingQuery:
    """Stream messages, from a folder or a topic, into the raw table at ``table_dir``.

    ``fmt`` is the table format: ``parquet``, or ``delta`` where Delta Lake
    is installed. ``available_now`` processes everything present and stops,
    for backfills; otherwise a micro-batch runs every ``trigger``.
    """
    return start_writer(raw_ingest_frame(messages), table_dir, checkpoint, fmt=fmt,
                        available_now=available_now, trigger=trigger)
