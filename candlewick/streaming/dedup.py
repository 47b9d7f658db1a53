"""Deduplicating the tick stream by event id.

Two forms, by how much state they keep:

* :func:`dedup_watermark_stream` forgets ids once the event-time watermark
  passes them (``dropDuplicatesWithinWatermark``): bounded state. A
  redelivered copy carries its original's event time, so once its state is
  gone the copy is behind the watermark and dropped as late; every row behind
  the watermark is dropped, duplicate or not.
* :func:`first_arrival_state` with :class:`FirstArrivalConsumer` processes
  each id once, first arrival first, also inside a micro-batch. State grows
  with the distinct ids and is kept in RocksDB, outside the heap: an
  update-mode aggregation keeps each id's earliest copy in the state store,
  and the ``foreachBatch`` handler writes the ids first seen in the batch to
  that batch's own ``batch_id=`` folder (overwritten on replay). Per batch the
  work is proportional to the batch, not to the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.payload import arrival_key
from candlewick.operators.messages import with_event_time, with_tick
from candlewick.streaming.ingest import DEFAULT_TRIGGER, state_on_disk

PROCESSED_COLUMNS = ["partition", "offset", "symbol", "price", "volume", "timestamp", "event_id"]


def dedup_watermark_stream(messages: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Deduplicate by event id with state bounded by an event-time watermark.

    Messages without an id are told apart by partition and offset, so they do not all meet in one task.
    """
    own = F.when(F.col("event_id").isNull(), F.struct("partition", "offset"))
    timed = with_event_time(with_tick(messages)).withColumn("own", own)
    return (timed.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["event_id", "own"])
            .select("event_id", "partition", "offset", "event_time"))


def _no_tick(df: DataFrame):
    return (F.col("symbol").isNull() & F.col("price").isNull() & F.col("volume").isNull()
            & F.col("source_timestamp").isNull() & F.col("event_id").isNull())


def first_arrival_state(messages: DataFrame, ticks_only: bool = True) -> DataFrame:
    """Per event id (nulls as one id), the first-arriving message kept in
    checkpointed state, with the batch times the id was first and last seen.

    A streaming aggregation in update mode: ``min_by`` over the arrival key
    keeps the earliest copy, the state store holds one entry per id, and each
    micro-batch touches only the ids it contains. Partial aggregation runs
    before the shuffle, so a key shared by many rows (the null id) is reduced
    map-side. Messages that carry no tick are left out if ``ticks_only``.
    """
    parsed = with_tick(messages)
    ticks = parsed.where(~_no_tick(parsed)) if ticks_only else parsed
    arrival = arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset"))
    kept = F.struct("partition", "offset", "symbol", "price", "volume",
                    F.col("source_timestamp").alias("timestamp"))
    return (ticks.withColumn("_seen", F.current_timestamp())
            .groupBy("event_id")
            .agg(F.min_by(kept, arrival).alias("first"), F.min("_seen").alias("first_seen"),
                 F.max("_seen").alias("last_seen")))


class FirstArrivalConsumer:
    """``foreachBatch`` handler over :func:`first_arrival_state` in update mode.

    Of the ids a micro-batch touched, those seen at one batch time only are new,
    even if the clock was set back in between:
    their first arrival is written to ``output_dir/batch_id=<n>`` (overwritten
    when a batch is replayed, so a replay after a failure writes the same rows
    once). Progress is committed only after the handler returns.
    """

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen"))
        (new.select("first.partition", "first.offset", "first.symbol", "first.price", "first.volume",
                    "first.timestamp", "event_id")
         .write.mode("overwrite").parquet(f"{self.output_dir}/batch_id={batch_id}"))


def start_first_arrivals(messages: DataFrame, output_dir: str, checkpoint: str, *, ticks_only: bool = True,
                         available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Start the stream that writes each event id's first arrival to ``output_dir``."""
    writer = (first_arrival_state(messages, ticks_only).writeStream.outputMode("update")
              .foreachBatch(FirstArrivalConsumer(output_dir)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    with state_on_disk(messages.sparkSession):
        return writer.start()


def not_tick_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload carried no tick, for the side output."""
    parsed = with_tick(messages)
    return parsed.where(_no_tick(parsed)).select("partition", "offset", "topic", "timestamp")


def processed_table(spark, output_dir: str) -> DataFrame:
    """Everything the consumer processed, over all batches."""
    return spark.read.parquet(output_dir).select(*PROCESSED_COLUMNS)
