"""Topic messages: decoding, parsing, event times, raw rows and malformed payloads.

A topic export may hold the same message more than once (same topic,
partition and offset, every column equal); :func:`distinct_messages` keeps one.
It parses before it deduplicates, so the shuffle carries the narrow parsed
fields rather than the raw payload bytes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from candlewick.functions.metrics import observe_counts
from candlewick.functions.numeric import is_finite
from candlewick.functions.payload import decode_utf8, parse_tick
from candlewick.functions.timetext import iso_instant
from candlewick.schemas import TICK_FIELDS

MESSAGE_KEY = ["topic", "partition", "offset"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and payload bytes as UTF-8 text, one row per input row."""
    return messages.select(
        "partition", "offset",
        decode_utf8(F.col("key")).alias("key_text"),
        decode_utf8(F.col("value")).alias("value_text"),
    )


def with_tick(messages: DataFrame) -> DataFrame:
    """Add the five parsed tick fields as top-level columns.

    The payload's ``timestamp`` field becomes ``source_timestamp`` so that it
    does not clash with the broker's ``timestamp`` column.
    """
    decoded = messages.withColumn("_payload_text", decode_utf8(F.col("value")))
    parsed = parse_tick(decoded, "_payload_text", "_tick").select(
        *[c for c in messages.columns if c not in ("key", "value")],
        *[F.col(f"_tick.{f}").alias("source_timestamp" if f == "timestamp" else f)
          for f in TICK_FIELDS],
    )
    no_tick = (F.col("symbol").isNull() & F.col("price").isNull() & F.col("volume").isNull()
               & F.col("source_timestamp").isNull() & F.col("event_id").isNull())
    return observe_counts(parsed, "tick_parse", payloads_without_tick=no_tick)


def one_per_message(rows: DataFrame) -> DataFrame:
    """Rows derived from messages, once per distinct (topic, partition, offset).

    Copies of a message are equal in every column, so a plain ``distinct`` (a hash aggregate keyed by all
    columns) keeps one. The rows are hash-partitioned on the message key first: the distinct needs no further
    shuffle, and later joins on the message key reuse it. Select no more columns than are needed before.
    """
    return rows.repartition(*MESSAGE_KEY).distinct()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One parsed row per distinct (topic, partition, offset).

    Columns: topic, partition, offset, timestamp, symbol, price, volume,
    source_timestamp, event_id.
    """
    return one_per_message(with_tick(messages).select(
        *MESSAGE_KEY, "timestamp", "symbol", "price", "volume", "source_timestamp", "event_id"))


def parsed_ticks(messages: DataFrame) -> DataFrame:
    """Distinct messages with their parsed tick: partition, offset and the five
    fields, the payload's time text under its own name ``timestamp``."""
    return distinct_messages(messages).select(
        "partition", "offset", "symbol", "price", "volume",
        F.col("source_timestamp").alias("timestamp"), "event_id",
    )


def event_time(time_text: Column, fallback: Column) -> Column:
    """The payload's ISO-8601 instant, else the fallback (broker) time."""
    return F.coalesce(iso_instant(time_text), fallback)


def with_event_time(messages: DataFrame, text_col: str = "source_timestamp",
                    fallback_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` and ``from_payload`` (whether the payload's time was used)."""
    instant = iso_instant(F.col(text_col))
    timed = (
        messages.withColumn("_payload_instant", instant)
        .withColumn("from_payload", F.col("_payload_instant").isNotNull())
        .withColumn("event_time", F.coalesce(F.col("_payload_instant"), F.col(fallback_col)))
        .drop("_payload_instant")
    )
    return observe_counts(timed, "event_time", broker_time_fallbacks=~F.col("from_payload"))


def tick_event_times(messages: DataFrame) -> DataFrame:
    """partition, offset, event_time, from_payload per distinct message."""
    timed = with_event_time(with_tick(messages)).select(*MESSAGE_KEY, "event_time", "from_payload")
    return one_per_message(timed).select("partition", "offset", "event_time", "from_payload")


def raw_rows(messages: DataFrame, ingestion: Column | None = None) -> DataFrame:
    """Messages as rows of the raw table, one per input row, nothing dropped.

    ``ingestion`` defaults to the broker timestamp, which makes a batch
    conversion repeatable; the ingest stream passes the batch time instead.
    """
    ingestion = F.col("timestamp") if ingestion is None else ingestion
    return with_tick(messages).select(
        "symbol", "price", "volume", "source_timestamp", "event_id",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        ingestion.cast("timestamp").alias("ingestion_timestamp"),
    )


def usable_tick(symbol: Column, price: Column, volume: Column) -> Column:
    """A tick can enter a candle: symbol and volume present, price finite."""
    return symbol.isNotNull() & volume.isNotNull() & is_finite(price)


def malformed_reasons(symbol: Column, price: Column, volume: Column,
                      timestamp: Column, event_id: Column) -> Column:
    """Why a parsed message carries no usable tick, as an ordered array.

    ``payload`` alone when all five fields are null; otherwise one entry per
    missing field, with a NaN or infinite price as ``price_nan``.
    """
    all_null = (symbol.isNull() & price.isNull() & volume.isNull()
                & timestamp.isNull() & event_id.isNull())
    per_field = F.array_compact(F.array(
        F.when(symbol.isNull(), F.lit("symbol_null")),
        F.when(price.isNull(), F.lit("price_null")),
        F.when(price.isNotNull() & ~is_finite(price), F.lit("price_nan")),
        F.when(volume.isNull(), F.lit("volume_null")),
        F.when(timestamp.isNull(), F.lit("timestamp_null")),
        F.when(event_id.isNull(), F.lit("event_id_null")),
    ))
    return F.when(all_null, F.array(F.lit("payload"))).otherwise(per_field)


def malformed_ticks(messages: DataFrame) -> DataFrame:
    """Distinct messages with at least one reason: partition, offset, reasons."""
    reasons = malformed_reasons(F.col("symbol"), F.col("price"), F.col("volume"),
                                F.col("source_timestamp"), F.col("event_id"))
    malformed = with_tick(messages).select(*MESSAGE_KEY, reasons.alias("reasons")).where(F.size("reasons") > 0)
    return one_per_message(malformed).select("partition", "offset", "reasons")


def symbol_partitions(messages: DataFrame) -> DataFrame:
    """Per parsed symbol: messages, distinct partitions, and the partition that
    holds most of them (lowest on a tie).

    Two aggregations: (symbol, partition) counts first, which map-side
    combining shrinks to at most one row per pair and input split, then a
    per-symbol pass over that small table. A hot symbol never reaches one task
    with its raw rows.
    """
    per_pair = (one_per_message(with_tick(messages).select(*MESSAGE_KEY, "symbol"))
                .groupBy("symbol", "partition").agg(F.count(F.lit(1)).alias("n")))
    # Most messages first, then the lowest partition: one DECIMAL(38,0) key so
    # that max_by keeps a hash aggregate.
    rank = (F.col("n").cast("decimal(38,0)") * F.lit(Decimal(10 ** 11))
            + (F.lit(2 ** 31) - F.col("partition")).cast("decimal(38,0)")).cast("decimal(38,0)")
    return per_pair.groupBy("symbol").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("partitions"),
        F.max_by("partition", rank).cast("int").alias("main_partition"),
    )
