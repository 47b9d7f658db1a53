"""Publishing ticks: shaping trade prints as tick records and encoding keyed
JSON messages, for trade prints or for replaying the raw table to a topic.

A tick record has a two-decimal price (rounded by the exact binary value,
ties to even), the trade time as ISO-8601 UTC text, and an event id made of
the symbol and the trade time in epoch microseconds. Messages are keyed by
the symbol's UTF-8 bytes, so the broker keeps each symbol in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from candlewick.functions.numeric import is_finite, round_binary
from candlewick.functions.payload import tick_json
from candlewick.functions.timetext import utc_iso_text

DEFAULT_TOPIC = "mkt.ticks"


def distinct_prints(prints: DataFrame) -> DataFrame:
    """One row per print_id; repeated rows of a print are exact copies."""
    return prints.select("print_id", "symbol", "trade_time", "price", "size").distinct()


def event_id_of(symbol: Column, ts: Column) -> Column:
    """``<symbol>-<epoch microseconds>``; null when either part is null."""
    return F.concat(symbol, F.lit("-"), F.unix_micros(ts).cast("string"))


def shape_ticks(prints: DataFrame, distinct: bool = True) -> DataFrame:
    """print_id with the five tick fields of each distinct print."""
    source = distinct_prints(prints) if distinct else prints
    return source.select(
        "print_id", "symbol",
        round_binary(F.col("price")).alias("price"),
        F.col("size").alias("volume"),
        utc_iso_text(F.col("trade_time")).alias("timestamp"),
        event_id_of(F.col("symbol"), F.col("trade_time")).alias("event_id"),
    )


def publishable(prints: DataFrame) -> DataFrame:
    """Prints that can become a tick: symbol, time and size present, price finite."""
    return prints.where(
        F.col("symbol").isNotNull() & F.col("trade_time").isNotNull()
        & F.col("size").isNotNull() & is_finite(F.col("price"))
    )


def tick_messages_from_ticks(ticks: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed messages from shaped ticks: print_id, topic, key, value."""
    return ticks.select(
        "print_id",
        F.lit(topic).alias("topic"),
        F.col("symbol").cast("binary").alias("key"),
        tick_json(F.col("symbol"), F.col("price"), F.col("volume"),
                  F.col("timestamp"), F.col("event_id")).cast("binary").alias("value"),
    )


def publish_prints(prints: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One keyed JSON tick message per distinct publishable print."""
    return tick_messages_from_ticks(shape_ticks(publishable(prints)), topic)


def encode_raw(raw: DataFrame) -> DataFrame:
    """Raw-table rows as keyed JSON tick messages, one per row, to replay the
    table to a topic: kafka_partition, kafka_offset, ingestion_timestamp, key, value."""
    return raw.select(
        "kafka_partition", "kafka_offset", "ingestion_timestamp",
        F.col("symbol").cast("binary").alias("key"),
        tick_json(F.col("symbol"), F.col("price"), F.col("volume"),
                  F.col("source_timestamp"), F.col("event_id")).cast("binary").alias("value"),
    )
