"""First-arrival deduplication by event id.

Each event id is processed once: the first message to arrive wins, whatever
later copies carry (a redelivery with a corrected price does not replace it).
All messages without an event id share one key, so only the first of them is
kept. Arrival order is (broker timestamp, partition, offset).

``row_number() == 1`` per event id lets Spark place a partial group limit
before the shuffle, so even a key holding a large share of all rows (the
shared null id, or a hot redelivered id) is cut to one row per input split
before it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from candlewick.functions.numeric import python_text, with_python_float_text
from candlewick.functions.payload import arrival_key
from candlewick.operators.candles import raw_messages
from candlewick.operators.messages import distinct_messages

DEDUP_COLUMNS = ["partition", "offset", "symbol", "price", "volume", "timestamp", "event_id"]


def first_arrivals(msgs: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep the first arrival per ``key`` among parsed distinct messages.

    ``msgs`` needs timestamp, partition and offset for the arrival order.
    """
    order = arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset"))
    w = Window.partitionBy(key).orderBy("_arrival")
    return (msgs.withColumn("_arrival", order)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank", "_arrival"))


def tick_dedup(messages: DataFrame) -> DataFrame:
    """First arrival of each event id among topic messages, with its parsed fields."""
    kept = first_arrivals(distinct_messages(messages))
    return kept.select(
        "partition", "offset", "symbol", "price", "volume",
        F.col("source_timestamp").alias("timestamp"), "event_id",
    )


def dedup_flags(messages: DataFrame) -> DataFrame:
    """Every distinct message flagged ``is_duplicate`` unless it is a first arrival.

    The kept set is joined back on (topic, partition, offset), a uniformly
    spread key, never on the event id, whose null group may be huge. The kept
    set grows with the data, so it is joined by a shuffled hash join rather
    than broadcast on a size estimate; adaptive execution may still broadcast
    it once its measured size is small.
    """
    msgs = distinct_messages(messages)
    kept = (first_arrivals(msgs).select("topic", "partition", "offset", F.lit(False).alias("_dup"))
            .hint("shuffle_hash"))
    return (msgs.join(kept, ["topic", "partition", "offset"], "left")
            .withColumn("is_duplicate", F.coalesce(F.col("_dup"), F.lit(True)))
            .drop("_dup"))


def processing_line(symbol, price_text, volume, event_id, is_duplicate):
    """The consumer's log line: processed tick or skipped duplicate.

    ``price_text`` is the price already rendered as Python text
    (:func:`~candlewick.functions.numeric.with_python_float_text`).
    """
    processed = F.concat(
        F.lit("Processing: "), python_text(symbol, "str"),
        F.lit(" @ $"), python_text(price_text, "str"),
        F.lit(" | volume = "), python_text(volume, "int"),
        F.lit(" | event_id = "), python_text(event_id, "str"),
    )
    skipped = F.concat(F.lit("Skipping duplicate event: "), python_text(event_id, "str"))
    return F.when(is_duplicate, skipped).otherwise(processed)


def tick_dedup_log(messages: DataFrame) -> DataFrame:
    """partition, offset, event_id, is_duplicate and the log line of every message."""
    flagged = with_python_float_text(dedup_flags(messages), {"price": "_price_text"})
    return flagged.select(
        "partition", "offset", "event_id", "is_duplicate",
        processing_line(F.col("symbol"), F.col("_price_text"), F.col("volume"),
                        F.col("event_id"), F.col("is_duplicate")).alias("line"),
    )


def corrections(raw: DataFrame) -> DataFrame:
    """Events of a raw table whose messages differ in price or volume, with the first and last of them.

    A null equals only a null and NaN only NaN. Whether copies differ follows from their extremes and the
    number of nulls, so an event with many copies is reduced before the shuffle.
    """
    order = arrival_key(F.col("ingestion_timestamp"), F.col("kafka_partition"), F.col("kafka_offset"))

    def differs(column: str):
        present = F.count(column)
        return (F.min(column) != F.max(column)) | ((present > 0) & (present < F.count(F.lit(1))))

    def at(pick, columns: dict[str, str]):
        return [pick(column, "_arrival").alias(name) for name, column in columns.items()]

    found = (raw_messages(raw).where(F.col("event_id").isNotNull()).withColumn("_arrival", order)
             .groupBy("event_id").agg(
                 F.count(F.lit(1)).alias("copies"), F.coalesce(differs("price"), F.lit(False)).alias("_price"),
                 F.coalesce(differs("volume"), F.lit(False)).alias("_volume"),
                 *at(F.min_by, {"first_price": "price", "first_volume": "volume"}), *at(F.max_by, {"last_price": "price", "last_volume": "volume"}),
                 F.min("ingestion_timestamp").alias("first_ingestion"), F.max("ingestion_timestamp").alias("last_ingestion")))
    return found.where(F.col("_price") | F.col("_volume")).select(
        "event_id", "copies", "first_price", "last_price", "first_volume", "last_volume", "first_ingestion", "last_ingestion")


def reconcile(messages: DataFrame, topic_a: str, topic_b: str) -> DataFrame:
    """Events that one of two redundant topics lost, or delivered with another price or volume.

    On each topic the first message of an event counts. Both topics are reduced side by side, so the events are
    shuffled once and never joined. Messages without an id are left out.
    """
    order = arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset"))
    sides = {"a": F.col("topic") == topic_a, "b": F.col("topic") == topic_b}
    values = [F.min_by(column, F.when(own, F.col("_arrival"))).alias(f"{side}_{column}")
              for column in ("price", "volume", "timestamp") for side, own in sides.items()]
    events = (distinct_messages(messages.where(F.col("topic").isin(topic_a, topic_b))).where(F.col("event_id").isNotNull())
              .withColumn("_arrival", order).groupBy("event_id").agg(*values, *[F.count_if(own).alias(f"_in_{side}") for side, own in sides.items()]))
    same = F.col("a_price").eqNullSafe(F.col("b_price")) & F.col("a_volume").eqNullSafe(F.col("b_volume"))
    problem = F.when(F.col("_in_a") == 0, "lost_a").when(F.col("_in_b") == 0, "lost_b").when(~same, "changed")
    return events.withColumn("problem", problem).where("problem is not null").select(
        "event_id", "problem", "a_price", "b_price", "a_volume", "b_volume", "a_timestamp", "b_timestamp")
