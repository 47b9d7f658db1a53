"""Publishing streams: trade prints as tick messages, alerting candles as
candle messages. The sink is a keyed message topic (``format("kafka")``
with :func:`candlewick.sources.streams.kafka_sink_options`) or a folder of
message rows; the file sink commits each batch exactly once, and each print
is deduplicated in checkpointed state, so a restart publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from candlewick.operators.publish import DEFAULT_TOPIC, publishable, shape_ticks, tick_messages_from_ticks


def publish_stream(prints: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed tick messages of a trade-print stream, each print_id once."""
    once = prints.dropDuplicates(["print_id"])
    return tick_messages_from_ticks(shape_ticks(publishable(once), distinct=False), topic)


def as_topic_export(published: DataFrame) -> DataFrame:
    """Published messages with the columns that a topic's export has, so that a folder of them can be read like
    one. print_id is the offset, and all messages of a micro-batch get its time."""
    return published.select("key", "value", "topic", F.lit(0).alias("partition"), F.col("print_id").alias("offset"),
                            F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestamp_type"))
