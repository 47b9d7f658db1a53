"""Late ticks under an event-time watermark.

Taking messages one at a time in arrival order, the watermark a tick meets is
the largest event time among usable ticks that arrived before it, minus the
delay. A tick is late when its window already ended at or before that
watermark; a streaming candle job drops such ticks.

The running maximum over the whole arrival order is a prefix scan, done in
levels so no task sees all rows: arrival-time buckets are reduced to their
maximum event time, prefixes over buckets are taken within each day and
over the per-day maxima, and within a bucket a window adds the maximum of
the earlier ticks of the same bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from candlewick.operators.candles import ticks_from_messages


def _earlier_maximum(df: DataFrame, value: str, order: str, partition: list[str]) -> DataFrame:
    """Add ``_before``: the largest ``value`` of the rows before each row in
    ``order`` within ``partition``."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_before", F.max(value).over(w))


def with_lateness(ticks: DataFrame, delay_seconds: int = 10, window_seconds: int = 60,
                  bucket_seconds: int = 1) -> DataFrame:
    """Add window_end, the watermark that each tick met (null for the first), and whether it is ``late``.

    ``ticks`` are usable ticks with their broker time. Three levels of the prefix maximum, each partitioned
    so no task holds the whole arrival history: ticks within an arrival bucket (``bucket_seconds``
    of broker time), buckets within a day, and days, the last being one small row per day.
    """
    bucket_us = bucket_seconds * 1_000_000
    day_us = 86_400 * 1_000_000
    ticks = (ticks.withColumn("_bucket", F.floor(F.unix_micros("timestamp") / F.lit(bucket_us)))
             .withColumn("_day", F.floor(F.col("_bucket") * F.lit(bucket_us) / F.lit(day_us))))
    buckets = ticks.groupBy("_day", "_bucket").agg(F.max("event_time").alias("_bucket_max"))
    days = _earlier_maximum(buckets.groupBy("_day").agg(F.max("_bucket_max").alias("_day_max")),
                            "_day_max", "_day", []).select("_day", F.col("_before").alias("_before_day"))
    prefix = (_earlier_maximum(buckets, "_bucket_max", "_bucket", ["_day"]).join(days, "_day")
              .select("_bucket", F.greatest("_before_day", "_before").alias("_before_bucket")))
    window_us = window_seconds * 1_000_000
    et = F.unix_micros("event_time")
    window_end = F.timestamp_micros(et - F.pmod(et, F.lit(window_us)) + F.lit(window_us))
    return (
        _earlier_maximum(ticks, "event_time", "arrival", ["_bucket"])
        .join(prefix, "_bucket", "left")
        .withColumn("_latest_before", F.greatest("_before_bucket", "_before"))
        .withColumn("watermark", F.col("_latest_before") - F.make_dt_interval(secs=F.lit(delay_seconds)))
        .withColumn("window_end", window_end)
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
        .drop("_bucket", "_day", "_before", "_before_bucket", "_latest_before")
    )


def late_ticks(messages: DataFrame, delay_seconds: int = 10, window_seconds: int = 60,
               bucket_seconds: int = 1) -> DataFrame:
    """partition, offset, symbol, event_time, window_end and the watermark met,
    for every usable tick that arrives after its window closed."""
    return (with_lateness(ticks_from_messages(messages, keep_broker_time=True), delay_seconds, window_seconds, bucket_seconds).where("late")
            .select("partition", "offset", "symbol", "event_time", "window_end", "watermark"))
