"""Price spikes: ticks far above the average of their symbol and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SPIKE_PCT = 3.0
MINUTE_US = 60_000_000


def price_spikes(ticks: DataFrame, threshold: float = SPIKE_PCT) -> DataFrame:
    """The ticks priced over ``threshold`` percent above the mean price of all usable ticks of their symbol and
    minute, themselves included, where that mean is above 0.

    The means are aggregated map-side and joined back. Thus no task gathers the ticks of a symbol and
    minute to average them, and a join that is skewed by a busy minute can be split.
    """
    # A generated column, because the optimizer would trace the join key back through the parse of the payload, which takes it long.
    minute = F.explode(F.array(F.floor(F.unix_micros("event_time") / F.lit(MINUTE_US))))
    timed = ticks.select("partition", "offset", "symbol", "event_time", "price", minute.alias("_minute"))
    means = timed.groupBy("symbol", "_minute").agg(F.avg("price").alias("avg_price")).where(F.col("avg_price") > 0)
    above = (F.col("price") - F.col("avg_price")) / F.col("avg_price") * 100
    return (timed.join(means, ["symbol", "_minute"]).withColumn("above_pct", above).where(F.col("above_pct") > threshold)
            .select("partition", "offset", "symbol", F.timestamp_micros(F.col("_minute") * MINUTE_US).alias("window_start"),
                    "event_time", "price", "avg_price", "above_pct"))
