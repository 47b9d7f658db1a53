"""The live price table: the newest price of each symbol, kept up to date from the tick stream.

Newest means the largest event time; of ticks with the same one, the first by arrival. That order decides
alone, so late ticks set nothing back, repeated messages change nothing, and it makes no difference how the
stream is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.payload import arrival_key
from candlewick.operators.messages import usable_tick, with_event_time, with_tick
from candlewick.streaming.ingest import DEFAULT_TRIGGER

PRICE_COLUMNS = ["symbol", "price", "volume", "event_time", "partition", "offset"]


def newest(ticks: DataFrame) -> DataFrame:
    """One row per symbol. A map-side aggregation leaves one row per symbol and task to shuffle."""
    row = F.struct(*PRICE_COLUMNS[1:], "arrival")
    return (ticks.groupBy("symbol").agg(F.max_by(row, F.struct(F.col("event_time"), -F.col("arrival"))).alias("newest"))
            .select("symbol", "newest.*"))


class PriceTable:
    """``foreachBatch`` handler that writes a new version of the table at ``path`` after each micro-batch.

    Version n merges batch n into the version before, so a replayed batch writes the same rows again. A
    version has one row per symbol and is a single file, which appears at once when it is complete.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def version(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest version, or the latest before version ``before``; None if there is none."""
        try:
            table = spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        versions = table if before is None else table.where(F.col("version") < before)
        number = versions.agg(F.max("version")).first()[0]
        return None if number is None else spark.read.parquet(f"{self.path}/version={number}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        timed = with_event_time(with_tick(batch)).where(usable_tick(F.col("symbol"), F.col("price"), F.col("volume")))
        rows = newest(timed.withColumn("arrival", arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset"))))
        before = self.version(batch.sparkSession, batch_id)
        if before is not None:
            rows = newest(rows.unionByName(before))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")


def start_price_table(messages: DataFrame, path: str, checkpoint: str, *, available_now: bool = False,
                      trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Start the stream that keeps the price table at ``path``."""
    writer = messages.writeStream.foreachBatch(PriceTable(path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def price_table(spark: SparkSession, path: str) -> DataFrame:
    """The current prices: symbol, price, volume, event_time, partition and offset of each symbol's newest tick."""
    return PriceTable(path).version(spark).select(*PRICE_COLUMNS)
