import os
import time

from pyspark.sql import functions as F
from candlewick.operators.messages import raw_rows
from candlewick.schemas import ENVELOPE
from tests.builders import at, messages, tick_payload


def _write(df, path):
    """Write one drop of input files; the file source reads partition-style folders."""
    df.coalesce(1).write.mode("append").parquet(path)
    time.sleep(0.05)


def _msgs(spark, specs):
    """specs: (offset, broker time, symbol, event time, price[, event id])."""
    rows = []
    for s in specs:
        off, broker, sym, ev, price = s[:5]
        eid = s[5] if len(s) > 5 else None
        rows.append((0, off, broker, tick_payload(sym, price, 1, ev, eid)))
    return messages(spark, rows)


def test_id_after_the_clock_was_set_back_is_not_new(spark, scratch_dir):
    from candlewick.streaming.dedup import FirstArrivalConsumer

    first = "struct<partition: int, offset: long, symbol: string, price: double, volume: int, timestamp: string>"
    seen = spark.createDataFrame(
        [("new", at(9, 30), at(9, 30)), ("old", at(9, 30), at(9, 31))], "event_id string, first_seen timestamp, last_seen timestamp")
    FirstArrivalConsumer(scratch_dir)(seen.withColumn("first", F.lit(None).cast(first)), 7)
    assert [r.event_id for r in spark.read.parquet(f"{scratch_dir}/batch_id=7").collect()] == ["new"]


def test_envelope_schema_is_declared(spark):
    assert [f.name for f in ENVELOPE.fields] == [
        "key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]
