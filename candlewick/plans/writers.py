"""Steps that write tables: gated candles, the quarantine split, raw appends, and messages to a topic.

Writes go to folders the caller names; nothing is deleted. Appends add new
files next to the existing ones, so earlier files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.operators import candles as C, quality as Q
from candlewick.operators.messages import raw_rows
from candlewick.sources.streams import kafka_messages, kafka_sink_options


def write_gated_candles(raw: DataFrame, listed: DataFrame, out_dir: str) -> int:
    """Run the gate on a raw table; on pass write its minute candles to ``out_dir``.

    Returns the exit status: 0 when the gate passed and candles were written,
    1 when it failed and nothing was written.
    """
    status = Q.gate_exit_status(Q.summarize(Q.check_results(raw, listed)))
    if status == 0:
        C.candles(C.ticks_from_raw(raw)).write.mode("errorifexists").parquet(out_dir)
    return status


def write_quarantine_split(raw: DataFrame, listed: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Append clean raw rows and quarantined rows (with reasons) to their own tables."""
    clean, quarantined = Q.split_quarantine(raw, listed)
    clean.write.mode("append").parquet(clean_dir)
    quarantined.write.mode("append").parquet(quarantine_dir)


def append_raw(messages: DataFrame, raw_dir: str, fmt: str = "parquet") -> None:
    """Append topic messages as rows of the raw table at ``raw_dir``."""
    raw_rows(messages).write.format(fmt).mode("append").save(raw_dir)


def publish_to_topic(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish keyed messages to a topic in one batch (needs the spark-sql-kafka connector)."""
    kafka_messages(messages).write.format("kafka").options(**kafka_sink_options(brokers, topic)).save()
