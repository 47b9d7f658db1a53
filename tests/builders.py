"""Small input tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import ENVELOPE, RAW

BASE = datetime(2024, 1, 1, 9, 30, tzinfo=timezone.utc)


def at(hh: int, mm: int, ss: float = 0.0) -> datetime:
    return datetime(2024, 1, 1, hh, mm, tzinfo=timezone.utc) + timedelta(seconds=ss)


def iso(ts: datetime) -> str:
    return ts.isoformat()


def micros(ts: datetime) -> int:
    return int(round(ts.timestamp() * 1_000_000))


def tick_payload(symbol, price, volume, ts: datetime, event_id=None) -> bytes:
    eid = event_id if event_id is not None else f"{symbol}-{micros(ts)}"
    return json.dumps({"symbol": symbol, "price": price, "volume": volume,
                       "timestamp": iso(ts), "event_id": eid}).encode()


def messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (partition, offset, broker_time, value_bytes[, key])."""
    out = []
    for r in rows:
        partition, offset, broker, value = r[:4]
        key = r[4] if len(r) > 4 else None
        out.append((key, value, "mkt.ticks", partition, offset, broker, 1))
    return spark.createDataFrame(out, ENVELOPE)


def raw_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (symbol, price, volume, source_timestamp, event_id, partition, offset, ingestion)."""
    return spark.createDataFrame(rows, RAW)


def candle_fixture_raw(spark: SparkSession) -> DataFrame:
    """Eleven ticks on partition 0 whose offsets give arrival order."""
    ticks = [
        (0, "AAPL", at(9, 30, 5), 100.00, 100), (1, "AAPL", at(9, 30, 50), 103.00, 200),
        (2, "AAPL", at(9, 30, 20), 101.00, 300), (3, "AAPL", at(9, 31, 0), 200.00, 100),
        (4, "AAPL", at(9, 31, 59.999999), 206.02, 100), (5, "MSFT", at(9, 30, 10), 250.00, 100),
        (6, "MSFT", at(9, 30, 40), 257.51, 100), (7, "TSLA", at(9, 30, 1), 0.00, 100),
        (8, "TSLA", at(9, 30, 2), 5.00, 100), (9, "AMZN", at(9, 30, 30), 2.675, 100),
        (10, "GOOGL", at(9, 30, 30), 0.125, 100),
    ]
    ingest = at(9, 35)
    rows = [(s, p, v, iso(t), f"{s}-{micros(t)}", 0, o, ingest) for o, s, t, p, v in ticks]
    return raw_table(spark, rows)
