"""candlewick: market tick pipelines on Spark.

Keyed JSON tick messages are decoded, parsed and landed in an append-only raw
table, deduplicated by event id, aggregated into event-time OHLCV candles with
spread alerts, and checked by a data-quality suite that gates downstream work.
Every operator is a ``DataFrame -> DataFrame`` function that works on batch
tables and on streams alike; I/O lives at the edges (``sources``,
``streaming``), and ``plans.jobs`` wires whole jobs over a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "schemas"]
