"""Joins against small lookup tables, broadcast only behind a size check.

A lookup side (the instrument list, a set of allowed symbols) is measured
first. Within ``max_rows`` and ``max_bytes`` it is broadcast, so the large side
is never shuffled and a hot key on it cannot skew a task. Above either bound the
join is left to Spark's planner (sort-merge, with adaptive skew-join splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def join_small(large: DataFrame, small: DataFrame, on: Column | list[str] | str, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when it has at
    most ``max_rows`` rows and its values take at most ``max_bytes`` as text (one
    aggregation over the small side)."""
    rows, taken = small.select(F.struct("*").cast("string").alias("row")).agg(F.count("*"), F.sum(F.octet_length("row"))).first()
    if rows <= max_rows and (taken or 0) <= max_bytes:
        small = F.broadcast(small)
    return large.join(small, on, how)
