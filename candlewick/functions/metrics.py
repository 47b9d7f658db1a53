"""Named row counters attached to a DataFrame with ``observe``.

The counts are reported to query listeners and, for streams, in every
micro-batch's progress (``observedMetrics``), e.g. how many payloads carried
no tick or how many event times fell back to the broker time. The observation
point also stops Catalyst from copying the expressions computed below it into
filters pushed down from above, which matters for the JSON parse and the
event-time parse: a pushed-down ``symbol IS NOT NULL`` would otherwise
re-evaluate the whole parse inside the filter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F


def observe_counts(df: DataFrame, label: str, **conditions: Column) -> DataFrame:
    """Attach counters ``rows`` and one ``count_if`` per keyword condition."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(F.coalesce(cond, F.lit(False))).alias(key) for key, cond in conditions.items()]
    return df.observe(name, *metrics)
