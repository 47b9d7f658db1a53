"""The quality gate on every micro-batch of the ingest stream.

Each batch's raw rows are checked with the suite before they are written.
A passing batch is appended to the raw table; a failing batch writes nothing
to the table, records its summary, and stops the stream by raising
:class:`~candlewick.operators.quality.QualityGateFailed`. Batch-scoped
checks (uniqueness, row count) see one micro-batch, not the whole table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F

from candlewick.operators.messages import raw_rows
from candlewick.operators.quality import QualityGateFailed, check_results, summarize


class GatedIngest:
    """``foreachBatch`` handler: check, record the summary, write or stop."""

    def __init__(self, table_dir: str, summary_dir: str, allowed_symbols: DataFrame | None = None):
        self.table_dir = table_dir.rstrip("/")
        self.summary_dir = summary_dir.rstrip("/")
        self.allowed_symbols = allowed_symbols

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # One fixed landing time per batch, so recomputing a lost block cannot change it.
        landed_at = datetime.now(timezone.utc)
        rows = raw_rows(batch, ingestion=F.lit(landed_at)).cache()
        try:
            summary = summarize(check_results(rows, self.allowed_symbols)).withColumn(
                "batch_id", F.lit(batch_id).cast("long"))
            row = summary.first()
            batch.sparkSession.createDataFrame([row], summary.schema).write.mode("overwrite").parquet(f"{self.summary_dir}/batch={batch_id}")
            result = row.asDict()
            if not result["overall_pass"]:
                raise QualityGateFailed(result)
            rows.write.mode("overwrite").parquet(f"{self.table_dir}/batch={batch_id}")
        finally:
            rows.unpersist()
