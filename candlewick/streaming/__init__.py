"""Structured Streaming jobs: raw ingest, candle stream, deduplicating
consumer, publishing, and the per-batch quality gate. Each job is the batch
operator wired to a streaming source, a checkpoint and a sink."""
