-- The repeatable ten-row preview of the raw table (DuckDB).
SELECT * FROM raw_ticks
ORDER BY kafka_partition NULLS FIRST, kafka_offset NULLS FIRST, ingestion_timestamp NULLS FIRST,
         symbol NULLS FIRST, price NULLS FIRST, volume NULLS FIRST, source_timestamp NULLS FIRST,
         event_id NULLS FIRST
LIMIT 10
