-- Every raw row with the ordered reasons it is quarantined (DuckDB); empty when clean.
SELECT kafka_partition, kafka_offset, ingestion_timestamp,
  list_filter([
    CASE WHEN symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN price IS NULL OR isnan(price) THEN 'price_null' END,
    CASE WHEN volume IS NULL THEN 'volume_null' END,
    CASE WHEN event_id IS NULL THEN 'event_id_null' END,
    CASE WHEN price IS NOT NULL AND NOT isnan(price) AND NOT (price BETWEEN 1.0 AND 10000.0) THEN 'price_range' END,
    CASE WHEN volume IS NOT NULL AND NOT (volume BETWEEN 0 AND 1000000) THEN 'volume_range' END,
    CASE WHEN symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)
         THEN 'symbol_unknown' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM raw_ticks
