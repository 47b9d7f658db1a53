-- Ingest latency per symbol in milliseconds from the tick's event time to its
-- first landing (earliest ingestion of the message).
WITH msgs AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY ingestion_timestamp) AS copy_rank
    FROM raw_ticks
  ) WHERE copy_rank = 1
),
parts AS (
  SELECT *,
    regexp_full_match(coalesce(source_timestamp, ''),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') AS shaped,
    regexp_matches(coalesce(source_timestamp, ''), '[+-][0-9]{2}:[0-9]{2}$') AND length(source_timestamp) >= 25 AS has_offset
  FROM msgs
),
timed AS (
  SELECT *,
    CASE WHEN shaped AND CAST(substr(source_timestamp, 18, 2) AS INT) <= 59
      AND (NOT has_offset OR (CAST(substr(source_timestamp, -2, 2) AS INT) <= 59
           AND CAST(substr(source_timestamp, -5, 2) AS INT) * 60 + CAST(substr(source_timestamp, -2, 2) AS INT) < 1440))
    THEN epoch_us(try_strptime(substr(source_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S'))
      + CASE WHEN substr(source_timestamp, 20, 1) = '.'
             THEN CAST(rpad(regexp_extract(source_timestamp, '\.([0-9]+)', 1), 6, '0') AS BIGINT) ELSE 0 END
      - CASE WHEN has_offset
             THEN (CASE WHEN substr(source_timestamp, -6, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(source_timestamp, -5, 2) AS BIGINT) * 60 + CAST(substr(source_timestamp, -2, 2) AS BIGINT)) * 60000000
             ELSE 0 END
    END AS event_us
  FROM parts
),
lat AS (
  SELECT symbol, epoch_us(ingestion_timestamp) - event_us AS lat_us
  FROM timed WHERE symbol IS NOT NULL AND event_us IS NOT NULL
)
SELECT symbol, count(*) AS ticks,
       min(lat_us) / 1000.0 AS min_latency_ms,
       CAST(sum(lat_us) AS DOUBLE) / count(*) / 1000.0 AS avg_latency_ms,
       max(lat_us) / 1000.0 AS max_latency_ms
FROM lat GROUP BY symbol
