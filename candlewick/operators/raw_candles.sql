-- Candles of fixed width {window_us} microseconds per symbol from the raw table,
-- as an independent statement of what the candle operators compute (DuckDB).
-- Rows repeating (kafka_partition, kafka_offset) are one message: the earliest
-- ingestion stands. Usable ticks have symbol, volume, a finite price and a
-- readable ISO-8601 source_timestamp. Open and close follow arrival order
-- (ingestion_timestamp, kafka_partition, kafka_offset). Averages and spreads are
-- rounded to 2 decimals by the exact binary value, ties to even.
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
ticks AS (
  SELECT symbol, price, volume, event_us, ingestion_timestamp, kafka_partition, kafka_offset,
         event_us - (((event_us % {window_us}) + {window_us}) % {window_us}) AS start_us
  FROM timed
  WHERE symbol IS NOT NULL AND volume IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND NOT isinf(price) AND event_us IS NOT NULL
),
agg AS (
  SELECT symbol, start_us,
    first(price ORDER BY ingestion_timestamp, kafka_partition, kafka_offset) AS open,
    max(price) AS high, min(price) AS low,
    first(price ORDER BY ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS close,
    CAST(sum(CAST(volume AS BIGINT)) AS BIGINT) AS volume, count(*) AS tick_count,
    CAST(sum(CAST(price AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS mean_price
  FROM ticks GROUP BY symbol, start_us
),
raw_values AS (
  SELECT *, mean_price AS a, CASE WHEN low > 0 THEN (high - low) / low * 100.0 END AS s FROM agg
),
split AS (
  SELECT *, a * 100.0 AS a_p, (a * 134217729.0) - ((a * 134217729.0) - a) AS a_hi,
            s * 100.0 AS s_p, (s * 134217729.0) - ((s * 134217729.0) - s) AS s_hi
  FROM raw_values
),
err AS (
  SELECT *, (a_hi * 100.0 - a_p) + (a - a_hi) * 100.0 AS a_e, (s_hi * 100.0 - s_p) + (s - s_hi) * 100.0 AS s_e
  FROM split
),
rounded AS (
  SELECT *,
    CASE WHEN a_p - floor(a_p) = 0.5 AND a_e > 0 THEN floor(a_p) + 1
         WHEN a_p - floor(a_p) = 0.5 AND a_e < 0 THEN floor(a_p)
         ELSE round_even(a_p, 0) END / 100.0 AS avg_price,
    CASE WHEN s IS NULL THEN 0.0
         WHEN s_p - floor(s_p) = 0.5 AND s_e > 0 THEN (floor(s_p) + 1) / 100.0
         WHEN s_p - floor(s_p) = 0.5 AND s_e < 0 THEN floor(s_p) / 100.0
         ELSE round_even(s_p, 0) / 100.0 END AS spread_pct
  FROM err
)
SELECT symbol,
  make_timestamp(start_us) AS window_start,
  make_timestamp(start_us + {window_us}) AS window_end,
  strftime(make_timestamp(start_us), '%H:%M:%S') || '-' || strftime(make_timestamp(start_us + {window_us}), '%H:%M:%S') AS "window",
  open, high, low, close, avg_price, volume, tick_count, spread_pct, spread_pct > 3.0 AS alert
FROM rounded
