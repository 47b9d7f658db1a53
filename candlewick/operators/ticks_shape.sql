-- Trade prints shaped as tick records: one row per print_id, price rounded to
-- 2 decimals by the exact binary value (ties to even), ISO-8601 UTC time text
-- (fraction only when the microseconds are not zero), id = symbol-epoch micros.
WITH p AS (
  SELECT DISTINCT print_id, symbol, trade_time, price, size FROM trade_prints
),
s AS (
  SELECT *, price * 100.0 AS pp, (price * 134217729.0) - ((price * 134217729.0) - price) AS hi FROM p
),
e AS (
  SELECT *, (hi * 100.0 - pp) + (price - hi) * 100.0 AS err FROM s
)
SELECT print_id, symbol,
  CASE WHEN price IS NULL OR isnan(price) OR isinf(price) OR abs(price) >= 562949953421312.0 THEN price
       WHEN pp - floor(pp) = 0.5 AND err > 0 THEN (floor(pp) + 1) / 100.0
       WHEN pp - floor(pp) = 0.5 AND err < 0 THEN floor(pp) / 100.0
       ELSE round_even(pp, 0) / 100.0 END AS price,
  size AS volume,
  CASE WHEN trade_time IS NOT NULL THEN
    strftime(make_timestamp(epoch_us(trade_time)), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(trade_time) % 1000000 <> 0
            THEN '.' || lpad(CAST(((epoch_us(trade_time) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
    || '+00:00' END AS "timestamp",
  symbol || '-' || CAST(epoch_us(trade_time) AS VARCHAR) AS event_id
FROM e
