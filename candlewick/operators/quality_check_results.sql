-- The twenty-check quality suite over the raw table, one row per check
-- (DuckDB). Schema checks read the catalog; value checks count offending rows,
-- NaN counting as null for prices; the in-set check uses the instrument list.
WITH cols AS (
  SELECT column_name, upper(data_type) AS data_type FROM information_schema.columns WHERE table_name = 'raw_ticks'
),
required(position, column_name) AS (
  VALUES (1, 'symbol'), (2, 'price'), (3, 'volume'), (4, 'event_id'), (5, 'source_timestamp'),
         (6, 'ingestion_timestamp'), (7, 'kafka_partition'), (8, 'kafka_offset')
),
typed(position, column_name, family) AS (
  VALUES (13, 'symbol', 'str'), (14, 'price', 'float'), (15, 'volume', 'int')
),
stats AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE symbol IS NULL) AS symbol_null,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price_null,
         count(*) FILTER (WHERE volume IS NULL) AS volume_null,
         count(*) FILTER (WHERE event_id IS NULL) AS event_id_null,
         count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND NOT (price BETWEEN 1.0 AND 10000.0)) AS price_out,
         count(*) FILTER (WHERE volume IS NOT NULL AND NOT (volume BETWEEN 0 AND 1000000)) AS volume_out,
         count(*) FILTER (WHERE symbol IS NOT NULL
                          AND symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)) AS unlisted
  FROM raw_ticks
),
repeated AS (
  SELECT coalesce(sum(c), 0) AS dup FROM (
    SELECT count(*) AS c FROM raw_ticks WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
)
SELECT r.position, 'expect_column_to_exist' AS expectation_type, r.column_name,
       c.column_name IS NOT NULL AS success, CAST(NULL AS BIGINT) AS unexpected_count
FROM required r LEFT JOIN cols c ON c.column_name = r.column_name
UNION ALL
SELECT position, 'expect_column_values_to_not_be_null', column_name, cnt = 0, cnt FROM (
  SELECT 9 AS position, 'symbol' AS column_name, symbol_null AS cnt FROM stats
  UNION ALL SELECT 10, 'price', price_null FROM stats
  UNION ALL SELECT 11, 'volume', volume_null FROM stats
  UNION ALL SELECT 12, 'event_id', event_id_null FROM stats)
UNION ALL
SELECT t.position, 'expect_column_values_to_be_of_type', t.column_name,
       coalesce(CASE t.family
         WHEN 'str' THEN c.data_type = 'VARCHAR'
         WHEN 'float' THEN c.data_type IN ('DOUBLE', 'FLOAT', 'REAL')
         ELSE c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') END, false),
       CAST(NULL AS BIGINT)
FROM typed t LEFT JOIN cols c ON c.column_name = t.column_name
UNION ALL
SELECT 16, 'expect_column_values_to_be_between', 'price', price_out = 0, price_out FROM stats
UNION ALL
SELECT 17, 'expect_column_values_to_be_between', 'volume', volume_out = 0, volume_out FROM stats
UNION ALL
SELECT 18, 'expect_column_values_to_be_in_set', 'symbol', unlisted = 0, unlisted FROM stats
UNION ALL
SELECT 19, 'expect_column_values_to_be_unique', 'event_id', dup = 0, CAST(dup AS BIGINT) FROM repeated
UNION ALL
SELECT 20, 'expect_table_row_count_to_be_between', NULL, n BETWEEN 1 AND 10000000, CAST(NULL AS BIGINT) FROM stats
