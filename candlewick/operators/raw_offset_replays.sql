-- Messages landed more than once: copies, distinct landings, first and last landing.
SELECT kafka_partition, kafka_offset, count(*) AS copies,
       count(DISTINCT ingestion_timestamp) AS landings,
       min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM raw_ticks
GROUP BY kafka_partition, kafka_offset
HAVING count(*) > 1
