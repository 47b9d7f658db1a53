-- Rows of the raw table, every copy and replay included.
SELECT count(*) AS row_count FROM raw_ticks
