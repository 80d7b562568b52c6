-- Rows per batch date after appending the 2024-02-07 batch again (DuckDB dialect).
SELECT batch_date, count(*) * CASE WHEN batch_date = DATE '2024-02-07' THEN 2 ELSE 1 END AS row_count
FROM raw_listings GROUP BY batch_date
