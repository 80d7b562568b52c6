-- Rows per batch date after replacing 2024-02-07 with its distinct rows (DuckDB dialect).
SELECT batch_date, count(*) AS row_count FROM raw_listings WHERE batch_date <> DATE '2024-02-07' GROUP BY batch_date
UNION ALL
SELECT batch_date, count(*) FROM (SELECT DISTINCT * FROM raw_listings WHERE batch_date = DATE '2024-02-07') GROUP BY batch_date
