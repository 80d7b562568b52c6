-- Every raw listing row, duplicates and NULLs kept (DuckDB dialect).
SELECT id, ean, updated_at, batch_date FROM raw_listings
