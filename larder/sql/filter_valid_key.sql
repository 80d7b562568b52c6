-- Listing rows with a usable barcode (DuckDB dialect).
SELECT id, ean, updated_at, batch_date FROM raw_listings WHERE ean IS NOT NULL AND ean <> ''
