-- uses: flatten_listings
-- The latest-listing table read back by name (DuckDB dialect).
SELECT product_id, ean, updated_at FROM flatten_listings
