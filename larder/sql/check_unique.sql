-- uses: flatten_listings
-- Listing ids held more than once by the latest-per-barcode table (DuckDB dialect).
SELECT product_id, count(*) AS occurrences FROM flatten_listings WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
