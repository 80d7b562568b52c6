-- uses: flatten_listings, flatten_registry
-- Latest listing per barcode left-joined to the latest registry record (DuckDB dialect).
SELECT l.ean, l.product_id, r.updated_at AS registry_updated_at, r.ean IS NOT NULL AS matched
FROM flatten_listings l LEFT JOIN flatten_registry r ON l.ean = r.ean
