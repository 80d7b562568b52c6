-- uses: flatten_listings, flatten_registry
-- Weight and unit as a pair from whichever source has both, listing first (DuckDB dialect).
SELECT l.ean,
    CASE WHEN l.product_weight IS NOT NULL AND l.weight_unit IS NOT NULL THEN l.product_weight ELSE r.product_weight END AS product_weight,
    CASE WHEN l.product_weight IS NOT NULL AND l.weight_unit IS NOT NULL THEN l.weight_unit ELSE r.weight_unit END AS weight_unit
FROM flatten_listings l LEFT JOIN flatten_registry r ON l.ean = r.ean
