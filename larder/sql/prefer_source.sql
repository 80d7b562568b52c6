-- uses: flatten_listings, flatten_registry
-- Field priorities per listed barcode (DuckDB dialect).
SELECT l.ean, coalesce(l.product_name, r.product_name) AS product_name,
    coalesce(l.ingredients, r.ingredients) AS ingredients, coalesce(l.allergens, r.allergens) AS allergens,
    coalesce(r.vendor_name, l.vendor_name) AS vendor_raw
FROM flatten_listings l LEFT JOIN flatten_registry r ON l.ean = r.ean
