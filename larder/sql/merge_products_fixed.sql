-- uses: flatten_listings, flatten_registry
-- The merged record with registry nutrition for empty listings, no NULL wipe-out of the
-- category key and whole-word vendor suffixes (DuckDB dialect).
WITH joined AS (
    SELECT l.product_id, l.ean, coalesce(l.product_name, r.product_name) AS product_name,
        regexp_replace(upper(coalesce(r.vendor_name, l.vendor_name)),
                       '(^|[ \t\n\f\r]+)(A/S|AS|AS\.|AB|SA|SA\.|AS \(STABBURET\)|STORHUSHOLDNING\.|HOLDING)[ \t\n\f\r]*\z', '') AS vendor_name,
        CASE WHEN l.nutrition IS NULL OR len(l.nutrition) = 0 THEN coalesce(r.nutrition, []) ELSE l.nutrition END AS nutrition,
        l.category AS listing_category, r.category AS registry_category
    FROM flatten_listings l LEFT JOIN flatten_registry r ON l.ean = r.ean
)
SELECT product_id, ean, product_name, vendor_name, nutrition, listing_category, registry_category,
    md5(to_json(listing_category) || coalesce(registry_category, '')) AS category_id,
    coalesce(md5(vendor_name), '00000000-0000-0000-0000-000000000000') AS vendor_id,
    substr(md5(ean), 1, 8) || '-' || substr(md5(ean), 9, 4) || '-' || substr(md5(ean), 13, 4) || '-'
        || substr(md5(ean), 17, 4) || '-' || substr(md5(ean), 21, 12) AS price_id
FROM joined
