-- uses: flatten_listings, flatten_registry
-- One merged record per listed barcode (DuckDB dialect).
WITH joined AS (
    SELECT l.*, 
        r.product_name AS r_product_name, r.ingredients AS r_ingredients, r.vendor_name AS r_vendor_name,
        r.image_url AS r_image_url, r.allergens AS r_allergens, r.nutrition AS r_nutrition,
        r.category AS r_category, r.gln AS r_gln, r.production_country AS r_production_country,
        r.min_temp AS r_min_temp, r.max_temp AS r_max_temp, r.product_weight AS r_product_weight,
        r.weight_unit AS r_weight_unit,
        regexp_replace(upper(coalesce(r.vendor_name, l.vendor_name)),
                       '[ \t\n\f\r]*(A/S|AS|AS\.|AB|SA|SA\.|AS \(STABBURET\)|STORHUSHOLDNING\.|HOLDING)[ \t\n\f\r]*\z', '') AS clean_vendor
    FROM flatten_listings l LEFT JOIN flatten_registry r ON l.ean = r.ean
)
SELECT
    product_id, ean,
    coalesce(product_name, r_product_name) AS product_name,
    coalesce(ingredients, r_ingredients) AS ingredients,
    clean_vendor AS vendor_name,
    image_url AS listing_image_url, r_image_url AS registry_image_url,
    created_at, updated_at,
    coalesce(allergens, r_allergens) AS allergens,
    CASE WHEN nutrition IS NOT NULL THEN nutrition ELSE r_nutrition END AS nutrition,
    category AS listing_category, r_category AS registry_category,
    price_history, current_price, current_unit_price, brand, store,
    CASE WHEN product_weight IS NOT NULL AND weight_unit IS NOT NULL
         THEN {'product_weight': product_weight, 'weight_unit': weight_unit}
         ELSE {'product_weight': r_product_weight, 'weight_unit': r_weight_unit} END AS weight_struct,
    r_gln AS gln, r_production_country AS production_country, r_min_temp AS min_temp, r_max_temp AS max_temp,
    coalesce(md5(to_json(category) || r_category), '00000000-0000-0000-0000-000000000000') AS category_id,
    coalesce(md5(clean_vendor), '00000000-0000-0000-0000-000000000000') AS vendor_id,
    substr(md5(ean), 1, 8) || '-' || substr(md5(ean), 9, 4) || '-' || substr(md5(ean), 13, 4) || '-'
        || substr(md5(ean), 17, 4) || '-' || substr(md5(ean), 21, 12) AS price_id
FROM joined
