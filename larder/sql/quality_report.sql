-- uses: flatten_listings, flatten_registry, merge_products, dim_category, dim_vendor, dim_price, dim_store, fact_product
-- The 23 declared checks as failure counts (DuckDB dialect).
SELECT 'flatten_listings' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM flatten_listings
UNION ALL SELECT 'flatten_listings', 'ean', 'not_null', count(*) FILTER (WHERE ean IS NULL) FROM flatten_listings
UNION ALL SELECT 'flatten_listings', 'product_id', 'unique', count(*) FROM (SELECT product_id FROM flatten_listings WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'flatten_registry', 'ean', 'not_null', count(*) FILTER (WHERE ean IS NULL) FROM flatten_registry
UNION ALL SELECT 'merge_products', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM merge_products
UNION ALL SELECT 'merge_products', 'ean', 'not_null', count(*) FILTER (WHERE ean IS NULL) FROM merge_products
UNION ALL SELECT 'merge_products', 'product_id', 'unique', count(*) FROM (SELECT product_id FROM merge_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_category', 'category_id', 'not_null', count(*) FILTER (WHERE category_id IS NULL) FROM dim_category
UNION ALL SELECT 'dim_category', 'category_id', 'unique', count(*) FROM (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_vendor', 'vendor_id', 'not_null', count(*) FILTER (WHERE vendor_id IS NULL) FROM dim_vendor
UNION ALL SELECT 'dim_vendor', 'vendor_id', 'unique', count(*) FROM (SELECT vendor_id FROM dim_vendor WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_price', 'price_id', 'not_null', count(*) FILTER (WHERE price_id IS NULL) FROM dim_price
UNION ALL SELECT 'dim_price', 'price_id', 'unique', count(*) FROM (SELECT price_id FROM dim_price WHERE price_id IS NOT NULL GROUP BY price_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_product', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM fact_product
UNION ALL SELECT 'fact_product', 'ean', 'not_null', count(*) FILTER (WHERE ean IS NULL) FROM fact_product
UNION ALL SELECT 'fact_product', 'category_id', 'not_null', count(*) FILTER (WHERE category_id IS NULL) FROM fact_product
UNION ALL SELECT 'fact_product', 'vendor_id', 'not_null', count(*) FILTER (WHERE vendor_id IS NULL) FROM fact_product
UNION ALL SELECT 'fact_product', 'price_id', 'not_null', count(*) FILTER (WHERE price_id IS NULL) FROM fact_product
UNION ALL SELECT 'fact_product', 'product_id', 'unique', count(*) FROM (SELECT product_id FROM fact_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_product', 'category_id', 'relationships', count(*) FROM fact_product WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL)
UNION ALL SELECT 'fact_product', 'vendor_id', 'relationships', count(*) FROM fact_product WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM dim_vendor WHERE vendor_id IS NOT NULL)
UNION ALL SELECT 'fact_product', 'price_id', 'relationships', count(*) FROM fact_product WHERE price_id IS NOT NULL AND price_id NOT IN (SELECT price_id FROM dim_price WHERE price_id IS NOT NULL)
UNION ALL SELECT 'fact_product', 'store_code', 'relationships', count(*) FROM fact_product WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM dim_store WHERE store_code IS NOT NULL)
