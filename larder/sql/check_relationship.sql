-- uses: fact_product, dim_category, dim_vendor, dim_price, dim_store
-- Fact rows whose foreign key has no dimension row, per relation and key (DuckDB dialect).
SELECT 'category' AS relation, category_id AS key_value, count(*) AS rows FROM fact_product
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL) GROUP BY category_id
UNION ALL
SELECT 'vendor', vendor_id, count(*) FROM fact_product
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM dim_vendor WHERE vendor_id IS NOT NULL) GROUP BY vendor_id
UNION ALL
SELECT 'price', price_id, count(*) FROM fact_product
WHERE price_id IS NOT NULL AND price_id NOT IN (SELECT price_id FROM dim_price WHERE price_id IS NOT NULL) GROUP BY price_id
UNION ALL
SELECT 'store', store_code, count(*) FROM fact_product
WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM dim_store WHERE store_code IS NOT NULL) GROUP BY store_code
