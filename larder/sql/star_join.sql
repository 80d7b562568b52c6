-- uses: fact_product
-- Facts and distinct products per store code (DuckDB dialect).
SELECT store_code, count(*) AS facts, count(DISTINCT product_id) AS products FROM fact_product GROUP BY store_code
