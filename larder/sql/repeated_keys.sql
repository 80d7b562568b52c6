-- uses: merge_products
-- Category ids carried by more than one merged product (DuckDB dialect).
SELECT category_id, count(*) AS products FROM merge_products GROUP BY category_id HAVING count(*) > 1
