-- uses: merge_products
-- Merged rows whose category id occurs more than once (DuckDB dialect).
SELECT ean, category_id FROM merge_products
WHERE category_id IN (SELECT category_id FROM merge_products GROUP BY category_id HAVING count(*) > 1)
