-- uses: merge_products
-- Category ids of every merged product (DuckDB dialect).
WITH ranked AS (
    SELECT category_id, listing_category, registry_category,
        count(*) OVER (PARTITION BY category_id) AS products,
        row_number() OVER (PARTITION BY category_id
                           ORDER BY CAST(to_json(listing_category) AS BLOB), registry_category NULLS FIRST) AS rnk
    FROM merge_products
)
SELECT category_id, listing_category, registry_category FROM ranked WHERE rnk = 1 
