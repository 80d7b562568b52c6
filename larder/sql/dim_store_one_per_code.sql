-- uses: dim_store
-- One store row per code, the smallest (name, url, logo) with NULLs first (DuckDB dialect).
SELECT store_code, store_name, store_url, logo_url FROM (
    SELECT *, row_number() OVER (PARTITION BY store_code
        ORDER BY store_name NULLS FIRST, store_url NULLS FIRST, logo_url NULLS FIRST) AS rnk
    FROM dim_store) WHERE rnk = 1
