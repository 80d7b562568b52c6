-- uses: dim_category_all
-- One row per category id of the merged table (DuckDB dialect).
SELECT * FROM dim_category_all
