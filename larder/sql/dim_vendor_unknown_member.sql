-- uses: dim_vendor
-- The vendor dimension with an unknown member for the sentinel id (DuckDB dialect).
SELECT * FROM dim_vendor
UNION ALL
SELECT '00000000-0000-0000-0000-000000000000', CAST(NULL AS VARCHAR), CAST([] AS BIGINT[])
WHERE NOT EXISTS (SELECT 1 FROM dim_vendor WHERE vendor_id = '00000000-0000-0000-0000-000000000000')
