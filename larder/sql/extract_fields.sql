-- The listing store struct as columns (DuckDB dialect).
SELECT id, store.code AS store_code, store.name AS store_name, store.url AS store_url, store.logo AS logo_url FROM raw_listings
