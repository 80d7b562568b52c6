-- Distinct store quadruples of the raw listings (DuckDB dialect).
SELECT DISTINCT store.code AS store_code, store.name AS store_name, store.url AS store_url, store.logo AS logo_url FROM raw_listings
