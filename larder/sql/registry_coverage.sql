-- uses: flatten_listings, flatten_registry
-- Per store code: listed barcodes and how many have a registry record (DuckDB dialect).
SELECT l.store.code AS store_code, count(*) AS products,
    count(*) FILTER (WHERE l.ean IN (SELECT ean FROM flatten_registry WHERE ean IS NOT NULL)) AS with_registry,
    round(count(*) FILTER (WHERE l.ean IN (SELECT ean FROM flatten_registry WHERE ean IS NOT NULL)) / count(*), 6) AS coverage
FROM flatten_listings l
GROUP BY l.store.code
