-- UUID-shaped MD5 of each distinct listed barcode (DuckDB dialect).
SELECT ean, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS row_id
FROM (SELECT DISTINCT ean, md5(ean) AS h FROM raw_listings WHERE ean IS NOT NULL AND ean <> '')
