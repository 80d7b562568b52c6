-- Distinct listing barcodes read as integers (DuckDB dialect).
SELECT DISTINCT CAST(trim(ean, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS gtin_key
FROM raw_listings
WHERE regexp_matches(trim(ean, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+$')
