-- Each landed .ndjson object's table, schema and key column (DuckDB dialect).
WITH named AS (
    SELECT DISTINCT path,
        CASE WHEN regexp_extract(path, '([^/]*)$', 1) NOT LIKE '%.ndjson'
                  AND regexp_extract(path, '([^/]+)/[^/]*$', 1) LIKE '%.ndjson'
             THEN regexp_extract(path, '([^/]+)/[^/]*$', 1) ELSE regexp_extract(path, '([^/]*)$', 1) END AS name
    FROM landed_lines
), routed AS (
    SELECT path, name,
        CASE WHEN contains(name, 'kassal_product') THEN 'listings'
             WHEN contains(name, 'kassal_store') THEN 'stores'
             WHEN contains(name, 'vda_product') THEN 'registry' END AS schema
    FROM named WHERE name LIKE '%.ndjson'
)
SELECT path, regexp_replace(regexp_replace(name, '\.ndjson$', ''), '_[0-9]{8}$', '') AS table_name, schema,
    CASE schema WHEN 'listings' THEN 'id' WHEN 'stores' THEN 'id' WHEN 'registry' THEN 'gtin' END AS key_column
FROM routed
