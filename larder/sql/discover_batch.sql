-- Landed objects of 2024-02-07 under the landing prefix (DuckDB dialect).
SELECT DISTINCT path FROM landed_lines
WHERE starts_with(path, 'gs://grocery-landing-test/landing/')
  AND (regexp_extract(path, '([^/]*)$', 1) LIKE '%20240207.ndjson'
       OR regexp_extract(path, '([^/]+)/[^/]*$', 1) LIKE '%20240207.ndjson')
