-- Non-empty lines of landed .ndjson objects (DuckDB dialect).
SELECT path, line_no, value FROM landed_lines
WHERE value <> ''
  AND (regexp_extract(path, '([^/]*)$', 1) LIKE '%.ndjson' OR regexp_extract(path, '([^/]+)/[^/]*$', 1) LIKE '%.ndjson')
