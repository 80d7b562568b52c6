-- uses: route_files
-- Landed .ndjson objects that match no table, with their line counts (DuckDB dialect).
SELECT r.path, r.table_name, (SELECT count(*) FROM landed_lines l WHERE l.path = r.path) AS lines
FROM route_files r WHERE r.schema IS NULL
