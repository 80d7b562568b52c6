-- Distinct location numbers per registry vendor name (DuckDB dialect).
SELECT "firmaNavn", coalesce(list_sort(list_distinct(list(gln) FILTER (WHERE gln IS NOT NULL))), []) AS glns
FROM raw_registry GROUP BY "firmaNavn"
