-- Each listing's category array as compact JSON (DuckDB dialect).
SELECT id, coalesce(to_json(category), '[]') AS category_json FROM raw_listings
