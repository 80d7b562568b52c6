-- The 100 most recently updated raw listings, ranked (DuckDB dialect).
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST, ean NULLS FIRST, name NULLS FIRST) AS INTEGER) AS rank,
    id, ean, name, updated_at
FROM raw_listings
ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST, ean NULLS FIRST, name NULLS FIRST
LIMIT 100
