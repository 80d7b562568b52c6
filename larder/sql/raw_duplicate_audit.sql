-- Raw listing rows stored more than once (DuckDB dialect).
SELECT id, ean, updated_at, batch_date, n AS copies FROM (SELECT *, count(*) AS n FROM raw_listings GROUP BY ALL) WHERE n > 1
