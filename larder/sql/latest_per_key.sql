-- Newest raw listing per listing id; ties go to the later batch (DuckDB dialect).
SELECT id, ean, updated_at, batch_date, current_price FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, batch_date DESC NULLS LAST) AS rnk
    FROM raw_listings) WHERE rnk = 1
