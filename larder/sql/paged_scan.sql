-- uses: _feed_pages_walked
-- Product records of every included page (DuckDB dialect).
WITH included AS (
    SELECT scan_id, page, CAST(json_extract(body, '$.data') AS JSON[]) AS data
    FROM _feed_pages_walked WHERE feed = 'products' AND (cut IS NULL OR page < cut)
), recs AS (
    SELECT scan_id, page, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data) AS rec FROM included
)
SELECT scan_id, page, pos, CAST(json_extract(rec, '$.id') AS BIGINT) AS id, json_extract_string(rec, '$.ean') AS ean,
    json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.vendor') AS vendor,
    CAST(json_extract(rec, '$.current_price') AS DOUBLE) AS current_price,
    json_extract_string(rec, '$.store.code') AS store_code,
    try_cast(json_extract_string(rec, '$.created_at') AS TIMESTAMPTZ) AS created_at,
    try_cast(json_extract_string(rec, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
FROM recs
