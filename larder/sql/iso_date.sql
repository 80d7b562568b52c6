-- Every product record's created_at text and its own calendar date (DuckDB dialect).
WITH recs AS (
    SELECT scan_id, page, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data) AS rec
    FROM (SELECT scan_id, page, CAST(json_extract(body, '$.data') AS JSON[]) AS data
          FROM feed_pages WHERE feed = 'products' AND json_valid(body))
)
SELECT scan_id, page, pos, json_extract_string(rec, '$.created_at') AS created_at_text,
    CASE WHEN regexp_matches(substr(json_extract_string(rec, '$.created_at'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN try_cast(substr(json_extract_string(rec, '$.created_at'), 1, 10) AS DATE) END AS created_date
FROM recs
