-- uses: _feed_pages_walked
-- Store records of each retail chain's scans; a failed page ends only that scan (DuckDB dialect).
WITH scan_chain AS (
    SELECT scan_id, min(chain) AS chain FROM feed_pages GROUP BY scan_id
), included AS (
    SELECT w.scan_id, w.page, c.chain, CAST(json_extract(w.body, '$.data') AS JSON[]) AS data
    FROM _feed_pages_walked w JOIN scan_chain c USING (scan_id)
    WHERE w.feed = 'stores' AND c.chain IN (SELECT code FROM chains) AND (w.cut IS NULL OR w.page < w.cut)
), recs AS (
    SELECT chain, scan_id, page, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data) AS rec FROM included
)
SELECT chain, scan_id, page, pos, CAST(json_extract(rec, '$.id') AS BIGINT) AS id, json_extract_string(rec, '$.name') AS name,
    json_extract_string(rec, '$.group') AS store_group, CAST(json_extract(rec, '$.position.lat') AS DOUBLE) AS lat,
    CAST(json_extract(rec, '$.position.lng') AS DOUBLE) AS lng
FROM recs
