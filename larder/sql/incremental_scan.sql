-- uses: paged_scan
-- Recent records of each scan, up to the first one dated before the cutoff (DuckDB dialect).
WITH firsts AS (
    SELECT scan_id, CAST(timezone('UTC', min(fetched_at)) AS DATE) - 5 AS cutoff FROM feed_pages WHERE page = 1 GROUP BY scan_id
), dated AS (
    SELECT r.scan_id, r.page, r.pos, r.id, r.ean, r.created_at, f.cutoff,
        CASE WHEN regexp_matches(substr(t.text, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN try_cast(substr(t.text, 1, 10) AS DATE) END AS created_date
    FROM paged_scan r
    JOIN (SELECT scan_id, page, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos,
                 json_extract_string(unnest(data), '$.created_at') AS text
          FROM (SELECT scan_id, page, CAST(json_extract(body, '$.data') AS JSON[]) AS data
                FROM feed_pages WHERE feed = 'products' AND json_valid(body))) t USING (scan_id, page, pos)
    LEFT JOIN firsts f USING (scan_id)
), stops AS (
    SELECT scan_id, min([page, pos]) AS stop FROM dated
    WHERE created_date IS NULL OR cutoff IS NULL OR created_date < cutoff GROUP BY scan_id
)
SELECT d.scan_id, d.page, d.pos, d.id, d.ean, d.created_at, d.created_date, d.cutoff
FROM dated d LEFT JOIN stops s USING (scan_id)
WHERE s.stop IS NULL OR [d.page, d.pos] < s.stop
