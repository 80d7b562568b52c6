-- Helper, not a report: every stored page with its scan's cut: the first page the chain walk does not reach
-- (a failed or unparseable page, a missing page, or the page after one without a next link).
WITH pages AS (
    SELECT *, json_valid(body) IS TRUE AS ok,
        coalesce(json_type(json_extract(CASE WHEN json_valid(body) THEN body END, '$.links.next')) = 'VARCHAR', false) AS has_next
    FROM feed_pages
), breaks AS (
    SELECT scan_id, page AS cut, 0 AS kind FROM pages WHERE NOT ok
    UNION ALL SELECT scan_id, page + 1, -1 FROM pages WHERE ok AND NOT has_next
    UNION ALL SELECT p.scan_id, p.page + 1, 1 FROM pages p
        WHERE NOT EXISTS (SELECT 1 FROM pages q WHERE q.scan_id = p.scan_id AND q.page = p.page + 1)
    UNION ALL SELECT scan_id, 1, 1 FROM pages GROUP BY scan_id HAVING min(page) > 1
), cuts AS (
    SELECT scan_id, arg_min(cut, [cut, kind]) AS cut, arg_min(kind, [cut, kind]) AS kind FROM breaks GROUP BY scan_id
)
SELECT p.*, c.cut, c.kind FROM pages p LEFT JOIN cuts c USING (scan_id)
