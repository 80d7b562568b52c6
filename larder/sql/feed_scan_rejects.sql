-- uses: _feed_pages_walked
-- Scans cut short by a failed page, and the stored pages after it (DuckDB dialect).
SELECT scan_id, min(feed) AS feed, min(chain) AS chain, CAST(min(cut) AS INTEGER) AS failed_page,
    count(*) FILTER (WHERE page > cut) AS pages_lost
FROM _feed_pages_walked WHERE kind = 0 GROUP BY scan_id
