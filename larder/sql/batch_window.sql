-- Per scan: cutoff, reload cutoff and batch stamp from the first page's fetch time (DuckDB dialect).
WITH runs AS (
    SELECT scan_id, arg_min(fetched_at, page) AS run_ts FROM feed_pages GROUP BY scan_id
)
SELECT scan_id, CAST(timezone('UTC', run_ts) AS DATE) - 5 AS cutoff,
    CAST(timezone('UTC', run_ts) AS DATE) - 2 AS reload_cutoff,
    strftime(CAST(timezone('UTC', run_ts) AS DATE) - 5, '%Y%m%d') AS stamp
FROM runs
