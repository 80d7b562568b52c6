-- One row per physical store id, latest load winning (DuckDB dialect).
SELECT id AS store_id, "group" AS chain, name, address, phone, email, website,
    CASE WHEN NOT (position.lat = 0 AND position.lng = 0) THEN position.lat END AS lat,
    CASE WHEN NOT (position.lat = 0 AND position.lng = 0) THEN position.lng END AS lng,
    batch_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date DESC NULLS LAST,
                                   name ASC NULLS LAST, address ASC NULLS LAST) AS rnk
      FROM raw_stores WHERE id IS NOT NULL)
WHERE rnk = 1
