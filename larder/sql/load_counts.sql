-- Records and distinct records per raw table and batch date (DuckDB dialect).
SELECT 'raw_listings' AS table_name, batch_date, sum(n) AS records, count(*) AS distinct_records
FROM (SELECT *, count(*) AS n FROM raw_listings GROUP BY ALL) GROUP BY batch_date
UNION ALL
SELECT 'raw_registry', batch_date, sum(n), count(*) FROM (SELECT *, count(*) AS n FROM raw_registry GROUP BY ALL) GROUP BY batch_date
UNION ALL
SELECT 'raw_stores', batch_date, sum(n), count(*) FROM (SELECT *, count(*) AS n FROM raw_stores GROUP BY ALL) GROUP BY batch_date
