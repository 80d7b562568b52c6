-- MD5 of registry category followed by vendor, or the sentinel (DuckDB dialect).
SELECT "epdNr", coalesce(md5(varegruppenavn || "firmaNavn"), '00000000-0000-0000-0000-000000000000') AS key FROM raw_registry
