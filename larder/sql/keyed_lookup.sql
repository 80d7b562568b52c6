-- uses: distinct_keys
-- Registry rows whose barcode read as an integer is a lookup key (DuckDB dialect).
SELECT k.gtin_key, r.gtin, r.produktnavn, r."firmaNavn", r.gln, r."epdNr", r."sistEndret", r.mengde, r."mengdeType"
FROM raw_registry r JOIN distinct_keys k
  ON regexp_matches(trim(r.gtin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+$')
 AND CAST(trim(r.gtin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) = k.gtin_key
