-- Registry amounts as they arrive in landed lines, decimal commas repaired (DuckDB dialect).
WITH recs AS (
    SELECT path, line_no, value, json_extract(value, '$.mengde') AS m
    FROM landed_lines
    WHERE contains(path, 'vda_product') AND value <> '' AND json_valid(value)
      AND json_type(value) = 'OBJECT' AND list_contains(json_keys(value), 'mengde')
)
SELECT path, line_no,
    CASE WHEN json_type(m) = 'NULL' THEN NULL ELSE json_extract_string(value, '$.mengde') END AS mengde_raw,
    CASE WHEN json_type(m) = 'VARCHAR' THEN
             CASE WHEN regexp_matches(replace(json_extract_string(value, '$.mengde'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                  THEN CAST(replace(json_extract_string(value, '$.mengde'), ',', '.') AS DOUBLE) END
         WHEN json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(m AS DOUBLE) END AS mengde
FROM recs
