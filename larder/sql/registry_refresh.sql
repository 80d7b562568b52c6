WITH keys AS (
  SELECT DISTINCT batch_date, try_cast(trim(ean) AS BIGINT) AS gtin_key FROM raw_listings
  WHERE regexp_full_match(trim(ean), '[+-]?[0-9]+') AND try_cast(trim(ean) AS BIGINT) IS NOT NULL
)
SELECT batch_date, gtin_key, count(records.key) AS records
FROM keys LEFT JOIN (
  SELECT try_cast(trim(gtin) AS BIGINT) AS key FROM raw_registry WHERE regexp_full_match(trim(gtin), '[+-]?[0-9]+')
) records ON key = gtin_key
GROUP BY ALL
