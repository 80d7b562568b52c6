WITH ours AS (
  SELECT ean, unnest(allergens) AS a FROM (
    SELECT *, row_number() OVER (PARTITION BY ean ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) AS pick
    FROM raw_listings WHERE ean <> '') WHERE pick = 1
), theirs AS (
  SELECT gtin, unnest(allergener) AS b FROM (
    SELECT *, row_number() OVER (PARTITION BY gtin ORDER BY sistEndret DESC NULLS LAST, epdNr DESC NULLS LAST) AS pick
    FROM raw_registry) WHERE pick = 1
)
SELECT DISTINCT ean, a.display_name AS allergen, a.contains AS listing_flag, b.verdi AS registry_flag
FROM ours JOIN theirs ON ean = gtin
  AND lower(regexp_replace(a.display_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(b.allergen, '^\s+|\s+$', '', 'g'))
WHERE a.contains IN ('YES', 'CAN_CONTAIN_TRACES') AND b.verdi = 'Fri'
   OR a.contains = 'NO' AND b.verdi IN ('Inneholder', 'Kan inneholde')
