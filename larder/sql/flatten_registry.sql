-- Latest registry record per barcode, NULL barcodes forming one group (DuckDB dialect).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gtin ORDER BY "sistEndret" DESC NULLS LAST, "epdNr" DESC NULLS LAST) AS rnk
    FROM raw_registry
),
picked AS (
    SELECT *,
        list_transform(list_filter(allergener, lambda a: a.verdi IN ('Inneholder', 'Kan inneholde') AND a.allergen IS NOT NULL),
                       lambda a: a.allergen) AS allergen_names
    FROM ranked WHERE rnk = 1
)
SELECT
    gtin AS ean, produktnavn AS product_name, ingredienser AS ingredients, "firmaNavn" AS vendor_name,
    "bildeUrl" AS image_url, "sistEndret" AS updated_at,
    CASE WHEN len(allergen_names) > 0 THEN array_to_string(allergen_names, ', ') END AS allergens,
    coalesce(merkeordninger, []) AS labels,
    varegruppenavn AS category,
    coalesce(list_transform(deklarasjoner, lambda d: {'name': d.deklarasjon, 'amount': CAST(d.verdi AS DECIMAL(38, 9)), 'unit': CAST(NULL AS VARCHAR)}), []) AS nutrition,
    gln, produksjonsland AS production_country, "minimumsTemperaturCelcius" AS min_temp,
    "maksimumsTemperaturCelcius" AS max_temp, coalesce(merkeordninger, []) AS product_desc,
    mengde AS product_weight, "mengdeType" AS weight_unit, 1 AS rn
FROM picked
