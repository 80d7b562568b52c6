-- Registry fields renamed into the shared vocabulary (DuckDB dialect).
SELECT gtin AS ean, produktnavn AS product_name, ingredienser AS ingredients, "firmaNavn" AS vendor_name,
    "bildeUrl" AS image_url, "sistEndret" AS updated_at, varegruppenavn AS category, gln,
    produksjonsland AS production_country, "minimumsTemperaturCelcius" AS min_temp,
    "maksimumsTemperaturCelcius" AS max_temp, mengde AS product_weight, "mengdeType" AS weight_unit
FROM raw_registry
