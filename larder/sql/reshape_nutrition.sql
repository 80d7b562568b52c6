-- Registry nutrition as uniform (name, amount, unit) elements (DuckDB dialect).
SELECT "epdNr", gtin,
    coalesce(list_transform(deklarasjoner, lambda d: {'name': d.deklarasjon, 'amount': CAST(d.verdi AS DECIMAL(38, 9)), 'unit': CAST(NULL AS VARCHAR)}), []) AS nutrition
FROM raw_registry
