-- Distinct listing vendors with one trailing legal suffix removed (DuckDB dialect).
SELECT vendor, regexp_replace(upper(vendor), '[ \t\n\f\r]*(A/S|AS|AS\.|AB|SA|SA\.|AS \(STABBURET\)|STORHUSHOLDNING\.|HOLDING)[ \t\n\f\r]*\z', '') AS vendor_clean
FROM (SELECT DISTINCT vendor FROM raw_listings WHERE vendor IS NOT NULL)
