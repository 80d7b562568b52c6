-- Allergens each listing contains or may contain, as text (DuckDB dialect).
SELECT id, CASE WHEN len(names) > 0 THEN array_to_string(names, ', ') END AS allergens
FROM (SELECT id, list_transform(list_filter(allergens, lambda a: a.contains IN ('YES', 'CAN_CONTAIN_TRACES') AND a.display_name IS NOT NULL),
                                lambda a: a.display_name) AS names FROM raw_listings)
