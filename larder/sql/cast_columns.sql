-- Each listing nutrition amount as a fixed-point decimal, with the weight (DuckDB dialect).
SELECT id, CAST(pos - 1 AS INTEGER) AS pos, CAST(n.amount AS DECIMAL(38, 9)) AS amount, CAST(weight AS DOUBLE) AS weight
FROM (SELECT id, weight, unnest(nutrition) AS n, generate_subscripts(nutrition, 1) AS pos FROM raw_listings)
