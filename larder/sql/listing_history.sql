WITH versions AS (
  SELECT id, updated_at, ean, name, ingredients, weight, weight_unit,
         row_number() OVER (PARTITION BY id, updated_at ORDER BY batch_date DESC, ean NULLS FIRST, name NULLS FIRST,
                            ingredients NULLS FIRST, weight NULLS FIRST, weight_unit NULLS FIRST) AS pick
  FROM raw_listings WHERE id IS NOT NULL AND updated_at IS NOT NULL
), marked AS (
  SELECT *, row_number() OVER w = 1
         OR ean IS DISTINCT FROM lag(ean) OVER w OR name IS DISTINCT FROM lag(name) OVER w
         OR ingredients IS DISTINCT FROM lag(ingredients) OVER w OR weight IS DISTINCT FROM lag(weight) OVER w
         OR weight_unit IS DISTINCT FROM lag(weight_unit) OVER w AS starts
  FROM versions WHERE pick = 1 WINDOW w AS (PARTITION BY id ORDER BY updated_at)
)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       ean, name, ingredients, weight, weight_unit
FROM marked WHERE starts
