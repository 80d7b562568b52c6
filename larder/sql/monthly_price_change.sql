WITH points AS (
  SELECT DISTINCT ean, store_code, p.date AS price_date, p.price AS price
  FROM (SELECT ean, store.code AS store_code, unnest(price_history) AS p FROM raw_listings
        WHERE ean <> '' AND store.code IS NOT NULL)
  WHERE p.date IS NOT NULL AND p.price > 0 AND isfinite(p.price)
), months AS (
  SELECT ean, store_code, CAST(date_trunc('month', price_date) AS DATE) AS month, avg(price) AS price
  FROM points GROUP BY ALL
)
SELECT now.store_code, now.month, count(*) AS products, exp(avg(ln(now.price / before.price))) AS price_change
FROM months now JOIN months before
  ON now.ean = before.ean AND now.store_code = before.store_code AND before.month = now.month - INTERVAL 1 MONTH
GROUP BY ALL
