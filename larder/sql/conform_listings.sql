-- Listing fields renamed into the shared vocabulary (DuckDB dialect).
SELECT id AS product_id, ean, name AS product_name, vendor AS vendor_name, image AS image_url, updated_at,
    weight AS product_weight, weight_unit, description AS product_desc
FROM raw_listings
