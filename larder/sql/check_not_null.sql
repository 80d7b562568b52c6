-- uses: flatten_registry
-- Registry records kept without a barcode (DuckDB dialect).
SELECT ean, product_name, updated_at FROM flatten_registry WHERE ean IS NULL
