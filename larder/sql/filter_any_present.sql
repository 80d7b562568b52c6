-- uses: merge_products
-- Merged products with a vendor name or a location number (DuckDB dialect).
SELECT ean, vendor_name, gln FROM merge_products WHERE vendor_name IS NOT NULL OR gln IS NOT NULL
