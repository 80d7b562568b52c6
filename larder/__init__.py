"""larder: grocery product-data integration on Spark.

Ingests listing and supplier-registry records from paged feeds and landed NDJSON
objects, keeps the latest record per barcode, merges the two sources field by field,
publishes a star schema (products, categories, vendors, prices, stores) and checks it
for missing values, duplicate keys and broken references.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
