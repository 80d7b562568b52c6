"""Runnable reports and jobs over a folder of tables.

Every function takes ``(spark, root)``: ``root`` holds the raw tables as
``<name>.parquet`` (``raw_listings``, ``raw_registry``, ``raw_stores``,
``feed_pages``, ``landed_lines``, ``chains``).  Each returns a DataFrame; jobs
that publish tables write them below the session's checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
from larder.functions import dates as date_fns
from larder.functions import keys as key_fns
from larder.functions import nested as nested_fns
from larder.functions import text as text_fns
from larder.operators import quality
from larder.operators import relational as rel
from larder.plans import allergens, assortment, history, jobs, refresh, star, stores, upsert, vendors
from larder.plans import publish as pub
from larder.session import new_work_dir
from larder.sources import feeds, landing
from larder.sources.tables import materialize as materialize_table
from larder.sources.tables import read_table
from larder.streaming import latest


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _merged(spark: SparkSession, root: str, label: str) -> tuple[DataFrame, str]:
    out = new_work_dir(spark, label)
    listings = star.flatten_listings(_raw(spark, root, "raw_listings"))
    registry = star.flatten_registry(_raw(spark, root, "raw_registry"))
    return pub.publish(star.merge_products(listings, registry), out, "merge_products"), out


# -- intermediate tables --------------------------------------------------------

def flatten_listings(spark: SparkSession, root: str) -> DataFrame:
    """Latest listing per valid barcode with allergen text and uniform nutrition."""
    return star.flatten_listings(_raw(spark, root, "raw_listings"))


def flatten_registry(spark: SparkSession, root: str) -> DataFrame:
    """Latest registry record per barcode (NULL barcodes form one group), stored."""
    out = new_work_dir(spark, "flatten_registry")
    return pub.publish(star.flatten_registry(_raw(spark, root, "raw_registry")), out,
                       "flatten_registry")


def merge_products(spark: SparkSession, root: str) -> DataFrame:
    """The merged record per listed barcode, stored once for every later table."""
    merged, _ = _merged(spark, root, "merge_products")
    return merged


def merge_products_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The merged record with the three repairs switched on."""
    listings = star.flatten_listings(_raw(spark, root, "raw_listings"))
    registry = star.flatten_registry(_raw(spark, root, "raw_registry"))
    merged = star.merge_products(listings, registry, empty_is_missing=True,
                                 null_category_as_empty=True, whole_word=True)
    return merged.select("product_id", "ean", "product_name", "vendor_name", "nutrition",
                         "listing_category", "registry_category", "category_id", "vendor_id",
                         "price_id")


# -- the star ----------------------------------------------------------------------

def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Category ids shared by at least two products, published."""
    merged, out = _merged(spark, root, "dim_category")
    return pub.publish(star.dim_category(merged), out, "dim_category")


def dim_category_all(spark: SparkSession, root: str) -> DataFrame:
    """Every category id, so no fact is orphaned."""
    merged, out = _merged(spark, root, "dim_category_all")
    return pub.publish(star.dim_category(merged, min_products=1), out, "dim_category")


def dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned vendor with its location numbers, published."""
    merged, out = _merged(spark, root, "dim_vendor")
    return pub.publish(star.dim_vendor(merged), out, "dim_vendor")


def dim_vendor_unknown_member(spark: SparkSession, root: str) -> DataFrame:
    """The vendor dimension with an unknown member for the sentinel id."""
    merged, out = _merged(spark, root, "dim_vendor_unknown_member")
    return pub.publish(star.dim_vendor(merged, unknown_member=True), out, "dim_vendor")


def dim_price(spark: SparkSession, root: str) -> DataFrame:
    """Prices and history, one row per merged product, published."""
    merged, out = _merged(spark, root, "dim_price")
    return pub.publish(star.dim_price(merged), out, "dim_price")


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Distinct retailers from the listings' store field, published."""
    merged, out = _merged(spark, root, "dim_store")
    return pub.publish(star.dim_store(merged), out, "dim_store")


def dim_store_one_per_code(spark: SparkSession, root: str) -> DataFrame:
    """One store row per code, so facts never fan out."""
    merged, out = _merged(spark, root, "dim_store_one_per_code")
    return pub.publish(star.dim_store(merged, one_per_code=True), out, "dim_store")


def fact_product(spark: SparkSession, root: str) -> DataFrame:
    """The product fact, one row per product and matching store row, published."""
    merged, out = _merged(spark, root, "fact_product")
    stores = pub.publish(star.dim_store(merged), out, "dim_store")
    return pub.publish(star.fact_product(merged, stores), out, "fact_product")


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Facts and distinct products per store code: where duplicate codes fan out."""
    facts = fact_product(spark, root)
    return facts.groupBy("store_code").agg(F.count(F.lit(1)).alias("facts"),
                                           F.countDistinct("product_id").alias("products"))


def rebuild_star(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the intermediate and star tables and return the 23-check report."""
    out = new_work_dir(spark, "rebuild_star")
    _, report = pub.rebuild_star(_raw(spark, root, "raw_listings"),
                                 _raw(spark, root, "raw_registry"), out)
    return report


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 23 declared checks over freshly built tables, as failure counts."""
    return rebuild_star(spark, root)


# -- checks on single tables -------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Registry records kept without a barcode."""
    reg = flatten_registry(spark, root)
    return quality.check_not_null(reg, "ean").select("ean", "product_name", "updated_at")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Listing ids that the latest-per-barcode table holds more than once."""
    return quality.check_unique(flatten_listings(spark, root), "product_id")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose foreign keys have no dimension row, per relation and key."""
    out = new_work_dir(spark, "check_relationship")
    tables = pub.build_intermediate(_raw(spark, root, "raw_listings"),
                                    _raw(spark, root, "raw_registry"), out)
    stars = pub.build_star(tables["merge_products"], out)
    fact = stars["fact_product"]
    parts = []
    for relation, key, parent in [("category", "category_id", "dim_category"),
                                  ("vendor", "vendor_id", "dim_vendor"),
                                  ("price", "price_id", "dim_price"),
                                  ("store", "store_code", "dim_store")]:
        # Counted before the join, so that the key of all unmatched products is one row there.
        counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        orphans = quality.check_relationship(counts, key, stars[parent], key)
        parts.append(orphans.select(F.lit(relation).alias("relation"), F.col(key).alias("key_value"), "rows"))
    return rel.union_batches(*parts)


# -- projections, filters and field priorities ----------------------------------------

def conform_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing fields renamed into the shared vocabulary, every row kept."""
    return rel.conform_columns(_raw(spark, root, "raw_listings"), {
        "product_id": "id", "ean": "ean", "product_name": "name", "vendor_name": "vendor",
        "image_url": "image", "updated_at": "updated_at", "product_weight": "weight",
        "weight_unit": "weight_unit", "product_desc": "description"})


def conform_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry fields renamed into the shared vocabulary, every row kept."""
    return rel.conform_columns(_raw(spark, root, "raw_registry"), star.REGISTRY_VOCABULARY)


def filter_valid_key(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows with a usable barcode (not NULL, not exactly '')."""
    return rel.filter_valid_key(_raw(spark, root, "raw_listings"), "ean") \
        .select("id", "ean", "updated_at", "batch_date")


def filter_any_present(spark: SparkSession, root: str) -> DataFrame:
    """Merged products that have a vendor name or a location number."""
    merged, _ = _merged(spark, root, "filter_any_present")
    return rel.filter_any_present(merged, ["vendor_name", "gln"]).select("ean", "vendor_name", "gln")


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """The listing's store struct lifted to columns."""
    return rel.extract_fields(_raw(spark, root, "raw_listings"), star.STORE_FIELDS, keep=["id"])


def _listing_registry(spark: SparkSession, root: str):
    listings = star.flatten_listings(_raw(spark, root, "raw_listings")).alias("l")
    registry = star.flatten_registry(_raw(spark, root, "raw_registry")).alias("r")
    return listings.join(registry, F.col("l.ean") == F.col("r.ean"), "left")


def prefer_source(spark: SparkSession, root: str) -> DataFrame:
    """Listings win name, ingredients and allergens; the registry wins the vendor."""
    return _listing_registry(spark, root).select(
        F.col("l.ean").alias("ean"),
        *rel.prefer_source({"product_name": ["l.product_name", "r.product_name"],
                            "ingredients": ["l.ingredients", "r.ingredients"],
                            "allergens": ["l.allergens", "r.allergens"],
                            "vendor_raw": ["r.vendor_name", "l.vendor_name"]}))


def prefer_array(spark: SparkSession, root: str) -> DataFrame:
    """The listing's nutrition array unless it is missing, else the registry's."""
    return _listing_registry(spark, root).select(
        F.col("l.ean").alias("ean"),
        nested_fns.prefer_array("l.nutrition", "r.nutrition").alias("nutrition"),
        F.when(F.col("l.nutrition").isNotNull(), F.lit("listing"))
        .otherwise(F.lit("registry")).alias("source"))


def prefer_complete(spark: SparkSession, root: str) -> DataFrame:
    """Weight and unit as a pair from whichever source has both, listing first."""
    pair = nested_fns.prefer_complete(["l.product_weight", "l.weight_unit"],
                                      ["r.product_weight", "r.weight_unit"], ["product_weight", "weight_unit"])
    return _listing_registry(spark, root).select(
        F.col("l.ean").alias("ean"), pair.product_weight.alias("product_weight"),
        pair.weight_unit.alias("weight_unit"))


def enrich_join(spark: SparkSession, root: str) -> DataFrame:
    """Latest listing per barcode left-joined to the latest registry record."""
    return _listing_registry(spark, root).select(
        F.col("l.ean").alias("ean"), F.col("l.product_id").alias("product_id"),
        F.col("r.updated_at").alias("registry_updated_at"),
        F.col("r.ean").isNotNull().alias("matched"))


# -- aggregations and windows ---------------------------------------------------------

def keep_repeated(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows whose category id occurs more than once."""
    merged, _ = _merged(spark, root, "keep_repeated")
    return rel.keep_repeated(merged, "category_id").select("ean", "category_id")


def repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Category ids carried by more than one merged product, with counts."""
    merged, _ = _merged(spark, root, "repeated_keys")
    return rel.repeated_keys(merged, "category_id", count_name="products")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store quadruples named by the raw listings."""
    stores = rel.extract_fields(_raw(spark, root, "raw_listings"), star.STORE_FIELDS)
    return rel.distinct_rows(stores, list(star.STORE_FIELDS))


def collect_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct location numbers per registry vendor name, ascending."""
    return rel.collect_distinct(_raw(spark, root, "raw_registry"), ["firmaNavn"], "gln", "glns")


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest raw listing per listing id; ties go to the later batch."""
    raw = _raw(spark, root, "raw_listings")
    order = [F.col("updated_at").desc_nulls_last(), F.col("batch_date").desc_nulls_last()]
    return rel.latest_per_key(raw, ["id"], order).select("id", "ean", "updated_at", "batch_date",
                                                         "current_price")


def one_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per category id of the merged table, chosen deterministically."""
    merged, _ = _merged(spark, root, "one_per_key")
    return star.dim_category(merged, min_products=1)


def newest_sample(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most recently updated raw listings, ranked."""
    raw = _raw(spark, root, "raw_listings")
    # Whole rows settle ties, but only those as new as the last of the sample are read whole.
    times = [r[0] for r in raw.select("updated_at").orderBy(F.col("updated_at").desc_nulls_last()).limit(100).collect()]
    if len(times) == 100 and times[-1] is not None:
        raw = raw.where(F.col("updated_at") >= F.lit(times[-1]))
    order = [F.col("updated_at").desc_nulls_last(), F.col("id").desc_nulls_last(), *(F.col(c).asc_nulls_first() for c in raw.columns)]
    return rel.newest_sample(raw, order, 100).select(
        F.col("rank").cast("int").alias("rank"), "id", "ean", "name", "updated_at")


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all raw listing batches together, duplicates and NULLs kept.

    The batches are parts of one table, so their union is one scan of it, however many there are.
    """
    return _raw(spark, root, "raw_listings").select("id", "ean", "updated_at", "batch_date")


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct records per raw table and batch date."""
    parts = []
    for name in ["raw_listings", "raw_registry", "raw_stores"]:
        counts = rel.count_rows(_raw(spark, root, name), ["batch_date"])
        parts.append(counts.select(F.lit(name).alias("table_name"), "batch_date", "records",
                                   "distinct_records"))
    return rel.union_batches(*parts)


def raw_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing rows stored more than once, with their number of copies."""
    return rel.duplicate_rows(_raw(spark, root, "raw_listings"), ["id", "ean", "updated_at", "batch_date"])


# -- scalar functions over whole tables ----------------------------------------------

def allergen_text(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's allergens that it contains or may contain, as text."""
    return _raw(spark, root, "raw_listings").select("id", star.listing_allergens().alias("allergens"))


def reshape_nutrition(spark: SparkSession, root: str) -> DataFrame:
    """Registry nutrition declarations as uniform (name, amount, unit) elements."""
    return _raw(spark, root, "raw_registry").select("epdNr", "gtin",
                                                    star.registry_nutrition().alias("nutrition"))


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each listing nutrition amount as a fixed-point decimal, with the weight as double."""
    raw = _raw(spark, root, "raw_listings").select("id", "weight",
                                                   F.posexplode("nutrition").alias("pos", "n"))
    return raw.select("id", F.col("pos").cast("int").alias("pos"),
                      nested_fns.cast_decimal(F.col("n.amount")).alias("amount"),
                      F.col("weight").cast("double").alias("weight"))


def normalize_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct listing vendor and its cleaned name (suffix needs no space)."""
    vendors = _raw(spark, root, "raw_listings").select("vendor").filter(F.col("vendor").isNotNull())
    return vendors.distinct().select("vendor", text_fns.normalize_vendor("vendor").alias("vendor_clean"))


def normalize_vendor_whole_word(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct listing vendor cleaned of a whole-word legal suffix only."""
    vendors = _raw(spark, root, "raw_listings").select("vendor").filter(F.col("vendor").isNotNull())
    return vendors.distinct().select(
        "vendor", text_fns.normalize_vendor("vendor", whole_word=True).alias("vendor_clean"))


def canonical_json(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's category array as compact JSON."""
    return _raw(spark, root, "raw_listings").select(
        "id", key_fns.canonical_json("category").alias("category_json"))


def hash_key(spark: SparkSession, root: str) -> DataFrame:
    """MD5 key of each registry row's category and vendor, or the sentinel."""
    return _raw(spark, root, "raw_registry").select(
        "epdNr", key_fns.hash_key("varegruppenavn", "firmaNavn").alias("key"))


def row_id(spark: SparkSession, root: str) -> DataFrame:
    """A stable UUID-shaped id per distinct listed barcode."""
    eans = rel.filter_valid_key(_raw(spark, root, "raw_listings").select("ean"), "ean").distinct()
    return eans.select("ean", key_fns.row_id("ean").alias("row_id"))


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listing barcodes read as integers: the registry lookup keys."""
    return rel.distinct_keys(_raw(spark, root, "raw_listings"), "ean")


# -- feeds ---------------------------------------------------------------------------

def _pages(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    pages = _raw(spark, root, "feed_pages")
    return pages.filter(F.col("feed") == feed) if feed else pages


def paged_scan(spark: SparkSession, root: str) -> DataFrame:
    """Product records of every stored scan, following the page chain."""
    return feeds.paged_scan(_pages(spark, root, "products")).select(
        "scan_id", "page", "pos", "id", "ean", "name", "vendor", "current_price", "store_code",
        "created_at", "updated_at")


def incremental_scan(spark: SparkSession, root: str) -> DataFrame:
    """Only the recent records of each newest-first product scan (5-day look-back)."""
    pages = _pages(spark, root, "products")
    records = feeds.paged_scan(pages, with_text=True)
    return feeds.incremental_scan(records, pages, days=5).select(
        "scan_id", "page", "pos", "id", "ean", "created_at", "created_date", "cutoff")


def grouped_scan(spark: SparkSession, root: str) -> DataFrame:
    """Store records of each retail chain's scans, concatenated without dedup."""
    return feeds.grouped_scan(_pages(spark, root, "stores"), _raw(spark, root, "chains"))


def feed_scan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Scans cut short by a failed page, and the stored pages lost after it."""
    return feeds.scan_rejects(_pages(spark, root))


def iso_date(spark: SparkSession, root: str) -> DataFrame:
    """Every product record's created_at text and its calendar date in its own offset."""
    return feeds.created_dates(_pages(spark, root, "products")).select(
        "scan_id", "page", "pos", "created_at_text", "created_date")


def batch_window(spark: SparkSession, root: str) -> DataFrame:
    """Per scan: the extraction cutoff, the reload cutoff and the batch stamp."""
    runs = _pages(spark, root).groupBy("scan_id").agg(
        F.min(F.struct("page", "fetched_at")).fetched_at.alias("run_ts"))
    cutoff, stamp = date_fns.batch_window("run_ts", 5)
    reload_cutoff, _ = date_fns.batch_window("run_ts", 2)
    return runs.select("scan_id", cutoff.alias("cutoff"), reload_cutoff.alias("reload_cutoff"),
                       stamp.alias("stamp"))


# -- landing -----------------------------------------------------------------------

# Parameters of the landing reports: where objects land, where CSV uploads go,
# and the batch date the batch-level reports look at.
LANDING_PREFIX = "gs://grocery-landing-test/landing/"
UPLOAD_PREFIX = "gs://grocery-landing-test/uploads/"
BATCH_DATE = "2024-02-07"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, "landed_lines")


def discover_batch(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects of the batch date under the landing prefix."""
    return landing.discover_batch(landing.objects(_lines(spark, root)), LANDING_PREFIX,
                                  BATCH_DATE.replace("-", "")).select("path")


def route_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landed .ndjson object's table, schema and key column, NULL when unrouted."""
    return landing.route_files(landing.objects(_lines(spark, root))).select(
        "path", "table_name", "schema", "key_column")


def unrouted_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed .ndjson objects whose names match no table, with their line counts."""
    routes = landing.route_files(landing.objects(_lines(spark, root)))
    return routes.filter(F.col("schema").isNull()).select("path", "table_name",
                                                          F.col("lines").cast("bigint"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty lines of landed .ndjson objects."""
    return landing.read_lines(_lines(spark, root))


def scan_csv_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every CSV upload under the upload prefix."""
    recs = landing.scan_csv(_lines(spark, root), UPLOAD_PREFIX)
    return recs.select("path", "line_no", F.col("fields")["vendor"].alias("vendor"),
                       F.col("fields")["gln"].alias("gln"))


def _load_status(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    good = landing.read_lines(_lines(spark, root))
    return landing.check_objects(good), good


def load_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Strict load status of every routed landed object."""
    status, _ = _load_status(spark, root)
    return status.select("path", "schema", "status", "rows")


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects rejected whole, with the first bad line and why."""
    status, _ = _load_status(spark, root)
    return status.filter(F.col("status") == "rejected").select(
        "path", "schema", F.col("first_bad_line").cast("int"), "reason")


def parse_decimal_comma(spark: SparkSession, root: str) -> DataFrame:
    """Registry amounts as they arrive in landed lines, decimal commas repaired."""
    lines = _lines(spark, root).filter(F.col("path").contains("vda_product") & (F.col("value") != ""))
    v = F.try_parse_json("value")
    rec = lines.select("path", "line_no", "value", v.alias("v")).filter(
        F.schema_of_variant("v").startswith("OBJECT")
        & F.array_contains(F.json_object_keys(F.to_json("v")), "mengde"))
    m = F.try_variant_get("v", "$.mengde", "variant")
    kind = F.schema_of_variant(m)
    # The member's own text: a string's content, or a number as written (2.0 stays 2.0).
    text = F.get_json_object("value", "$.mengde")
    value = F.when(kind == "STRING", text_fns.parse_decimal_comma(F.try_variant_get(m, "$", "string"))) \
        .otherwise(F.try_variant_get(m, "$", "double"))
    return rec.select("path", "line_no", text.alias("mengde_raw"), value.alias("mengde"))


def landed_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Registry lookup keys taken from the landed listing batch of the batch date."""
    lines = landing.read_lines(_lines(spark, root))
    good = lines.filter(F.col("path").startswith(LANDING_PREFIX)
                        & landing.selected_for(BATCH_DATE.replace("-", "")))
    status = landing.check_objects(good, ["listings"])
    records = landing.accepted_records(good, status, "listings", keep=())
    return rel.distinct_keys(records, "ean")


def reload_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load the batch date's landed objects into fresh raw tables; rows per table."""
    out = new_work_dir(spark, "reload_batch")
    return jobs.reload_batch(_lines(spark, root), BATCH_DATE, out)["report"]


def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the single-object listing landing of 2024-01-03 whole, or fail it whole."""
    lines = _lines(spark, root)
    path = f"{LANDING_PREFIX}kassal_product_data_20240103.ndjson"
    out = new_work_dir(spark, "bulk_load")
    status, rows = jobs.bulk_load(lines, path, "listings", f"{out}/raw_listings", "2024-01-03")
    return spark.createDataFrame([(path, status, rows)], "path string, status string, rows_loaded bigint")


def land_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw listings of the run's cutoff date under their dated name."""
    run_ts = dt.datetime(2024, 2, 12, tzinfo=dt.timezone.utc)
    cutoff = jobs.cutoff_of(run_ts, 5)
    batch = _raw(spark, root, "raw_listings").filter(F.col("batch_date") == F.lit(cutoff)).drop("batch_date")
    path, stamp, records = jobs.land_batch(batch, new_work_dir(spark, "land_batch"),
                                           "kassal_product_data", run_ts, 5)
    return spark.createDataFrame([(path, stamp, records)], "path string, stamp string, records bigint")


def _raw_copy(spark: SparkSession, root: str, label: str) -> tuple[str, DataFrame]:
    """The raw listing table stored partitioned by batch date in a fresh folder."""
    table = f"{new_work_dir(spark, label)}/raw_listings"
    source = _raw(spark, root, "raw_listings")
    landing.append_raw(source, table)
    return table, source


def append_raw(spark: SparkSession, root: str) -> DataFrame:
    """Append the batch date's rows to the raw listing table again; rows per date."""
    table, _ = _raw_copy(spark, root, "append_raw")
    batch = spark.read.parquet(table).filter(F.col("batch_date") == F.lit(BATCH_DATE).cast("date"))
    landing.append_raw(batch, table)
    return spark.read.parquet(table).groupBy("batch_date").agg(F.count(F.lit(1)).alias("row_count"))


def replace_raw_batch(spark: SparkSession, root: str) -> DataFrame:
    """Reload the batch date by replacing its partition, twice; rows per date."""
    table, source = _raw_copy(spark, root, "replace_raw_batch")
    batch = source.filter(F.col("batch_date") == F.lit(BATCH_DATE).cast("date")).distinct()
    for _ in range(2):
        landing.append_raw(batch, table, replace=True)
    return spark.read.parquet(table).groupBy("batch_date").agg(F.count(F.lit(1)).alias("row_count"))


def materialize(spark: SparkSession, root: str) -> DataFrame:
    """The latest-listing table materialized twice under one name and read back by name."""
    out = new_work_dir(spark, "materialize")
    table = star.flatten_listings(_raw(spark, root, "raw_listings"))
    for _ in range(2):
        back = materialize_table(table, out, "flatten_listings")
    return back.select("product_id", "ean", "updated_at")


# -- lookups, upserts, streams and end-to-end runs -----------------------------------------

def keyed_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Registry records for every distinct listing barcode read as an integer.

    Keys without a record become the session's table ``lookup_misses``.
    """
    keys = rel.distinct_keys(_raw(spark, root, "raw_listings"), "ean")
    materialize_table(refresh.lookup_misses(keys, _raw(spark, root, "raw_registry")), new_work_dir(spark, "keyed_lookup"), "lookup_misses")
    return refresh.keyed_lookup(keys, _raw(spark, root, "raw_registry")).select(
        "gtin_key", "gtin", "produktnavn", "firmaNavn", "gln", "epdNr", "sistEndret", "mengde",
        "mengdeType")


def upsert_latest_listings(spark: SparkSession, root: str) -> DataFrame:
    """The latest listing per barcode after upserting every raw batch in date order."""
    table = upsert.upsert_batches(spark, _raw(spark, root, "raw_listings"),
                           new_work_dir(spark, "upsert_latest_listings"))
    return table.select("product_id", "ean", "product_name", "updated_at", "allergens",
                        "nutrition", "store")


def stream_latest_listings(spark: SparkSession, root: str) -> DataFrame:
    """The latest listing per barcode kept as streaming state over the raw listing rows."""
    raw = _raw(spark, root, "raw_listings")
    work = new_work_dir(spark, "stream_latest_listings")
    # A pattern, since a stream takes a single file only by pattern; it matches a folder as well.
    latest.run_latest_stream(spark, f"{root}/raw_listings.parque[t]", raw.schema, f"{work}/checkpoint", f"{work}/latest")
    return latest.read_latest(spark, f"{work}/latest")


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The weekly run at the time of the newest product scan; returns the check report."""
    pages = _pages(spark, root, "products")
    run_ts = pages.agg(F.max("fetched_at")).first()[0]
    registry = _raw(spark, root, "raw_registry")
    out = refresh.incremental_refresh(spark, pages, registry, _raw(spark, root, "raw_listings"), registry,
                                      new_work_dir(spark, "incremental_refresh"), run_ts)
    return out["report"]


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """The first full load from the feeds; returns the check report."""
    pages = _pages(spark, root)
    run_ts = pages.agg(F.min("fetched_at")).first()[0]
    out = refresh.initial_load(spark, pages.filter(F.col("feed") == "products"),
                               pages.filter(F.col("feed") == "stores"), _raw(spark, root, "chains"),
                               _raw(spark, root, "raw_registry"), new_work_dir(spark, "initial_load"), run_ts)
    return out["report"]


def registry_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Registry records found per listing batch and lookup key, landed and loaded back."""
    return refresh.registry_refresh(spark, _raw(spark, root, "raw_listings"), _raw(spark, root, "raw_registry"),
                                    new_work_dir(spark, "registry_refresh"))["lookups"]


# -- reports over time and across sources ---------------------------------------------------

def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each listing's recipe, name and pack size stayed the same."""
    return history.listing_history(_raw(spark, root, "raw_listings"))


def monthly_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Price inflation per retail chain and month, products compared with themselves."""
    return history.monthly_price_change(_raw(spark, root, "raw_listings"))


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How often each field of each raw load is filled, next to the load before."""
    return rel.union_batches(*(quality.field_completeness(_raw(spark, root, name), name)
                               for name in ("raw_listings", "raw_registry", "raw_stores")))


def allergen_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Allergens that one source declares for a product and the other rules out."""
    return allergens.allergen_conflicts(_raw(spark, root, "raw_listings"), _raw(spark, root, "raw_registry"))


# -- reports added on top of the pipeline ------------------------------------------------

def latest_stores(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical store from the raw store loads, latest load winning."""
    return star.latest_stores(_raw(spark, root, "raw_stores"))


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per store code: listed barcodes and the share the registry can enrich."""
    listings = star.flatten_listings(_raw(spark, root, "raw_listings"))
    registry = star.flatten_registry(_raw(spark, root, "raw_registry"))
    return star.registry_coverage(listings, registry)


def price_history_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per point of each merged product's price history, with the fact's keys."""
    merged, _ = _merged(spark, root, "price_history_points")
    return star.price_history_points(merged)


def price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per barcode the lowest and highest price that chains ask now, and who is cheapest."""
    return star.price_comparison(_raw(spark, root, "raw_listings"))


def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Products and median price at every level of the category hierarchy."""
    return assortment.category_rollup(_raw(spark, root, "raw_listings"))


def chain_price_level(spark: SparkSession, root: str) -> DataFrame:
    """How dear each retail chain is overall, compared through shared products only."""
    return assortment.chain_price_level(_raw(spark, root, "raw_listings"))


def undeclared_allergens(spark: SparkSession, root: str) -> DataFrame:
    """Allergens that a product's ingredients name but its declaration leaves out."""
    return allergens.undeclared_allergens(_raw(spark, root, "raw_listings"), _raw(spark, root, "raw_registry"))


def vendor_companies(spark: SparkSession, root: str) -> DataFrame:
    """Vendors that are one company under several names, by shared location numbers."""
    return vendors.vendor_companies(spark, _raw(spark, root, "raw_listings"), _raw(spark, root, "raw_registry"))


def nearest_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Each physical store's nearest store of another chain."""
    return stores.nearest_competitors(spark, _raw(spark, root, "raw_stores"))
