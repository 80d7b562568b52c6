"""The product star schema: two intermediate tables, one merged table, four
dimensions and one fact, each a function of DataFrames.

Grain: one fact row per listed barcode (the newest listing wins), repeated once
per store-dimension row of its store code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import SENTINEL, canonical_json, hash_key, row_id
from larder.functions.nested import empty_if_null, prefer_array, prefer_complete, reshape_array
from larder.functions.text import LISTING_ALLERGEN_FLAGS, REGISTRY_ALLERGEN_FLAGS, \
    join_matching, normalize_vendor
from larder.operators import relational as rel

NUTRITION_TYPE = "struct<name: string, amount: decimal(38,9), unit: string>"
CATEGORY_TYPE = "struct<id: bigint, depth: bigint, name: string>"
PRICE_POINT_TYPE = "struct<date: timestamp, price: double>"
LABEL_TYPE = ("struct<icon: struct<png: string, svg: string>, note: string, about: string, "
              "year_established: bigint, name: string, organization: string, description: string, "
              "alternative_names: string, type: string, display_name: string>")

# Registry fields renamed into the shared vocabulary.
REGISTRY_VOCABULARY = {
    "ean": "gtin", "product_name": "produktnavn", "ingredients": "ingredienser",
    "vendor_name": "firmaNavn", "image_url": "bildeUrl", "updated_at": "sistEndret",
    "category": "varegruppenavn", "gln": "gln", "production_country": "produksjonsland",
    "min_temp": "minimumsTemperaturCelcius", "max_temp": "maksimumsTemperaturCelcius",
    "product_weight": "mengde", "weight_unit": "mengdeType",
}



def listing_order():
    """Newest listing first (NULL time last), then the larger listing id."""
    return [F.col("updated_at").desc_nulls_last(), F.col("id").desc_nulls_last()]


def registry_order():
    """Newest registry record first (NULL time last), then the larger product number."""
    return [F.col("sistEndret").desc_nulls_last(), F.col("epdNr").desc_nulls_last()]


def listing_allergens(arr="allergens"):
    return join_matching(arr, "contains", LISTING_ALLERGEN_FLAGS, "display_name")


def registry_allergens(arr="allergener"):
    return join_matching(arr, "verdi", REGISTRY_ALLERGEN_FLAGS, "allergen")


def listing_nutrition(arr="nutrition"):
    return reshape_array(arr, {"name": "display_name", "amount": "amount", "unit": "unit"},
                         {"amount": "decimal(38,9)"})


def registry_nutrition(arr="deklarasjoner"):
    return reshape_array(arr, {"name": "deklarasjon", "amount": "verdi", "unit": None},
                         {"amount": "decimal(38,9)"})


def flatten_listings(raw: DataFrame) -> DataFrame:
    """Newest listing per valid barcode, in the shared vocabulary.

    Rows with a NULL or '' barcode are dropped (no trimming).  Per barcode the
    latest ``updated_at`` wins (NULL last), then the larger listing id.  Allergen
    text and uniform nutrition are computed after the window, on one row per
    barcode, and arrays are never NULL.
    """
    latest = rel.latest_per_key(rel.filter_valid_key(raw, "ean"), ["ean"], listing_order())
    return listing_rows(latest)


def flattened_order():
    """The listing order in flattened column names."""
    return [F.col("updated_at").desc_nulls_last(), F.col("product_id").desc_nulls_last()]


def listing_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows in the flattened shape, without choosing one per barcode."""
    return raw.select(
        *keep, F.col("id").alias("product_id"), "ean", F.col("name").alias("product_name"),
        "ingredients", F.col("vendor").alias("vendor_name"), F.col("image").alias("image_url"),
        "created_at", "updated_at", listing_allergens().alias("allergens"),
        empty_if_null("labels", LABEL_TYPE).alias("labels"),
        empty_if_null("category", CATEGORY_TYPE).alias("category"),
        empty_if_null("price_history", PRICE_POINT_TYPE).alias("price_history"),
        "current_price", "current_unit_price", listing_nutrition().alias("nutrition"),
        "brand", "store", F.col("weight").cast("double").alias("product_weight"),
        "weight_unit", F.col("description").alias("product_desc"),
        F.lit(1).alias("rn"))


def flatten_registry(raw: DataFrame) -> DataFrame:
    """Newest registry record per barcode, in the shared vocabulary.

    No key filter: NULL barcodes form one group, of which one row survives.
    Latest ``sistEndret`` wins (NULL last), then the larger ``epdNr``.
    """
    latest = rel.latest_per_key(raw, ["gtin"], registry_order())
    labels = empty_if_null("merkeordninger", "string")
    return latest.select(
        F.col("gtin").alias("ean"), F.col("produktnavn").alias("product_name"),
        F.col("ingredienser").alias("ingredients"), F.col("firmaNavn").alias("vendor_name"),
        F.col("bildeUrl").alias("image_url"), F.col("sistEndret").alias("updated_at"),
        registry_allergens().alias("allergens"), labels.alias("labels"),
        F.col("varegruppenavn").alias("category"), registry_nutrition().alias("nutrition"),
        "gln", F.col("produksjonsland").alias("production_country"),
        F.col("minimumsTemperaturCelcius").alias("min_temp"),
        F.col("maksimumsTemperaturCelcius").alias("max_temp"),
        labels.alias("product_desc"), F.col("mengde").alias("product_weight"),
        F.col("mengdeType").alias("weight_unit"), F.lit(1).alias("rn"))


def merge_products(listings: DataFrame, registry: DataFrame, *, empty_is_missing: bool = False,
                   null_category_as_empty: bool = False, whole_word: bool = False) -> DataFrame:
    """One merged record per listed barcode.

    ``listings`` and ``registry`` are the flattened tables.  Listings win name,
    ingredients and allergens; the registry wins the vendor; weight and unit
    come as a pair from whichever source has both.  Keys: ``category_id``
    hashes the listing's category JSON followed by the registry category,
    ``vendor_id`` hashes the cleaned vendor, and ``price_id`` is derived from
    the barcode so every table built from this run agrees on it.

    The three flags repair known quirks: registry nutrition when the listing's
    array is empty, a NULL registry category hashed as '' instead of wiping
    the key out, and whole-word vendor suffixes.
    """
    L = listings.alias("l")
    R = registry.alias("r")
    joined = L.join(R, F.col("l.ean") == F.col("r.ean"), "left")
    vendor = normalize_vendor(F.coalesce(F.col("r.vendor_name"), F.col("l.vendor_name")),
                              whole_word=whole_word)
    reg_category = F.coalesce(F.col("r.category"), F.lit("")) if null_category_as_empty \
        else F.col("r.category")
    merged = joined.select(
        F.col("l.product_id").alias("product_id"), F.col("l.ean").alias("ean"),
        *rel.prefer_source({"product_name": ["l.product_name", "r.product_name"],
                            "ingredients": ["l.ingredients", "r.ingredients"]}),
        vendor.alias("vendor_name"),
        F.col("l.image_url").alias("listing_image_url"),
        F.col("r.image_url").alias("registry_image_url"),
        F.col("l.created_at").alias("created_at"), F.col("l.updated_at").alias("updated_at"),
        *rel.prefer_source({"allergens": ["l.allergens", "r.allergens"]}),
        F.coalesce(prefer_array("l.nutrition", "r.nutrition", empty_is_missing),
                   F.array().cast(f"array<{NUTRITION_TYPE}>")).alias("nutrition"),
        F.col("l.category").alias("listing_category"),
        F.col("r.category").alias("registry_category"),
        F.col("l.price_history").alias("price_history"),
        F.col("l.current_price").alias("current_price"),
        F.col("l.current_unit_price").alias("current_unit_price"),
        F.col("l.brand").alias("brand"), F.col("l.store").alias("store"),
        prefer_complete(["l.product_weight", "l.weight_unit"],
                        ["r.product_weight", "r.weight_unit"],
                        ["product_weight", "weight_unit"]).alias("weight_struct"),
        F.col("r.gln").alias("gln"), F.col("r.production_country").alias("production_country"),
        F.col("r.min_temp").alias("min_temp"), F.col("r.max_temp").alias("max_temp"),
        hash_key(canonical_json(F.col("l.category")), reg_category).alias("category_id"),
        row_id(F.col("l.ean")).alias("price_id"),
    )
    return merged.withColumn("vendor_id", hash_key("vendor_name")).select(
        *[c for c in merged.columns if c != "price_id"], "vendor_id", "price_id")


def _category_pick(merged: DataFrame, min_products: int, products: Column | None = None) -> DataFrame:
    """Per category id: its product count and the representative row.

    The representative is the row with the smallest category JSON (byte
    order), then the smallest registry category with NULL first.  Both come
    from one aggregation that combines on the map side.
    """
    packed = F.struct(canonical_json("listing_category").alias("j"),
                      F.col("registry_category").alias("rc"),
                      F.col("listing_category").alias("lc"))
    count = F.count(F.lit(1)) if products is None else products
    agg = merged.groupBy("category_id").agg(count.alias("products"),
                                            F.min(packed).alias("pick"))
    return agg.filter(F.col("products") >= min_products).select(
        "category_id", F.col("pick.lc").alias("listing_category"),
        F.col("pick.rc").alias("registry_category"))


def dim_category(merged: DataFrame, min_products: int = 2, products: Column | None = None) -> DataFrame:
    """One row per category id carried by at least ``min_products`` products.

    The default of two leaves single-product categories out, so their facts
    fail the relationship check; ``min_products=1`` keeps every id.  If a row stands for
    several products, ``products`` is the aggregate that counts them.
    """
    return _category_pick(merged, min_products, products)


def dim_vendor(merged: DataFrame, unknown_member: bool = False) -> DataFrame:
    """One row per (vendor_id, vendor_name) with the distinct location numbers.

    Products with neither a vendor name nor a location number are left out.
    ``unknown_member=True`` adds the sentinel vendor when no row carries it.
    """
    present = rel.filter_any_present(merged, ["vendor_name", "gln"])
    dim = rel.collect_distinct(present, ["vendor_id", "vendor_name"], "gln", "gln_list")
    if not unknown_member:
        return dim
    spark = merged.sparkSession
    unknown = spark.createDataFrame([(SENTINEL,)], "vendor_id string").select(
        "vendor_id", F.lit(None).cast("string").alias("vendor_name"),
        F.array().cast("array<bigint>").alias("gln_list"))
    missing = unknown.join(dim.filter(F.col("vendor_id") == SENTINEL).select("vendor_id"),
                           on="vendor_id", how="left_anti")
    return dim.unionByName(missing)


def dim_price(merged: DataFrame) -> DataFrame:
    """Current price, unit price and history, one row per merged product.

    A stored history is never NULL, so the presence filter keeps every row.
    """
    return rel.filter_any_present(merged, ["price_history"]).select(
        "price_id", "current_price", "current_unit_price", "price_history")


STORE_FIELDS = {"store_code": "store.code", "store_name": "store.name",
                "store_url": "store.url", "logo_url": "store.logo"}


def dim_store(merged: DataFrame, one_per_code: bool = False) -> DataFrame:
    """Distinct retailers as the listings name them in their ``store`` field.

    NULLs compare equal, so a product without a store adds one all-NULL row.  A
    code seen with two names, URLs or logos gives two rows unless
    ``one_per_code=True``, which keeps the smallest (name, url, logo).
    """
    dim = rel.distinct_rows(rel.extract_fields(merged, STORE_FIELDS), list(STORE_FIELDS))
    if one_per_code:
        dim = rel.one_per_key(dim, "store_code", ["store_name", "store_url", "logo_url"],
                              ["store_name", "store_url", "logo_url"])
    return dim


FACT_COLUMNS = ["product_id", "ean", "product_name", "product_weight", "weight_unit",
                "listing_image_url", "registry_image_url", "created_at", "updated_at",
                "allergens", "ingredients", "nutrition", "brand", "production_country",
                "min_temp", "max_temp", "price_id", "category_id", "vendor_id", "store_code"]


def fact_product(merged: DataFrame, stores: DataFrame) -> DataFrame:
    """The product fact with four foreign keys.

    Only the store join can change the row count: a code with k dimension rows
    repeats its facts k times, and a NULL or unknown code keeps one row.  The
    category, vendor and price dimensions are unique on their keys and select
    nothing, so joining them could neither add nor drop a row and is left out.
    The store dimension is small; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold, else splits skewed codes.
    """
    facts = merged.select(
        "product_id", "ean", "product_name",
        F.col("weight_struct.product_weight").alias("product_weight"),
        F.col("weight_struct.weight_unit").alias("weight_unit"),
        "listing_image_url", "registry_image_url", "created_at", "updated_at", "allergens",
        "ingredients", "nutrition", "brand", "production_country", "min_temp", "max_temp",
        "price_id", "category_id", "vendor_id", F.col("store.code").alias("store_code"))
    codes = stores.select("store_code").filter(F.col("store_code").isNotNull())
    return facts.join(codes, on="store_code", how="left").select(*FACT_COLUMNS)


def latest_stores(raw_stores: DataFrame) -> DataFrame:
    """One row per physical store id: its most recently loaded record.

    Reloads of the same store add identical rows; the latest batch wins, and
    within a batch the smallest (name, address) keeps the pick deterministic.
    A position of exactly (0, 0) means "unknown" and becomes NULL.
    """
    order = [F.col("batch_date").desc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("address").asc_nulls_last()]
    latest = rel.latest_per_key(raw_stores.filter(F.col("id").isNotNull()), ["id"], order)
    unknown = (F.col("position.lat") == 0) & (F.col("position.lng") == 0)
    return latest.select(
        F.col("id").alias("store_id"), F.col("group").alias("chain"), "name", "address", "phone",
        "email", "website", F.when(~unknown, F.col("position.lat")).alias("lat"),
        F.when(~unknown, F.col("position.lng")).alias("lng"), "batch_date")


def registry_coverage(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per store code: listed barcodes and how many have a registry record.

    ``listings`` and ``registry`` are the flattened tables; a barcode counts as
    covered when the merge would find a registry record for it (exact string
    match), so this measures how much the merge can enrich.
    """
    known = registry.where("ean is not null").select("ean", F.lit(True).alias("_covered"))
    flagged = listings.select(F.col("store.code").alias("store_code"), "ean").join(known, "ean", "left")
    return flagged.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_covered").isNotNull()).alias("with_registry")).withColumn(
        "coverage", F.round(F.col("with_registry") / F.col("products"), 6))


def price_history_points(merged: DataFrame) -> DataFrame:
    """Each element of ``price_history`` as a row; NULL elements have neither date nor price."""
    points = merged.select("product_id", "ean", "category_id", "vendor_id", F.col("store.code").alias("store_code"),
                           F.explode("price_history").alias("point"))
    return points.select("product_id", "ean", "category_id", "vendor_id", "store_code",
                         F.col("point.date").alias("price_date"), F.col("point.price").alias("price"))


def chain_offers(raw_listings: DataFrame) -> DataFrame:
    """What each chain (``code``) asks for a barcode now.

    An offer is a chain's latest row for a barcode (ties: larger id, then lower price).  If
    it has no price, the chain has no offer; an older price never steps in.
    """
    price = F.when(~F.isnan("current_price"), F.col("current_price"))
    newest = F.max(F.struct(
        F.col("updated_at").isNotNull(), "updated_at", F.col("id").isNotNull(), "id",
        price.isNotNull(), (-price).alias("low"), price.alias("price")))
    return (rel.filter_valid_key(raw_listings, "ean").where(F.col("store.code").isNotNull())
            .groupBy("ean", F.col("store.code").alias("code")).agg(newest.getField("price").alias("price"))
            .where("price IS NOT NULL"))


def price_comparison(raw_listings: DataFrame) -> DataFrame:
    """Compare the chains' latest offers per barcode."""
    offers = chain_offers(raw_listings)
    prices = offers.groupBy("ean", "price").agg(F.array_sort(F.collect_list("code")).alias("codes"), F.count(F.lit(1)).alias("n"))
    return prices.groupBy("ean").agg(
        F.sum("n").alias("chains"), F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
        F.min_by("codes", "price").alias("cheapest_chains"))
