"""Allergen declarations of the two sources compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import LISTING_ALLERGEN_FLAGS, REGISTRY_ALLERGEN_FLAGS
from larder.operators import relational as rel
from larder.plans import star
from larder.session import new_work_dir

# Flags that say a product is free of an allergen.
LISTING_FREE_FLAG, REGISTRY_FREE_FLAG = "NO", "Fri"


def plain_name(name: Column) -> Column:
    """A name without outer white space, in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def allergen_conflicts(raw_listings: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Allergens that one source declares for a product and the other rules out.

    Compares the latest listing and the latest registry record of a barcode, as the merged
    table pairs them.  The two arrays are matched inside their row, so nothing beyond the
    join is shuffled.  A missing name matches nothing.
    """
    listings = rel.latest_per_key(rel.filter_valid_key(raw_listings, "ean").select("ean", "updated_at", "id", "allergens"),
                                  ["ean"], star.listing_order())
    registry = rel.latest_per_key(raw_registry.where("gtin is not null").select("gtin", "sistEndret", "epdNr", "allergener"),
                                  ["gtin"], star.registry_order())

    def contradict(ours: Column, theirs: Column) -> Column:
        return (ours["contains"].isin(LISTING_ALLERGEN_FLAGS) & (theirs["verdi"] == REGISTRY_FREE_FLAG)
                | (ours["contains"] == LISTING_FREE_FLAG) & theirs["verdi"].isin(REGISTRY_ALLERGEN_FLAGS))

    def conflicts(ours: Column) -> Column:
        other = F.filter("allergener", lambda theirs: contradict(ours, theirs)
                         & (plain_name(ours["display_name"]) == plain_name(theirs["allergen"])))
        return F.transform(other, lambda theirs: F.struct(ours["display_name"].alias("allergen"), ours["contains"].alias("listing_flag"),
                                                          theirs["verdi"].alias("registry_flag")))

    return (listings.join(registry, F.col("ean") == F.col("gtin"))
            .select("ean", F.inline(F.array_distinct(F.flatten(F.transform("allergens", conflicts))))))


def _starts(text: Column, name: Column) -> Column:
    """Where ``name`` begins in ``text`` (from 0), occurrences that overlap included."""
    quoted = F.concat(F.lit(r"(?=\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E)"))
    # Cut in front of every occurrence: each part but the first begins with one.
    ends = F.aggregate(F.split(text, quoted), F.array(F.lit(0)), lambda ends, part: F.array_append(ends, F.element_at(ends, -1) + F.char_length(part)))
    inner = F.slice(ends, F.lit(2), F.size(ends) - 2)
    return F.when(F.startswith(text, name), F.array_prepend(inner, F.lit(0))).otherwise(inner)


def undeclared_allergens(raw_listings: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Allergens that a product's ingredients name but its merged declaration leaves out.

    Every allergen name of either source is searched for, also inside longer words, but not
    inside a longer allergen name.  Ingredients meet only the names that begin with two
    letters found in them, so no text is compared with the whole list.  The list is stored
    first: only then does Spark know before the join how short it is, and sends it to the
    texts instead of every text, once for each pair of letters in it, to the list.
    """
    listings = rel.latest_per_key(rel.filter_valid_key(raw_listings, "ean").select("ean", "updated_at", "id", "ingredients", "allergens"),
                                  ["ean"], star.listing_order())
    registry = rel.latest_per_key(raw_registry.where("gtin is not null").select("gtin", "sistEndret", "epdNr", "ingredienser", "allergener"),
                                  ["gtin"], star.registry_order())

    def declared(items: str, flag: str, accepted: list[str], label: str) -> Column:
        picked = F.filter(items, lambda item: item[flag].isin(accepted) & item[label].isNotNull())
        return F.when(F.size(picked) > 0, F.transform(picked, lambda item: plain_name(item[label])))

    products = listings.join(registry, F.col("ean") == F.col("gtin"), "left").select(
        "ean", F.lower(F.coalesce("ingredients", "ingredienser")).alias("text"),
        F.coalesce(declared("allergens", "contains", LISTING_ALLERGEN_FLAGS, "display_name"),
                   declared("allergener", "verdi", REGISTRY_ALLERGEN_FLAGS, "allergen"), F.array().cast("array<string>")).alias("declared"))
    names = (raw_listings.select(F.explode("allergens.display_name").alias("name"))
             .union(raw_registry.select(F.explode("allergener.allergen"))).distinct()
             .select(plain_name(F.col("name")).alias("name")).where("name != ''").distinct())
    stored = new_work_dir(raw_listings.sparkSession, "allergen_names")
    names.write.parquet(stored)
    names = raw_listings.sparkSession.read.parquet(stored)
    letters = F.array_distinct(F.concat(F.regexp_extract_all("text", F.lit("(?s)(?=(..))"), F.lit(1)),
                                        F.regexp_extract_all("text", F.lit("(?s)(.)"), F.lit(1))))
    found = (products.withColumn("begin", F.explode(letters))
             .join(names.withColumn("begin", F.left("name", F.lit(2))), "begin").where(F.contains("text", "name"))
             .select("ean", "declared", F.struct("name", F.char_length("name").alias("size"), _starts(F.col("text"), F.col("name")).alias("starts")).alias("found"))
             .groupBy("ean").agg(F.first("declared").alias("declared"), F.collect_list("found").alias("found")))

    def inside_longer(start: Column, size: Column) -> Column:
        return F.exists("found", lambda other: (other["size"] > size) & F.exists(
            other["starts"], lambda begin: (begin <= start) & (begin + other["size"] >= start + size)))

    mentioned = F.filter("found", lambda item: F.exists(item["starts"], lambda start: ~inside_longer(start, item["size"])))
    return found.select("ean", F.explode(F.array_except(F.transform(mentioned, lambda item: item["name"]), "declared")).alias("allergen"))
