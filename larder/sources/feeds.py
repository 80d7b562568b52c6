"""Paged feed responses stored as a table, turned into records.

A feed scan follows ``links.next`` from page 1.  Stored responses are one row per
page: ``(scan_id, page, body, ...)`` where ``body`` is the JSON envelope
``{"data": [records], "links": {"next": url or null}}`` or NULL for a failed
request.  The chain walk is expressed as aggregations and joins over page
metadata, so no scan has to be walked in order inside one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import iso_date, to_instant, utc_date

# Fields lifted from a product record: output name -> (JSON path, type).
PRODUCT_FIELDS = {
    "id": ("$.id", "bigint"), "ean": ("$.ean", "string"), "name": ("$.name", "string"),
    "vendor": ("$.vendor", "string"), "current_price": ("$.current_price", "double"),
    "store_code": ("$.store.code", "string"),
}
# Fields lifted from a store record.
STORE_FIELDS = {
    "id": ("$.id", "bigint"), "name": ("$.name", "string"), "store_group": ("$.group", "string"),
    "lat": ("$.position.lat", "double"), "lng": ("$.position.lng", "double"),
}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``envelope`` (the parsed body, NULL if missing or not JSON), ``ok`` and
    ``has_next`` (``links.next`` is a non-NULL string)."""
    env = F.try_parse_json("body")
    nxt = F.try_variant_get(F.col("envelope"), "$.links.next", "variant")
    return (pages.withColumn("envelope", env)
            .withColumn("ok", F.col("envelope").isNotNull())
            .withColumn("has_next", F.coalesce(F.schema_of_variant(nxt) == "STRING", F.lit(False))))


def chain_cuts(parsed: DataFrame) -> DataFrame:
    """Per scan: the first page not included (``cut``) and why (``reason``).

    A page breaks the chain if its body failed (``failed``), if it is missing
    (``missing``), or if the page before it had no next link (``end``).  The cut
    is the smallest such page; pages below it are included.  Where the chain ended, what is
    stored beyond its last page is no failure, so ``end`` wins over the others.  Failed and end
    pages come from one aggregate over the parsed pages; missing pages need
    only ``(scan_id, page)``, so their detection reads no body at all.
    """
    brk = (F.when(~F.col("ok"), F.struct(F.col("page").alias("cut"), F.lit(1).alias("kind")))
           .when(~F.col("has_next"), F.struct((F.col("page") + 1).alias("cut"), F.lit(0).alias("kind"))))
    per_scan = parsed.groupBy("scan_id").agg(F.min(brk).alias("b"), F.min("page").alias("first_page"))
    pages = parsed.select("scan_id", "page")
    successors = pages.select("scan_id", (F.col("page") - 1).alias("page"))
    gaps = (pages.join(successors, ["scan_id", "page"], "left_anti")
            .groupBy("scan_id").agg(F.min(F.col("page") + 1).alias("gap")))
    gap = F.when(F.col("first_page") > 1, F.lit(1)).otherwise(F.col("gap"))
    best = per_scan.join(gaps, "scan_id", "left").select(
        "scan_id", F.least(F.col("b"), F.when(gap.isNotNull(),
                                              F.struct(gap.alias("cut"), F.lit(2).alias("kind")))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(
        "scan_id", F.col("b.cut").alias("cut"),
        F.element_at(F.array(F.lit("end"), F.lit("failed"), F.lit("missing")),
                     F.col("b.kind") + 1).alias("reason"))


def included_pages(parsed: DataFrame) -> DataFrame:
    """The pages of each scan that the chain walk reaches."""
    cuts = chain_cuts(parsed)
    return parsed.join(cuts, "scan_id", "left").filter(
        F.col("cut").isNull() | (F.col("page") < F.col("cut"))).drop("cut", "reason")


def explode_records(pages: DataFrame, fields: Mapping[str, tuple[str, str]],
                    keep: tuple[str, ...] = ("scan_id", "page"),
                    extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per element of each page's ``data`` array, with ``pos`` (0-based).

    A missing or non-array ``data`` counts as empty.  Record fields are read
    from each element by path and cast to their type; missing ones are NULL.
    """
    data = F.try_variant_get(F.col("envelope"), "$.data", "array<variant>")
    rows = pages.select(*keep, F.posexplode(data).alias("pos", "rec"))
    cols = [F.try_variant_get(F.col("rec"), path, kind).alias(name)
            for name, (path, kind) in fields.items()]
    cols += [c.alias(name) for name, c in (extra or {}).items()]
    return rows.select(*keep, F.col("pos").cast("int").alias("pos"), *cols)


def _timestamps(with_text: bool) -> dict[str, Column]:
    out = {name: to_instant(F.try_variant_get(F.col("rec"), f"$.{name}", "string"))
           for name in ("created_at", "updated_at")}
    if with_text:
        out["created_at_text"] = F.try_variant_get(F.col("rec"), "$.created_at", "string")
    return out


def paged_scan(pages: DataFrame, fields: Mapping[str, tuple[str, str]] = PRODUCT_FIELDS,
               with_timestamps: bool = True, with_text: bool = False,
               keep: tuple[str, ...] = ("scan_id", "page")) -> DataFrame:
    """Records of every scan's included pages, in (scan_id, page, pos) terms.

    With ``with_text`` the record's ``created_at`` text is kept as well, for
    cut-offs on the text's own calendar date.
    """
    parsed = parse_pages(pages)
    return explode_records(included_pages(parsed), fields, keep=keep,
                           extra=_timestamps(with_text) if with_timestamps else None)


def scan_rejects(pages: DataFrame) -> DataFrame:
    """Scans cut short by a failed page: the page and how many stored pages follow it."""
    parsed = parse_pages(pages)
    cuts = chain_cuts(parsed).filter(F.col("reason") == "failed")
    info = parsed.groupBy("scan_id").agg(F.min("feed").alias("feed"),
                                         F.min("chain").alias("chain"))
    later = parsed.select("scan_id", "page").join(cuts, "scan_id").filter(
        F.col("page") > F.col("cut")).groupBy("scan_id").agg(F.count(F.lit(1)).alias("lost"))
    return (cuts.join(info, "scan_id", "left").join(later, "scan_id", "left")
            .select("scan_id", "feed", "chain", F.col("cut").cast("int").alias("failed_page"),
                    F.coalesce("lost", F.lit(0)).cast("bigint").alias("pages_lost")))


def incremental_scan(records: DataFrame, pages: DataFrame | None = None, days: int = 5,
                     cutoff=None) -> DataFrame:
    """Keep each scan's records until the first one created before the cutoff.

    The cutoff is the UTC date of page 1's fetch time minus ``days``, or the
    fixed date ``cutoff`` when given (a run's own cut-off).  A record's date is
    its ``created_at`` text's own calendar date.  The first record (in page,
    pos order) that is older or has no date stops the scan: it and everything
    after it are dropped, even newer records.
    """
    dated = records.withColumn("created_date", iso_date("created_at_text"))
    if cutoff is None:
        cutoffs = pages.filter(F.col("page") == 1).groupBy("scan_id").agg(
            F.date_sub(utc_date(F.min("fetched_at")), days).alias("cutoff"))
        dated = dated.join(cutoffs, "scan_id", "left")
    else:
        dated = dated.withColumn("cutoff", F.lit(cutoff).cast("date"))
    stale = F.col("created_date").isNull() | F.col("cutoff").isNull() | \
        (F.col("created_date") < F.col("cutoff"))
    stops = dated.filter(stale).groupBy("scan_id").agg(
        F.min(F.struct("page", "pos")).alias("stop"))
    kept = dated.join(stops, "scan_id", "left").filter(
        F.col("stop").isNull() | (F.struct("page", "pos") < F.col("stop")))
    return kept.drop("stop")


def created_dates(pages: DataFrame) -> DataFrame:
    """Every record of every parseable page with its ``created_at`` text and local date."""
    parsed = parse_pages(pages).filter("ok")
    recs = explode_records(parsed, {"created_at_text": ("$.created_at", "string")})
    return recs.withColumn("created_date", iso_date("created_at_text"))


def grouped_scan(pages: DataFrame, groups: DataFrame, group_key: str = "code") -> DataFrame:
    """Store records of each group's scans; a failed page ends only that scan.

    ``groups`` is the fixed list of retail chains, so it is broadcast.  The
    per-scan chain table has one row per scan; adaptive execution broadcasts
    it when its measured size allows, so pages are not shuffled by scan.
    """
    chains = F.broadcast(groups.select(F.col(group_key).alias("chain")).distinct())
    # A scan belongs to the chain its pages name; a page that lost its chain
    # value still belongs to its scan.
    scan_chain = (pages.groupBy("scan_id").agg(F.min("chain").alias("chain"))
                  .join(chains, "chain", "left_semi"))
    scans = pages.drop("chain").join(scan_chain, "scan_id")
    recs = paged_scan(scans, STORE_FIELDS, with_timestamps=False,
                      keep=("chain", "scan_id", "page"))
    return recs.select(
        "chain", "scan_id", "page", "pos", "id", "name", "store_group", "lat", "lng")
