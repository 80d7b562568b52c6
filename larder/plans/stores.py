"""Where the physical stores of different chains compete."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import relational as rel
from larder.session import new_work_dir
from larder.sources.tables import write_table

EARTH_RADIUS_KM = 6371.0
#: Edges of the search cells in km; the last is wider than the earth.
CELL_EDGES_KM = [4.0, 32.0, 256.0, 2048.0, 16384.0]


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Distance on the sphere, to a micrometre, so that equally near places compare equal."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    share = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lng, other_lng)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(share))), 9)


def placed_stores(raw_stores: DataFrame) -> DataFrame:
    """``id``, ``chain``, ``lat`` and ``lng`` of every store whose latest record has a chain and a usable position."""
    rows = raw_stores.where("id is not null").select("id", "batch_date", F.col("position.lat").alias("lat"),
                                                     F.col("position.lng").alias("lng"), F.col("group").alias("chain"))
    latest = rel.latest_per_key(rows, ["id"], [F.col("batch_date").desc_nulls_last(), *[F.col(x).asc_nulls_last() for x in ("lat", "lng", "chain")]])
    # NaN is larger than any number, so the ranges leave it out.
    return latest.drop("batch_date").where("chain is not null and lat between -90 and 90 and lng between -180 and 180 and not (lat = 0 and lng = 0)")


def _cell(edge: float) -> list[Column]:
    """The cube of space that a position lies in; cubes know neither poles nor a date line."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return [F.floor(x * (EARTH_RADIUS_KM / edge)) for x in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def nearest_competitors(spark: SparkSession, raw_stores: DataFrame) -> DataFrame:
    """Each store's nearest store of another chain, the smallest id if several are equally near.

    A store first looks into its own and the neighbouring cells of a fine grid.  What it finds
    within one cell's edge is the nearest there is; the others go on with a coarser grid.  Stores
    of one chain at one position search once, and a position offers at most two stores: the
    smallest id, and the smallest of any other chain.
    """

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = new_work_dir(spark, label)
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    stores = stored(placed_stores(raw_stores), "placed-stores")
    places = stored(stores.groupBy("lat", "lng", "chain").agg(F.min("id").alias("id")), "places")
    first = places.groupBy("lat", "lng").agg(F.min(F.struct("id", "chain")).alias("first"))
    other = places.join(first, ["lat", "lng"]).where("chain != first.chain").groupBy("lat", "lng").agg(F.min(F.struct("id", "chain")).alias("first"))
    offered = stored(first.union(other).select(F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"),
                                               F.col("first.id").alias("competitor_id"), F.col("first.chain").alias("competitor_chain")), "offered")
    open_places, results = places.drop("id"), []
    steps = F.array(*[F.lit(x) for x in (-1, 0, 1)])
    for edge in CELL_EDGES_KM:
        asked = open_places.withColumns(dict(zip("xyz", _cell(edge), strict=True)))
        for axis in "xyz":
            asked = asked.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        there = offered.withColumnsRenamed({"other_lat": "lat", "other_lng": "lng"}).withColumns(dict(zip("xyz", _cell(edge), strict=True)))
        there = there.withColumnsRenamed({"lat": "other_lat", "lng": "other_lng"})
        distance = great_circle_km(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))
        nearest = (asked.join(there, ["x", "y", "z"]).where("chain != competitor_chain")
                   .groupBy("lat", "lng", "chain").agg(F.min(F.struct(distance.alias("distance_km"), "competitor_id", "competitor_chain")).alias("found")))
        reach = math.inf if edge == CELL_EDGES_KM[-1] else edge
        results.append(stored(nearest.where(F.col("found.distance_km") <= reach), "nearest"))
        open_places = stored(open_places.join(results[-1], ["lat", "lng", "chain"], "left_anti"), "open-places")
        if open_places.isEmpty():
            break
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return stores.join(found, ["lat", "lng", "chain"]).select("id", "chain", "found.competitor_id", "found.competitor_chain", "found.distance_km")
