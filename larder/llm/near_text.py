"""Near-duplicate texts by SetSketch registers over word shingles.

A register holds the smallest of exponentially distributed hashes of a document's
shingles, rounded down on an exponential scale and truncated to 16 bits.  Sketches of
parts merge by taking the larger register, and registers of similar sets tend to be
equal.  Bands of registers find candidates; the joint likelihood of the two sketches
drops pairs that can hardly reach the similarity; the rest is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.frames import broadcast_if_small, stored, table, text_slices

BANDS = 20
BAND_REGISTERS = 3
REGISTERS = BANDS * BAND_REGISTERS
#: Scale of the registers: base, rate of the exponential hashes, and largest value.
BASE, RATE, LARGEST = 1.001, 20.0, 65535
#: A pair is dropped if its likelihood at the wanted similarity is below its best by this factor (as a logarithm).
UNLIKELY = 12.0

SKETCH_SCHEMA = "doc_id long, n_shingles long, print_a long, print_b long, registers binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each input bit reaches every output bit)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SALTS = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64) * _ODD)
_BYTES = mixed(np.arange(1000, 1256, dtype=np.uint64) * _ODD)
_BYTES[65:91] = _BYTES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word of a text buffer a hash and where it ends; per text its number of words.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    size = len(data)
    blank = _BLANK[data]
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1]
    last[:-1] &= blank[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    first[edges] = ~blank[edges]
    last[edges - 1] = ~blank[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.full(size + 1, _ODD)
    powers[0] = 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTES[data] * np.cumprod(powers)[:size], out=sums[1:])
    powers[1:] = _ODD_INVERSE
    hashes = mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts] + (ends - starts).astype(np.uint64))
    return hashes, ends, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, _, counts = word_hashes(data, offsets)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined = joined * _ODD + hashes[k:len(hashes) - words + 1 + k] if len(joined) else joined
    joined = mixed(joined)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= words:
            sets.append(np.unique(joined[at:at + count - words + 1]))
        elif count:
            value = np.zeros(1, np.uint64)
            for k in range(count):
                value = value * _ODD + hashes[at + k]
            sets.append(mixed(value + np.uint64(count)))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += count
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row of 16-bit values per set; those of an empty set are 0."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    filled = [k for k, x in enumerate(sets) if len(x)]
    if filled:
        values = np.concatenate([sets[k] for k in filled])
        begins = np.concatenate(([0], np.cumsum([len(sets[k]) for k in filled])[:-1]))
        least = np.stack([np.minimum.reduceat((values ^ _SALTS[2 * j]) * (_SALTS[2 * j + 1] | np.uint64(1)), begins)
                          for j in range(REGISTERS)], axis=1)
        exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0 ** 64.0001) / RATE
        out[filled] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST)
    return out


def likely_similar(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray,
                   similarity: float) -> np.ndarray:
    """Whether sketches (rows) may belong to sets of at least this Jaccard similarity.

    The numbers of registers that are larger on one side, on the other, and equal have a
    joint likelihood that depends on the similarity and the known set sizes.
    """
    more, less = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = REGISTERS - more - less
    share = left_size / (left_size + right_size)
    tried = np.append(np.linspace(0.0, 0.999, 64), similarity)[None, :]
    # A similarity above the ratio of the sizes is impossible.
    possible = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    tried = np.minimum(tried, possible[:, None])
    ahead = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
    up = ahead(share[:, None] - (1 - share[:, None]) * tried)
    down = ahead(1 - share[:, None] - share[:, None] * tried)
    part = lambda count, chance: count[:, None] * np.log(np.maximum(chance, 1e-9))
    value = part(more, up) + part(less, down) + part(equal, 1 - up - down)
    best = value[:, :-1].argmax(axis=1)
    above = tried[np.arange(len(best)), best] >= similarity
    return (possible >= similarity - 1e-12) & (above | (value[:, -1] >= value[:, :-1].max(axis=1) - UNLIKELY))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Set size, two 64-bit fingerprints of the whole set, and packed registers of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=1 << 20):
            sets = shingle_sets(data, offsets, words)
            prints = [[int(mixed(x + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for x in sets] for k in (1, 2)]
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "print_a": pa.array(prints[0], pa.int64()), "print_b": pa.array(prints[1], pa.int64()),
                "registers": pa.array([x.tobytes() for x in sketch(sets)], pa.binary())})

    return _texts(docs).mapInArrow(run, SKETCH_SCHEMA)


def _set_rows(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=1 << 20):
            yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                   "shingles": pa.array([x.tobytes() for x in shingle_sets(data, offsets, words)], pa.binary())})

    return _texts(docs).mapInArrow(run, "doc_id long, shingles binary")


def _both_sides(pairs: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), *[F.col(x).alias(f"{side}_{x}") for x in columns]), side)
    return pairs


class NearTexts:
    """Confirms candidate pairs of one corpus, whose sketched texts are ``nodes``."""

    def __init__(self, spark: SparkSession, docs: DataFrame, nodes: DataFrame, words: int, percent: int):
        self.spark, self.docs, self.nodes, self.words, self.percent = spark, docs, nodes, words, percent

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose sketches allow the similarity."""
        similarity = self.percent / 100

        @F.arrow_udf("boolean")
        def allowed(a: pa.Array, b: pa.Array, a_size: pa.Array, b_size: pa.Array) -> pa.Array:
            rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(len(x), REGISTERS) for x in (a, b)]
            return pa.array(likely_similar(*rows, a_size.to_numpy(zero_copy_only=False).astype(float),
                                           b_size.to_numpy(zero_copy_only=False).astype(float), similarity))

        both = _both_sides(pairs, self.nodes, ["registers", "n_shingles"])
        return both.where(allowed("a_registers", "b_registers", "a_n_shingles", "b_n_shingles")).select("a", "b")

    def sets(self, ids: DataFrame) -> DataFrame:
        """The full shingle sets of the texts named in ``doc_id``."""
        wanted = broadcast_if_small(stored(self.spark, ids.distinct(), "wanted"))
        return stored(self.spark, _set_rows(self.docs.join(wanted, "doc_id", "left_semi"), self.words), "shingles")

    def overlaps(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """``both``, the number of shared shingles, and the set sizes of each pair, stored."""

        @F.arrow_udf("long")
        def shared(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                                assume_unique=True)) for x, y in zip(a, b, strict=True)], pa.int64())

        size = lambda side: (F.octet_length(f"{side}_shingles") / 8).cast("long").alias(f"{side}_size")
        return stored(self.spark, _both_sides(pairs, sets, ["shingles"]).select(
            "a", "b", shared("a_shingles", "b_shingles").alias("both"), size("a"), size("b")), "overlaps")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Pairs that reach the similarity, by their sketches and then by their full sets."""
        pairs = stored(self.spark, self.likely(pairs), "likely-pairs")
        sets = self.sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
        return self.linked(self.overlaps(pairs, sets))

    def linked(self, overlaps: DataFrame) -> DataFrame:
        return overlaps.where(100 * F.col("both") >= self.percent * (F.col("a_size") + F.col("b_size") - F.col("both"))).select("a", "b")


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members of buckets that still hold several groups, with their ``component``."""
    placed = members.drop("component").join(found.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return placed.join(several.select("bucket"), "bucket", "left_semi")


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``shingle`` and ``n``, the number of texts of ``sets`` with it, where that is over one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                values = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column("shingles")]
                yield pa.record_batch({"doc_id": np.repeat(part.column("doc_id").to_numpy(), [len(x) for x in values]),
                                       "shingle": np.concatenate(values)})

    rows = sets.mapInArrow(run, "doc_id long, shingle long")
    return rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")


def _common_shingles(sets: DataFrame) -> DataFrame:
    """Per text how many of its shingles occur in other texts of ``sets`` too (none: no row).

    ``popularity`` sums in how many texts each of them occurs; it is highest for the text that
    a family of copies comes from.
    """
    return _shared_shingles(sets).groupBy("doc_id").agg(F.count("*").alias("common"), F.sum("n").alias("popularity"))


def pairs_sharing_rare_shingles(sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different components that may reach ``percent``; none that does is left out.

    ``places`` has ``doc_id``, ``component`` and ``n_shingles`` of each text of ``sets``.  With all
    shingles ordered from rare to frequent, two similar sets share one among their first few:
    the smaller set has too few others to miss it.  Texts made from one template begin with
    what is their own, so they don't meet at what the template gives them all.
    """
    order = Window.partitionBy("doc_id")
    ranked = _shared_shingles(sets).join(places, "doc_id").withColumn(
        # Shingles of no other text come first.
        "place", F.col("n_shingles") - F.count("*").over(order) + F.row_number().over(order.orderBy("n", "shingle")))
    first = ranked.where(f"100 * (place - 1) <= {100 - percent} * n_shingles").drop("n")
    pairs = first.alias("x").join(first.alias("y"), F.expr(
        f"x.shingle = y.shingle and x.component != y.component and (x.n_shingles, x.doc_id) < (y.n_shingles, y.doc_id) "
        f"and {100 + percent} * (1 + least(x.n_shingles - x.place, y.n_shingles - y.place)) >= {percent} * (x.n_shingles + y.n_shingles)"))
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_groups(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets share at least ``percent`` per cent, directly or by way of others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id of the group) per
    row of ``docs``, whose ids must be unique.  Texts that are NULL or without words have no
    shingles and stay alone.  An empty table gives an empty result.

    Equal sets are one node.  In each band bucket every member is first compared with the
    smallest, then with the most typical one, whose shingles occur most in other texts.  Only
    members still in different groups are compared among themselves, and only if they share
    one of their rarest shingles.  So a bucket of copies never becomes all its pairs,
    and no link that joins two groups is left out.
    """
    docs = _texts(docs)
    sketches = stored(spark, sketch_documents(docs, words), "sketches")
    groups = (sketches.where("n_shingles > 0").groupBy("n_shingles", "print_a", "print_b")
              .agg(F.min(F.struct("doc_id", "registers")).alias("first")))
    nodes = stored(spark, groups.select("first.*", "n_shingles", "print_a", "print_b"), "nodes")
    band = F.explode(F.array(*[F.xxhash64(F.lit(k), F.substring("registers", 1 + 2 * BAND_REGISTERS * k, 2 * BAND_REGISTERS))
                               for k in range(BANDS)]))
    bands = nodes.select("doc_id", band.alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    members = stored(spark, bands.join(shared.drop("n"), "bucket"), "buckets")
    check = NearTexts(spark, docs, nodes, words, percent)
    tested = members.where("doc_id != least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = check.confirmed(tested)
    found = stored(spark, connected_components(spark, links), "components")

    apart = stored(spark, _apart(members.drop("least"), found), "apart")
    sets = check.sets(apart.select("doc_id"))
    common = _common_shingles(sets).join(nodes.select("doc_id", "n_shingles"), "doc_id").where(
        100 * F.col("common") >= percent * F.col("n_shingles"))
    apart = apart.join(common, "doc_id")
    typical = apart.groupBy("bucket").agg(F.max(F.struct(
        (F.col("popularity") / F.col("n_shingles")).alias("part"), "doc_id")).alias("top"))
    apart = stored(spark, apart.join(typical.select("bucket", F.col("top.doc_id").alias("typical")), "bucket"), "apart")
    core = check.overlaps(apart.select(F.col("typical").alias("a"), F.col("doc_id").alias("b")).distinct(), sets)
    links = links.union(check.linked(core))
    found = stored(spark, connected_components(spark, links), "components")

    places = stored(spark, _apart(apart, found).select("doc_id", "component", "n_shingles").distinct(), "places")
    pairs = pairs_sharing_rare_shingles(sets.join(places, "doc_id", "left_semi"), places, percent)
    # These pairs are so close to the limit that sketches would drop few of them.
    links = links.union(check.linked(check.overlaps(pairs, sets)))
    found = stored(spark, connected_components(spark, links), "components")
    places = (nodes.join(found.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
              .select("n_shingles", "print_a", "print_b", F.coalesce("component", "doc_id").alias("component")))
    return (sketches.drop("registers").join(places, ["n_shingles", "print_a", "print_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def near_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 per cent alike."""
    return near_groups(spark, table(spark, sf_dir, "documents"), words=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
