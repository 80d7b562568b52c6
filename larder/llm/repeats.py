"""Removing passages that occur earlier in the corpus, byte by byte.

A string of 100 bytes that starts earlier somewhere marks the bytes it covers.  Comparing
every suffix with every other is out of reach, so suffixes are sorted by induction:

1. Of the 69 stretches of 32 bytes in each string, the one with the smallest hash is its
   anchor.  Equal strings have equal anchors in equal places, and neighbouring strings
   mostly share theirs, so about one suffix in 35 is sampled.
2. Spark's external sort brings equal anchors together, on disk where memory ends.  Most
   repeat with all strings around them and are settled at once.
3. The rest are sorted with what follows them, and the order and the common prefixes of
   all suffixes up to 68 bytes to their left are induced from that, one byte at a time.
4. An anchor with more surroundings than are sorted together, such as a line that much of
   the corpus has, is settled by hashes of its strings instead, which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.frames import broadcast_if_small, free_name, stored, table, text_slices
from larder.llm.near_text import mixed

STRING = 100
ANCHOR = 32
REACH = STRING - ANCHOR  # the most bytes between the start of a string and its anchor
#: Suffixes sorted together in memory; anchors with more surroundings are never sorted.
SORTED_TOGETHER = 50_000

_ODD = np.uint64(0xD6E8FEB86659FD93)
_ODD_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_BYTES = mixed(np.arange(5000, 5256, dtype=np.uint64))

ANCHOR_SCHEMA = "anchor long, doc_id long, place long, around long, settled boolean"
SPAN_SCHEMA = "doc_id long, first long, last long"


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray] | None:
    """The anchors of a text buffer: hash, text, place, and the strings they stand for.

    ``before`` and ``after`` bound the strings: they start from ``place - before`` to
    ``place - after``.  ``around`` hashes all bytes of these strings.
    """
    size = len(data)
    if size < STRING:
        return None
    powers = np.full(size + 1, _ODD)
    powers[0] = 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTES[data] * np.cumprod(powers)[:size], out=sums[1:])
    powers[1:] = _ODD_INVERSE
    back = np.cumprod(powers)
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:size - ANCHOR + 1])
    bits = np.uint64(size.bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:size - STRING + 1], least[REACH + 1 - width:][:size - STRING + 1])
    inside = np.zeros(size + 1, np.int32)
    long = np.diff(offsets) >= STRING
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - STRING + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:len(least)])
    if not len(starts):
        return None
    places = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    change = np.flatnonzero(np.diff(places)) + 1
    first, last = np.append(0, change), np.append(change, len(places)) - 1
    low, high, place = starts[first], starts[last], places[first]
    text = np.searchsorted(offsets, low, "right") - 1
    before, after = place - low, place - high
    around = mixed((sums[high + STRING] - sums[low]) * back[low] + (before * 128 + after).astype(np.uint64))
    return {"anchor": hashes[place].view(np.int64), "text": text, "place": place - offsets[text],
            "before": before, "after": after, "around": around.view(np.int64)}


def anchors(docs: DataFrame) -> DataFrame:
    """Every anchor of ``docs``; ``place`` packs the byte position with ``before`` and ``after``.

    ``settled`` anchors repeat, with all strings around them, earlier in their own text, as
    those of a phrase said over and over do.  They need no partner, so they get hashes of
    their own, which spreads them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=1 << 20):
            found = find_anchors(data, offsets)
            if not found:
                continue
            text = found["text"].astype(np.uint64) * _ODD
            alike = mixed(mixed(found["around"].view(np.uint64) + text) + found["anchor"].view(np.uint64))
            settled = np.ones(len(alike), bool)
            settled[np.unique(alike, return_index=True)[1]] = False
            alone = mixed(alike + np.arange(len(alike), dtype=np.uint64) * _ODD).view(np.int64)
            yield pa.record_batch({
                "anchor": np.where(settled, alone, found["anchor"]), "doc_id": rows.column("doc_id").to_numpy()[found["text"]],
                "place": found["place"] << 14 | found["before"] << 7 | found["after"], "around": found["around"],
                "settled": settled})

    return docs.select("doc_id", "text").mapInArrow(run, ANCHOR_SCHEMA)


def induced_repeats(groups: np.ndarray, left: np.ndarray, left_size: np.ndarray, right: np.ndarray,
                    right_size: np.ndarray, age: np.ndarray) -> np.ndarray:
    """For each anchor (rows) and distance to its left (columns): does the string there start earlier too?

    Rows are sorted by group and by ``right``, the bytes from the anchor on.  ``left`` holds
    the bytes before it, nearest first, ``age`` the order of the anchors in the corpus.
    """
    size = len(groups)
    repeated = np.zeros((size, REACH + 1), bool)
    same = (right[1:] == right[:-1]) & (np.arange(STRING) < np.minimum(right_size[1:], right_size[:-1])[:, None])
    common = np.where(same.all(axis=1), STRING, same.argmin(axis=1))
    common = np.append(0, np.where(groups[1:] == groups[:-1], common, 0))
    order = np.arange(size)
    for distance in range(REACH + 1):
        # Suffixes that share a whole string stand together; all but the oldest repeat it.
        begins = np.flatnonzero(common < STRING)
        oldest = np.minimum.reduceat(age[order], begins)
        repeated[order, distance] = age[order] > np.repeat(oldest, np.diff(np.append(begins, len(order))))
        # One byte to the left: stable by that byte, and a common prefix one longer than the least between.
        rows = np.flatnonzero(left_size[order] > distance)
        if not len(rows) or distance == REACH:
            break
        byte = left[order[rows], distance]
        turn = np.argsort(byte, kind="stable")
        rows, byte = rows[turn], byte[turn]
        together = np.flatnonzero(byte[1:] == byte[:-1])
        longer = np.zeros(len(rows), common.dtype)
        if len(together):
            between = np.stack([rows[together] + 1, rows[together + 1] + 1], axis=1).ravel()
            longer[together + 1] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        order, common = order[rows], longer
    return repeated


def _with_bytes(docs: DataFrame, open_anchors: DataFrame) -> DataFrame:
    """Add the bytes on both sides of the given anchors."""
    wanted = open_anchors.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=1 << 20):
            out = []
            raw = data.tobytes()
            for doc_id, found, start in zip(rows.column("doc_id").to_pylist(), rows.column("anchors").to_pylist(),
                                            offsets.tolist(), strict=False):
                for x in found:
                    at, before, after = x["place"] >> 14, x["place"] >> 7 & 127, x["place"] & 127
                    middle = start + at
                    out.append((x["anchor"], doc_id, at, raw[middle - before:middle][::-1], raw[middle:middle - after + STRING]))
            anchor, doc_id, at, left, right = zip(*out, strict=True)
            yield pa.record_batch({"anchor": pa.array(anchor, pa.int64()), "doc_id": pa.array(doc_id, pa.int64()),
                                   "at": pa.array(at, pa.int64()), "left": pa.array(left, pa.binary()),
                                   "right": pa.array(right, pa.binary())})

    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        run, "anchor long, doc_id long, at long, left binary, right binary")


def _padded(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = values.to_pylist()
    return (np.frombuffer(b"".join(x.ljust(width, b"\0") for x in texts), np.uint8).reshape(len(texts), width),
            np.array([len(x) for x in texts]))


def _sorted_spans(rows: pa.Table) -> pa.RecordBatch:
    doc_id, at = rows.column("doc_id").to_numpy(), rows.column("at").to_numpy()
    by_age = np.lexsort((at, doc_id))
    fresh = np.append(True, (np.diff(doc_id[by_age]) != 0) | (np.diff(at[by_age]) != 0))
    age = np.empty(len(by_age), np.int64)
    age[by_age] = np.cumsum(fresh)
    left, left_size = _padded(rows.column("left"), REACH)
    right, right_size = _padded(rows.column("right"), STRING)
    repeated = induced_repeats(rows.column("anchor").to_numpy(), left, left_size, right, right_size, age)
    edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, nearest = np.nonzero(edge == 1)
    farthest = np.nonzero(edge == -1)[1] - 1
    return pa.record_batch({"doc_id": doc_id[row], "first": at[row] - farthest, "last": at[row] - nearest + STRING})


def _sort_by_induction(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows between groups and sort each part in memory."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < SORTED_TOGETHER:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        change = np.flatnonzero(np.diff(rows.column("anchor").to_numpy()))
        if len(change):
            yield _sorted_spans(rows.slice(0, int(change[-1]) + 1))
            held = rows.slice(int(change[-1]) + 1).to_batches()
    if held and (rows := pa.Table.from_batches(held)).num_rows:
        yield _sorted_spans(rows.combine_chunks())


def crowded_anchors(spark: SparkSession, open_anchors: DataFrame, most: int) -> DataFrame:
    """Each ``anchor`` that has more than ``most`` rows."""
    return stored(spark, open_anchors.groupBy("anchor").count().where(F.col("count") > most).select("anchor"), "crowded")


def hashed_repeats(spark: SparkSession, surroundings: DataFrame) -> DataFrame:
    """The spans of all strings around anchors that start earlier too, whatever their number.

    ``surroundings`` comes from :func:`_with_bytes`.  Equal strings have equal anchors at equal
    distances, so a string is known by that distance and a 128-bit hash.
    """
    distance = F.explode(F.sequence(STRING - F.octet_length("right"), F.octet_length("left")))
    whole = F.expr(f"concat(substring(left, 1, distance), substring(right, 1, {STRING} - distance))")
    strings = stored(spark, surroundings.withColumn("distance", distance).select(
        "distance", F.unhex(F.md5(whole)).alias("string"), F.struct("doc_id", (F.col("at") - F.col("distance")).alias("first")).alias("start")),
        "strings")
    oldest = (strings.groupBy("distance", "string").agg(F.min("start").alias("oldest"), F.max("start").alias("newest"))
              .where("oldest < newest").drop("newest"))
    return strings.join(oldest, ["distance", "string"]).where("start > oldest").select(
        "start.doc_id", "start.first", (F.col("start.first") + STRING).alias("last"))


def repeated_spans(spark: SparkSession, docs: DataFrame, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """``doc_id`` and ``spans`` (``first``, ``last`` after the end; they may overlap) of repeated bytes.

    A string of 100 bytes repeats if it also starts in a smaller ``doc_id`` or earlier in the
    same text.  Texts without repeats have no row.  Ids should be unique; a row repeated
    whole counts as one text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    prints = stored(spark, docs.where(F.octet_length("text") >= STRING).select(
        "doc_id", F.octet_length("text").cast("long").alias("size"), F.md5(F.col("text").cast("binary")).alias("print")), "prints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    copies = stored(spark, prints.join(first, "print").where("doc_id > original").select("doc_id", "size"), "copies")
    docs = docs.join(copies.select("doc_id"), "doc_id", "left_anti")

    group = Window.partitionBy("anchor")
    order = group.orderBy("around", "doc_id", "place")
    rows = (anchors(docs)
            .withColumn("previous", F.lag(F.struct("around", "doc_id", "place")).over(order))
            .withColumn("several", F.min("around").over(group) != F.max("around").over(group)))
    again = F.coalesce((F.col("previous.around") == F.col("around"))
                       & ((F.col("previous.doc_id") != F.col("doc_id")) | (F.col("previous.place") != F.col("place"))), F.lit(False))
    rows = stored(spark, rows.withColumn("again", F.col("settled") | again).where("again or several")
                  .select("anchor", "doc_id", "place", "again"), "anchors")
    at = F.shiftright("place", 14)
    whole = rows.where("again").select(
        "doc_id", (at - F.shiftright("place", 7).bitwiseAND(127)).alias("first"),
        (at - F.col("place").bitwiseAND(127) + STRING).alias("last"))
    unsettled = rows.where("not again").select("anchor", "doc_id", "place")
    crowded = crowded_anchors(spark, unsettled, sorted_together)
    if not crowded.isEmpty():
        crowded = broadcast_if_small(crowded)
        whole = whole.union(hashed_repeats(spark, _with_bytes(docs, unsettled.join(crowded, "anchor", "left_semi"))))
        unsettled = unsettled.join(crowded, "anchor", "left_anti")
    induced = (_with_bytes(docs, unsettled)
               .repartition("anchor").sortWithinPartitions("anchor", "right")
               .mapInArrow(_sort_by_induction, SPAN_SCHEMA))
    spans = whole.union(induced).union(copies.select("doc_id", F.lit(0).cast("long"), "size"))
    return spans.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted((x["first"], x["last"]) for x in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.cast(pa.large_string()).cast(pa.large_binary()), spans.to_pylist(), strict=True):
        raw, cuts = text.as_py(), _merged(found)
        edges = [0, *[x for cut in cuts for x in cut], len(raw)]
        out.append({"kept": b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), "n_spans": len(cuts)})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))


def _cut_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([x.decode("utf-8", "ignore") for x in _cut(texts, spans).field("kept").to_pylist()], pa.string())


def _with_spans(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a last column of found spans, NULL where nothing repeats, and its name."""
    name, other_id = free_name(docs, "repeated_spans_found"), free_name(docs, "spans_doc_id")
    spans = repeated_spans(spark, docs).select(F.col("doc_id").alias(other_id), F.col("spans").alias(name))
    return docs.join(spans, docs["doc_id"] == F.col(other_id), "left").drop(other_id), name


def without_repeats(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, Column, Column]:
    """``docs`` with a column of found spans, and expressions for the kept bytes and the number of cuts.

    All rows and columns stay; the added column comes last.
    """
    joined, name = _with_spans(spark, docs)
    cut = F.when(F.col(name).isNotNull(), F.arrow_udf(_cut, "struct<kept:binary,n_spans:long>")(F.coalesce("text", F.lit("")), F.coalesce(name, F.array())))
    return joined, F.coalesce(cut["kept"], F.coalesce("text", F.lit("")).cast("binary")), F.coalesce(cut["n_spans"], F.lit(0))


def texts_without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; texts with nothing left go.

    Characters of which a cut left only a part go too, and ``n_chars`` follows the new text
    if there is such a column.
    """
    joined, found = _with_spans(spark, docs)
    repeats = F.col(found).isNotNull()
    # Spark copies a deterministic function into every filter and column that uses its result, each with a Python worker.
    cut = F.arrow_udf(_cut_text, "string").asNondeterministic()
    text = cut(F.coalesce(F.when(repeats, F.col("text")), F.lit("")), F.coalesce(found, F.array()))
    rows = joined.withColumn("text", F.when(repeats, text).otherwise(F.col("text")))
    rows = rows.where(~repeats | (F.trim("text") != "")).drop(found)
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how many bytes repeat earlier ones, in how many runs, and a digest of the others."""
    docs, kept, n_spans = without_repeats(spark, table(spark, sf_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", size.alias("n_bytes"), kept.alias("kept"), n_spans.cast("long").alias("n_spans"))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
