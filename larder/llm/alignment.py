"""Alignment of the tokens of two tokenizers over a corpus.

Texts are shuffled by their whole content, and every distinct one is tokenised twice and
aligned once.  The tokens of both sides are cut into groups wherever both end at the same
byte, and tokens that share a group are linked.  A pair of ids counts the documents that
hold it linked, copies included; the counts are then joined back to the texts and those to
the documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from larder.llm.frames import byte_letters, stored, table, text_slices, with_group_columns
from larder.llm.pieces import SPACE, default_model

BROADCAST_PAIRS = 200_000

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
PAIR_TYPE = pa.struct([("pair", pa.int64()), ("times", pa.int64())])
ALIGNED_SCHEMA = ("text_key binary, copies long, " + ", ".join(f"{name} long" for name in MEASURES)
                  + ", groups_sha256 string, pairs array<struct<pair: long, times: long>>")

def _runs(sizes: np.ndarray) -> np.ndarray:
    """The place within its run of every element of runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligner:
    """Tokenises texts with a byte-level tokenizer (A) and a piece model (B) and aligns them.

    Both work on a space followed by the text.
    """

    def __init__(self, definition: str, model: bytes):
        letters = byte_letters()
        vocabulary = json.loads(definition)["model"]["vocab"]
        # Ids follow the order of merges, so they serve as ranks.  Special tokens are not spelt in these letters or never merged.
        ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items() if letters.keys() >= set(token)}
        special = {x["content"].encode() for x in json.loads(definition)["added_tokens"]}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks={k: v for k, v in ranks.items() if k not in special},
                                       special_tokens={})
        self.second = second = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if second.is_byte(k) else piece.replace(SPACE, " ").encode()
                        for k, piece in enumerate(map(second.id_to_piece, range(len(second))))]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # Ids as text, with the mark that follows inside a group and at its end.
        self.names_a, self.names_b = (
            np.array([[f"{k},", f"{k}{mark}"] for k in range(len(sizes))], object)
            for sizes, mark in ((self.sizes_a, "|"), (self.sizes_b, ";")))

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides; none for texts that are empty or that a side does not render exactly."""
        a = [self.first.encode_ordinary(" " + text) if text else [] for text in texts]
        b = self.second.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            data = b" " + text.encode()
            if b"".join(map(self.bytes_a.__getitem__, a[k])) != data or b"".join(map(self.bytes_b.__getitem__, b[k])) != data:
                a[k], b[k] = [], []
        return a, b

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Align all texts at once.

        Returns the measures, the digests of the groups, and the distinct linked pairs of each
        text: where they start, their numbers (A id times the size of B plus B id) and links.
        """
        lists = self.tokens(texts)
        (a, count_a), (b, count_b) = ((np.fromiter(chain.from_iterable(x), np.int64), np.array(list(map(len, x)))) for x in lists)
        # Both sides cover the same bytes, so a common end closes a group, at the latest with its text.
        end_a, end_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        closes_a, closes_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        text_of = np.repeat(np.arange(len(texts)), count_a)[closes_a]

        def per_text(values: np.ndarray) -> np.ndarray:
            totals = np.concatenate(([0], np.cumsum(values)))
            return np.diff(totals[np.searchsorted(text_of, np.arange(len(texts) + 1))])

        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = self.names_a[a, closes_a.astype(int)]
        names[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = self.names_b[b, closes_b.astype(int)]
        ends = np.concatenate(([0], np.cumsum(count_a + count_b))).tolist()
        digests = [sha256("".join(names[x:y].tolist())[:-1].encode()).hexdigest() if x < y else "" for x, y in zip(ends, ends[1:])]

        # Distinct ids of a group are paired, so a long group of few ids stays small.
        width_a, width_b = len(self.sizes_a), len(self.sizes_b)
        ids_a, times_a = np.unique(group_a * width_a + a, return_counts=True)
        ids_b, times_b = np.unique(group_b * width_b + b, return_counts=True)
        distinct_b = np.bincount(ids_b // width_b, minlength=len(in_b))
        partners = distinct_b[ids_a // width_a]
        left = np.repeat(np.arange(len(ids_a)), partners)
        right = (np.cumsum(distinct_b) - distinct_b)[ids_a[left] // width_a] + _runs(partners)
        keys = (text_of[ids_a[left] // width_a] * width_a + ids_a[left] % width_a) * width_b + ids_b[right] % width_b
        order = np.argsort(keys)
        keys, links = keys[order], (times_a[left] * times_b[right])[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        pairs, links = keys[first], np.add.reduceat(links, first) if len(first) else links
        measures = dict(zip(MEASURES, (count_a, count_b, per_text(np.ones(len(in_a), np.int64)), per_text(in_a * in_b)), strict=True))
        starts = np.searchsorted(pairs, np.arange(len(texts) + 1) * width_a * width_b)
        return measures, digests, starts, pairs % (width_a * width_b), links


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, kept while the worker process lives."""
    return Aligner(definition, model)


def align_texts(texts: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align each row's ``text``; keeps ``text_key`` and ``copies``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(definition, model)
        for rows, data, offsets in text_slices(batches):
            raw = data.tobytes()
            measures, digests, starts, pairs, links = both.align(
                [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
            entries = pa.StructArray.from_arrays([pa.array(pairs), pa.array(links)], fields=list(PAIR_TYPE))
            yield pa.record_batch({
                "text_key": rows.column("text_key"), "copies": rows.column("copies"),
                **{name: pa.array(values) for name, values in measures.items()},
                "groups_sha256": pa.array(digests, pa.string()),
                "pairs": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), entries)})

    return texts.select("text_key", "copies", "text").mapInArrow(run, ALIGNED_SCHEMA)


def count_pairs(spark: SparkSession, aligned: DataFrame, width: int) -> DataFrame:
    """Per linked pair the number of documents that hold it, and whether no pair of its A id has more."""
    counts = stored(spark, aligned.select("copies", F.explode("pairs.pair").alias("pair"))
                    .groupBy("pair").agg(F.sum("copies").alias("documents")), "pairs")
    counts = counts.withColumn("a", F.expr(f"pair div {width}"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return stored(spark, counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")),
                  "pair-counts")


def broadcast_limit(counts: DataFrame, pairs: int) -> int:
    """The smallest power of two such that at most ``pairs`` pairs are held by as many documents."""
    level = F.floor(F.log2("documents")).cast("int")
    sizes = dict(counts.groupBy(level.alias("level")).count().collect())
    total = 0
    for at in range(max(sizes, default=0), -1, -1):
        total += sizes.get(at, 0)
        if total > pairs:
            return 2 ** (at + 1)
    return 1


def sum_links(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Per ``text_id`` the documents summed over its links, and its links to a best pair.

    Pairs that many documents hold make up nearly all links.  The most frequent, at most
    ``broadcast_pairs``, are broadcast; only links to rarer ones are shuffled.
    """
    limit = broadcast_limit(counts, broadcast_pairs)
    frequent = F.broadcast(counts.where(F.col("documents") >= limit))
    links = aligned.select("text_id", F.inline("pairs"))
    sums = (F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    parts = links.join(frequent, "pair").groupBy("text_id").agg(*sums)
    if limit > 1:
        rare = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(F.col("documents") < limit), "pair")
        parts = parts.unionByName(rare.groupBy("text_id").agg(*sums))
        parts = parts.groupBy("text_id").agg(*(F.sum(name).alias(name) for name in ("count_sum", "n_best")))
    return parts


def align_documents(spark: SparkSession, docs: DataFrame, byte_tokenizer: str, piece_model: str,
                    broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Token counts, groups and links of every document, and how common its links are.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair has the highest count of its A id, ties included), ``count_sum`` (counts summed over
    links) and ``groups_sha256`` (digest of the groups as ``a1,a2|b1;a3|b2,b3``).  A text that
    is NULL, empty or not rendered exactly by both tokenizers has zeros and ''.  Rows stay as
    they come, repeated ones included, and each counts as a document; other columns are ignored.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()
    text = F.coalesce("text", F.lit(""))
    key = F.unhex(F.sha2(text, 256)).alias("text_key")
    distinct = docs.select(text.alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("text", "copies", key)
    aligned = stored(spark, align_texts(distinct, definition, model).withColumn("text_id", F.monotonically_increasing_id()), "aligned")
    sums = sum_links(aligned, count_pairs(spark, aligned, len(SentencePieceProcessor(model_proto=model))), broadcast_pairs)
    measured = stored(spark, aligned.drop("pairs").join(sums, "text_id", "left"), "measured")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key)
    return with_group_columns(rows, measured, "text_key").select(
        "doc_id", *MEASURES, *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")), "groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The alignment of ``documents`` between the byte-level tokenizer and the piece model of TOKENIZER_DIR."""
    return align_documents(spark, table(spark, sf_dir, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model())
