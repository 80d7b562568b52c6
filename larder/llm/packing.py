"""Packing tokenised documents into training sequences of a fixed length.

Documents become token pieces no longer than a sequence.  Every partition packs its
pieces by best-fit decreasing and computes lower bounds on its number of sequences
from dual-feasible functions.  Partitions above their bound give up their least
filled sequences; those pieces meet in fewer partitions and are packed again, until
the bound over the whole corpus is reached or the exchange no longer helps.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.frames import byte_letters, stored, table, text_slices

SEQUENCE_TOKENS = 4096
SEPARATOR = 1
PIECES_PER_PARTITION = 200_000

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class WordTokenizer:
    """A byte-level tokenizer that ignores case and white space and marks the ends of words.

    Plain Latin text is lowered, split and merged with a zero byte as the mark.  Words with
    other characters, and those that could hold a special token, take the given tokenizer,
    which normalises them first.  No token crosses a space, tab or line break.
    """

    plain = r"\t\n\r -~À-ÖØ-öø-ÿ"
    split = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t\n\r0-9a-zß-öø-ÿ]+").findall
    is_plain = re.compile(f"[{plain}]*").fullmatch
    other_words = re.compile(rf"([^ \t\n\r]*(?:[^{plain}]|<\|)[^ \t\n\r]*)").split

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(definition)
        letters = byte_letters()
        vocabulary = json.loads(definition)["model"]["vocab"]
        # Ids follow the order of merges, so they serve as ranks.
        ranks = {bytes(map(letters.__getitem__, token.removesuffix("</w>"))) + b"\0" * token.endswith("</w>"): number
                 for token, number in vocabulary.items() if not token.startswith("<|")}
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

    def _merged(self, text: str) -> bytes:
        words = self.split(text.lower())
        return self.merge("\0".join(words) + "\0", disallowed_special=()).tobytes() if words else b""

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        for text in texts:
            if self.is_plain(text) and "<|" not in text:
                yield self._merged(text)
                continue
            plain, *rest = self.other_words(text)
            out = [self._merged(plain)]
            if rest:
                others = self.whole.encode_batch_fast(rest[::2], add_special_tokens=False)
                for other, plain in zip(others, rest[1::2], strict=True):
                    out += np.array(other.ids, "<u4").tobytes(), self._merged(plain)
            yield b"".join(out)


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, kept while the worker process lives."""
    return WordTokenizer(definition)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``text``, append the separator and cut documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its document),
    ``length`` and ``ids`` (packed).  A NULL or empty text is its separator alone.
    Repeated rows give repeated pieces; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    last, size = np.array([SEPARATOR], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for rows, data, offsets in text_slices(batches):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            out = [(doc, k, k * capacity, ids[at:at + size])
                   for doc, ids in zip(rows.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True)
                   for ids in [ids + last] for k, at in enumerate(range(0, len(ids), size))]
            doc_id, piece, start, ids = zip(*out, strict=True)
            yield pa.record_batch({
                "doc_id": pa.array(doc_id, pa.int64()), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES_SCHEMA)


def sequence_bound(counts: np.ndarray) -> float:
    """A lower bound on the sequences that pieces need, from dual-feasible functions.

    ``counts[x]`` is the number of pieces of length x; the capacity is the last index.
    The functions map lengths to shares such that shares of lengths fitting into one
    sequence never sum to more than 1, so their total is a bound.
    """
    capacity = len(counts) - 1
    length = np.arange(capacity + 1)
    share = length / capacity
    best = float(counts @ share)
    # Long pieces count whole, pieces below the cut-off not at all.
    total, number = np.cumsum(counts * share), np.cumsum(counts)
    cut = np.arange(1, capacity // 2 + 1)
    best = max(best, float((number[-1] - number[capacity - cut] + total[capacity - cut] - total[cut - 1]).max()))
    for k in range(1, 33):  # rounded down to multiples of 1/k, exact multiples of 1/(k+1) kept
        scaled = (k + 1) * length
        best = max(best, float(counts @ np.where(scaled % capacity == 0, share, scaled // capacity / k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each piece, and the fill of each sequence."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fill: list[int] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some sequence has room for exactly r more
    for at, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, chosen = capacity, len(fill)
            fill.append(0)
        sequence[at], offset[at] = chosen, fill[chosen]
        fill[chosen] += length
        left -= length
        if left:
            room[left].append(chosen)
            open_rooms |= 1 << left
    return sequence, offset, np.array(fill, np.int64)


def _packed(pieces: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Pack every partition by itself; ``released`` marks pieces that should be exchanged."""
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset", "released")]
    names = [f.name for f in fields]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        whole = pa.Table.from_batches(rows).combine_chunks()
        lengths = whole.column("length").to_numpy()
        sequence, offset, fill = best_fit(lengths, capacity)
        bound = sequence_bound(np.bincount(lengths, minlength=capacity + 1))
        released = np.zeros(len(fill), bool)
        if len(fill) - bound > 1e-9:
            # The emptiest sequences that hold the free room, and twice as many well-filled ones to mix with.
            wanted = 3 * int(np.ceil(len(fill) - bound)) + 3
            released[np.argsort(fill, kind="stable")[:wanted]] = True
            released &= fill < capacity
        base = (turn << 56) + (TaskContext.get().partitionId() << 32)
        for name, values in (("sequence_id", base + sequence), ("offset", offset), ("released", released[sequence])):
            whole = whole.append_column(name, pa.array(values))
        yield from whole.to_batches(max_chunksize=50_000)

    return pieces.select(*names).mapInArrow(run, f"{kinds}, sequence_id long, offset long, released boolean")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Place pieces (a ``length`` of 1 to ``capacity`` each) into as few sequences as possible.

    Adds ``sequence_id`` (unique numbers, not gapless) and ``offset`` (place in the sequence,
    gapless from 0) to the columns of ``pieces``.  An empty table stays empty.
    """
    total = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    parts = max(1, -(-total[0] // per_partition))
    least = -(-total[1] // capacity)
    current = stored(spark, _packed(pieces.repartition(parts), capacity, 0), "packing")
    settled = []
    for turn in range(1, 64):
        if parts == 1:
            break
        counts = current.where("released").agg(
            F.count("*"), F.countDistinct("sequence_id"), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not counts[0] or counts[1] <= -(-counts[2] // capacity):
            break
        settled.append(current.where("not released"))
        parts = min(parts // 2, max(1, -(-counts[0] // per_partition)))
        current = stored(spark, _packed(current.where("released").repartition(parts), capacity, turn), "packing")
    placed = current
    for part in settled:
        placed = placed.unionByName(part)
    return placed.drop("released")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack whole documents; returns each piece's place and the CRC-32 of its ids."""
    pieces = cut_documents(docs, tokenizer_path or default_tokenizer())
    pieces = stored(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(spark, pieces)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of ``documents`` in training sequences of 4096 tokens."""
    return pack_documents(spark, table(spark, sf_dir, "documents"))
