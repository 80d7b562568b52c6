"""SentencePiece encoding that keeps the source position of every piece.

The text is first normalised: at every position the longest prefix listed in the
model's compiled character map is replaced, and each normalised character
remembers the source byte it came from.  The normalised text is then cut where no
piece of the vocabulary can cross, each stretch is segmented once per task and
reused, and every piece is projected back to a byte span of the source text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from larder.llm.frames import table, text_slices

SPACE = "▁"
CACHED_STRETCHES = 300_000
CACHED_LENGTH = 48
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6

ENCODED_SCHEMA = "doc_id long, ids binary, spans binary, decoded string"


class CharacterMap:
    """Longest-prefix replacement as a SentencePiece model compiles it.

    The compiled form is a double-array trie over UTF-8 prefixes followed by a pool
    of zero-terminated replacements; a trie value is a position in the pool.
    """

    def __init__(self, compiled: bytes):
        self.rules: dict[str, str] = {}
        if compiled:
            size = int.from_bytes(compiled[:4], "little")
            self._read(np.frombuffer(compiled[4:4 + size], "<u4"), compiled[4 + size:])
        self.longest = max(map(len, self.rules), default=0)
        heads = sorted({key[0] for key in self.rules})
        self.heads = re.compile("[" + "".join(map(re.escape, heads)) + "]") if heads else None

    def _read(self, units: np.ndarray, pool: bytes) -> None:
        labels = np.arange(1, 256, dtype=np.uint32)

        def child_base(node: int) -> int:
            unit = int(units[node])
            return node ^ ((unit >> 10) << ((unit & 512) >> 6))

        pending = [(b"", child_base(0))]
        while pending:
            prefix, base = pending.pop()
            found = units[np.minimum(base ^ labels, len(units) - 1)]
            for label in labels[(found & np.uint32(0x800000FF)) == labels].tolist():
                node, key = base ^ label, prefix + bytes([label])
                below = child_base(node)
                if int(units[node]) >> 8 & 1:
                    start = int(units[below]) & 0x7FFFFFFF
                    self.rules[key.decode()] = pool[start:pool.index(b"\0", start)].decode()
                pending.append((key, below))

    def rewrite(self, text: str) -> list[tuple[str, int, int]]:
        """Stretches ``(normalised, source characters, 1 if copied unchanged)`` in order."""
        out, at = [], 0
        while at < len(text):
            head = self.heads.search(text, at) if self.heads else None
            stop = head.start() if head else len(text)
            if stop > at:
                out.append((text[at:stop], stop - at, 1))
                at = stop
                continue
            for length in range(min(self.longest, len(text) - at), 0, -1):
                if (new := self.rules.get(text[at:at + length])) is not None:
                    out.append((new, length, 0))
                    at += length
                    break
            else:
                out.append((text[at], 1, 1))
                at += 1
        return out


class PieceEncoder:
    """Encodes and decodes texts with one SentencePiece model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        pieces = [(p.piece, p.type) for p in proto.pieces]
        whole = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = whole.bos_id(), whole.eos_id()
        self.unknown = {i for i, (_, kind) in enumerate(pieces) if kind == UNKNOWN}
        self.bytes = {i for i, (_, kind) in enumerate(pieces) if kind == BYTE}
        unknown_text = f" {proto.trainer_spec.unk_surface.strip()} ".encode()
        self.surface = [
            bytes([int(text[3:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL
            else unknown_text if kind == UNKNOWN else text.replace(SPACE, " ").encode()
            for text, kind in pieces]
        self.lengths = np.array([len(x) for x in self.surface], np.int64)
        # Segmentation alone: the text it gets is normalised already.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.core = SentencePieceProcessor(model_proto=proto.SerializeToString())
        plain = [text for text, kind in pieces if kind in (NORMAL, USER)]
        inner_space = any(SPACE in text.lstrip(SPACE) for text in plain)
        line_break = any("\n" in text for text in plain)
        self.cut = re.compile(r"[\s\S]+" if inner_space else r"[ ▁]*[^ ▁]+|[ ▁]+" if line_break
                              else r"[ ▁]*[^ ▁\n]+|[ ▁]+|\n+").findall
        self.cache: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text (with plain spaces) and the source byte of each of its bytes.

        The positions hold one entry more than bytes.  They are None when the only
        change is the space put in front.
        """
        if not self.map.rules and not self.squeeze:
            return (" " + text if self.prefix and text else text), None
        parts: list[str] = []
        positions: list[np.ndarray] = []
        at, source, after_space = 0, 0, self.squeeze
        for new, length, copied in self.map.rewrite(text):
            width = len(text[at:at + length].encode())
            kept = np.frombuffer(new.encode(), np.uint8)
            where = source + np.arange(len(kept)) if copied else np.full(len(kept), source)
            if self.squeeze and len(kept):
                blank = kept == 32
                keep = ~(blank & np.concatenate(([after_space], blank[:-1])))
                after_space = bool(blank[-1])
                kept, where = kept[keep], where[keep]
            parts.append(kept.tobytes())
            positions.append(where)
            at, source = at + length, source + width
        new, where = b"".join(parts), np.concatenate([*positions, [source]]).astype(np.int64)
        if self.squeeze and new.endswith(b" "):
            new, where = new[:-1], where[:-1]
        if self.prefix and new:
            new, where = b" " + new, np.concatenate((where[:1], where))
        return new.decode(), where

    def segment(self, stretches: list[str]) -> Iterator[bytes]:
        """Packed ids of the pieces of each normalised stretch."""
        ids = self.core.encode(stretches, num_threads=1)
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        at = 0
        for size in map(len, ids):
            yield flat[at:at + 4 * size]
            at += 4 * size

    def widths(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Bytes of normalised text that each piece covers."""
        if SPACE in text or any((ids == x).any() for x in self.unknown):
            pieces = self.core.encode(text, return_type="proto").pieces
            return np.array([1 if p.id in self.bytes else p.end - p.begin for p in pieces], np.int64)
        return self.lengths[ids]

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Per text its ids and its spans, packed little-endian 32-bit numbers.

        The begin and end ids are included.  Spans are pairs (first byte, byte after
        the last) in the source text; those of begin and end are empty.
        """
        normal = [self.normalise(text) for text in texts]
        cuts = [self.cut(text) for text, _ in normal]
        if len(self.cache) > CACHED_STRETCHES:
            self.cache.clear()
        known = self.cache
        missing = list(set(chain.from_iterable(cuts)).difference(known))
        if missing:
            known.update(zip(missing, self.segment(missing), strict=True))
        begin, end = (np.array([x], "<u4").tobytes() for x in (self.begin, self.end))
        for text, cut, (new, positions) in zip(texts, cuts, normal, strict=True):
            ids = b"".join([begin, *map(known.__getitem__, cut), end])
            pieces = np.frombuffer(ids, "<u4")
            spans = np.zeros((len(pieces), 2), "<u4")
            spans[-1] = len(text.encode())
            if new:
                ends = np.cumsum(self.widths(new, pieces[1:-1]), dtype=np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                if positions is None:
                    shift = int(self.prefix)
                    starts, ends = np.maximum(starts - shift, 0), ends - shift
                else:
                    starts, ends = positions[starts], positions[ends]
                spans[1:-1, 0], spans[1:-1, 1] = starts, ends
            yield ids, spans.tobytes()
        for text in missing:
            if len(text) > CACHED_LENGTH:
                del known[text]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space that encoding puts in front."""
        out = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        if (self.prefix or self.squeeze) and out.startswith(b" "):
            out = out[1:]
        return out.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept while the worker process lives."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every ``text`` of ``docs`` and decode it again.

    Returns ``doc_id``, ``ids`` (packed little-endian 32-bit ids with begin and end),
    ``spans`` (packed pairs of source byte positions, one per id) and ``decoded``.  A
    NULL text counts as empty: it has the two marks alone.  Rows are kept as they come,
    repeated ones included; other columns of ``docs`` are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for rows, data, offsets in text_slices(batches):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            encoded = list(pieces.encode(texts))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "ids": pa.array([x[0] for x in encoded], pa.binary()),
                "spans": pa.array([x[1] for x in encoded], pa.binary()),
                "decoded": pa.array([pieces.decode(x[0]) for x in encoded], pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ENCODED_SCHEMA)


def piece_digests(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document the number of pieces and digests of its ids and of the decoded text."""
    encoded = encode_documents(table(spark, sf_dir, "documents"), model_path or default_model())
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
