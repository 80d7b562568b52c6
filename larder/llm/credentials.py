"""Finding credentials in texts, also behind nested encodings.

A text is the first layer of a worklist.  Every layer is scanned for credentials, then
unwrapped: escapes of URLs and of Unicode characters are replaced, base64 runs decoded
and compressed streams expanded, each giving a new layer, until no layer gives another.
Every character of a layer remembers the stretch of the original text that it came from,
so a finding is reported where its encoded form stands.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Generator, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import table, text_slices

#: Kinds of credentials, in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex")
SECRET_LENGTH = 8
EXPANDED_PART = 4_000_000
PART_OVERLAP = 10_000
MAX_EXPANSIONS = 100

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# Every assignment holds one of these words, whatever its case.
KEYWORD = re.compile("(?:passw(?:or)?d|secret|token|api_?key)", re.IGNORECASE | re.ASCII)
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# One escape stands for one character; of escapes above U+007F only the width matters here.
ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})"
                    r"|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
WRAPPED = re.compile(r"(?:[A-Za-z0-9+/]{16,}\r?\n[ \t]*)+[A-Za-z0-9+/]+")
NOT_BASE64 = re.compile(r"[^A-Za-z0-9+/_-]+")
# First bytes of gzip, zlib, bzip2, xz and Zstandard streams.
STREAM = re.compile(r"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\0|\x28\xb5\x2f\xfd")


class Layer(NamedTuple):
    """A text with the start and end in the original of every character, and the expansions before it."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    expansions: int = 0

    def key(self) -> tuple[bytes, int, int]:
        """Equal for equal texts from the same place."""
        return blake2b(self.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), int(self.starts[0]), int(self.ends[-1])


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of every credential written plainly in ``text``."""
    if KEYWORD.search(text):
        for found in ASSIGN.finditer(text):
            if found.end(1) - found.start(1) >= SECRET_LENGTH:
                yield found.start(), 0, found.end()
    for run in RUN.finditer(text):
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            for found in pattern.finditer(text, run.start(), run.end()):
                yield found.start(), kind, found.end()


def without_escapes(layer: Layer) -> Iterator[Layer]:
    """The layer with every escape replaced by its character, if it has any."""
    parts, at = [], 0
    kept = np.ones(len(layer.text), bool)
    for found in ESCAPE.finditer(layer.text):
        code = int(found[found.lastindex], 10 if found.lastindex == 7 else 16)
        parts += layer.text[at:found.start()], chr(code) if code < 0x110000 else "�"
        at = found.end()
        kept[found.start() + 1:at] = False
    if parts:
        first = np.flatnonzero(kept)
        last = np.append(first[1:], len(kept)) - 1
        yield Layer("".join(parts) + layer.text[at:], layer.starts[first], layer.ends[last], layer.expansions)


def without_base64(layer: Layer) -> Iterator[Layer]:
    """Every base64 run decoded, from each of its first four characters on.

    A run may begin with letters that belong to the text before it, so all four
    alignments are tried; a wrong one gives bytes without meaning, which match nothing.
    """
    runs = [(run.start(), np.arange(run.start(), run.end())) for run in RUN.finditer(layer.text)]
    for run in WRAPPED.finditer(layer.text) if "\n" in layer.text else ():
        gaps = np.ones(run.end() - run.start(), bool)
        for gap in NOT_BASE64.finditer(run[0]):
            gaps[gap.start():gap.end()] = False
        runs.append((run.start(), run.start() + np.flatnonzero(gaps)))
    for start, places in runs:
        letters = layer.text[start:int(places[-1]) + 1]
        if len(letters) > len(places):
            letters = NOT_BASE64.sub("", letters)
        letters = letters.replace("-", "+").replace("_", "/")
        for shift in range(4):
            size = len(letters) - shift
            size -= size % 4 == 1
            data = binascii.a2b_base64(letters[shift:shift + size] + "=" * (-size % 4))
            bit = 8 * np.arange(len(data))
            yield Layer(data.decode("latin-1"), layer.starts[places[shift + bit // 6]],
                        layer.ends[places[shift + (bit + 7) // 6]], layer.expansions)


def without_zeros(layer: Layer) -> Iterator[Layer]:
    """The layer without zero characters, which Latin text in UTF-16 has at every other place."""
    if "\0" in layer.text:
        kept = np.flatnonzero(np.array([c != "\0" for c in layer.text]))
        if len(kept):
            yield Layer(layer.text.replace("\0", ""), layer.starts[kept], layer.ends[kept], layer.expansions)


def _expanded(head: str, data: bytes) -> Generator[bytes, None, int]:
    """The content of a compressed stream in parts, as far as it can be read; returns the bytes behind it."""
    if head in "\x1f\x78":
        stream = zlib.decompressobj(47)
        left = data
        while not stream.eof and (part := stream.decompress(left, EXPANDED_PART)):
            yield part
            left = stream.unconsumed_tail
    elif head == "(":
        # Without a limit on its output, a stream is fed little at a time.
        stream = zstandard.ZstdDecompressor().decompressobj()
        for at in range(0, len(data), 64):
            yield stream.decompress(data[at:at + 64])
            if stream.eof:
                return len(data) - at - 64 + len(stream.unused_data)
    else:
        stream = bz2.BZ2Decompressor() if head == "B" else lzma.LZMADecompressor()
        left = data
        while not stream.eof and (part := stream.decompress(left, EXPANDED_PART)):
            yield part
            left = b""
    return len(stream.unused_data)


def _stream_length(head: str, data: bytes) -> int:
    """Bytes of a compressed stream at the start of ``data``; 0 if nothing can be read, all if it is damaged."""
    parts, readable = _expanded(head, data), False
    try:
        while True:
            readable |= bool(next(parts))
    except StopIteration as end:
        return (len(data) - max(end.value, 0)) * readable
    except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError, zstandard.ZstdError):
        return len(data) * readable


def without_compression(layer: Layer) -> Iterator[Layer]:
    """Every compressed stream expanded, all of it standing where the stream stands.

    Long contents come as overlapping layers, so memory stays bounded.
    """
    if layer.expansions >= MAX_EXPANSIONS:
        return
    for found in STREAM.finditer(layer.text):
        data = layer.text[found.start():].encode("latin-1", "replace")
        length = _stream_length(found[0][0], data)
        if not length:
            continue
        place = layer.starts[found.start()], layer.ends[found.start() + length - 1]
        tail = b""
        try:
            for part in _expanded(found[0][0], data):
                text = (tail + part).decode("latin-1")
                yield Layer(text, *(np.broadcast_to(np.int64(x), len(text)) for x in place), layer.expansions + 1)
                tail = text[-PART_OVERLAP:].encode("latin-1")
        except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError, zstandard.ZstdError):
            continue  # damaged from here on; what came before was read


UNWRAPPERS = (without_escapes, without_base64, without_zeros, without_compression)
ENCODED = re.compile("|".join(["%[0-9A-Fa-f]{2}", r"\\[uUx]", "&#", RUN.pattern, STREAM.pattern, "\0"]))


def find_credentials(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Credentials written plainly, and all including those behind encodings.

    Both lists hold (start, kind, end) in ascending order, positions in characters.
    """
    plain = sorted(matches(text))
    if not ENCODED.search(text):
        return plain, plain
    places = np.arange(len(text) + 1)
    layers = [Layer(text, places[:-1], places[1:])]
    seen, spans = {layers[0].key()}, set(plain)
    while layers:
        layer = layers.pop()
        for unwrap in UNWRAPPERS:
            for inner in unwrap(layer):
                if not inner.text or (key := inner.key()) in seen:
                    continue
                seen.add(key)
                spans.update((int(inner.starts[a]), kind, int(inner.ends[b - 1])) for a, kind, b in matches(inner.text))
                layers.append(inner)
    return plain, sorted(spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Credentials of every ``text``: ``doc_id``, ``plain`` and ``found``.

    Both are arrays of (start, kind, end), ordered by start and by the order of ``KINDS``;
    positions count characters, the end is exclusive.  ``plain`` holds those that stand in
    the text as it is, ``found`` also those behind encodings.  NULL and empty texts have
    none.  Rows stay as they come, repeated ones included; other columns are ignored.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def named(found: list[tuple[int, int, int]]) -> list[dict]:
        return [{"start": a, "kind": KINDS[kind], "end": b} for a, kind, b in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            raw = data.tobytes()
            found = [find_credentials(raw[a:b].decode()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                   "plain": pa.array([named(x) for x, _ in found], spans),
                                   "found": pa.array([named(x) for _, x in found], spans)})

    kind = "array<struct<start: long, kind: string, end: long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, plain {kind}, found {kind}")


def document_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of plain credentials of each kind, their digest, and all spans."""
    found = scan_documents(table(spark, sf_dir, "documents"))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("plain").cast("binary"), 256).alias("base_sha256"),
                        joined("found").alias("spans"))
