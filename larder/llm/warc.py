"""Writing pages as WARC archives, and reading archives back.

Records are sorted by page id and cut into shards by a rule that depends on the data
alone, so the same pages always give the same files.  A task writes its shards under
temporary names and rolls to a new file by compressed size.  A first manifest lists the
files of the attempts that succeeded; only these are renamed, and the final manifest,
written last, is what readers go by.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import stored, table
from larder.session import new_work_dir

#: Equal payloads below this size are stored again instead of referring to the first.
MIN_REVISIT_BYTES = 100
SHARD_BYTES = 1 << 30
#: A task writes one shard.  Beyond these numbers shards get smaller or larger than asked.
LEAST_SHARDS, MOST_SHARDS = 24, 8192
FILE_BYTES = 1 << 30
COMPRESSION = 6
STRETCH_BITS = 15

MANIFEST_SCHEMA = "name string, temporary string, records long, bytes long, sha256 string"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str) -> int | None:
    number = uri.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, payload_bytes: int,
                 digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; ``payload`` is None for a revisit, which keeps the HTTP header only."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {payload_bytes}\r\n\r\n").encode() + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}",
             f"WARC-Record-ID: {_page_uri(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if payload is None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_page_uri(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
              f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of :data:`RECORD_SCHEMA` from one uncompressed record, its digests checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if "sha256:" + hashlib.sha256(block).hexdigest() != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": _page_of(fields["WARC-Record-ID"]),
            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "record_type": fields["WARC-Type"],
            "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest, "payload": None if revisit else payload}


def _payloads(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha2(payload, 256).alias("payload_digest"))


def shard_starts(keys: DataFrame, shard_bytes: int) -> list[int]:
    """The first ``place`` of every shard but the first; shards hold about equal bytes.

    Sums over stretches of the places are looked into again where they are heavy, so one
    far outlying place doesn't gather all others in a shard.  Rows of one place stay together.
    """
    size = F.sum(F.col("payload_bytes") + 1)
    low, high, total = keys.agg(F.min("place"), F.max("place"), size).first()
    if total is None:
        return []
    count = min(MOST_SHARDS, max(LEAST_SHARDS, -(-total // shard_bytes)))
    bits, wanted, stretches = ((high - low) >> STRETCH_BITS).bit_length(), F.lit(True), {}
    while True:
        stretch = F.shiftright("place", bits)
        sizes = dict(keys.where(wanted).groupBy(stretch).agg(size).collect())  # about 2 ** STRETCH_BITS rows
        heavy = {k for k, held in sizes.items() if bits and 2 * held * count > total}
        stretches |= {k << bits: held for k, held in sizes.items() if k not in heavy}
        if not heavy:
            break
        wanted = stretch.isin(sorted(heavy))
        bits = max(0, bits - max(1, STRETCH_BITS - len(heavy).bit_length()))
    starts, shard, before = [], 0, 0
    for place in sorted(stretches):
        if before * count // total > shard:
            starts.append(place)
            shard = before * count // total
        before += stretches[place]
    return starts


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` and return the manifest.

    ``folder`` is a new folder that all executors reach by a URI which pyarrow's file systems
    know.  The payload is ``html`` in UTF-8 (NULL: empty).  Of equal payloads of at least 100
    bytes the record with the smallest page id is a response and the others revisit it;
    rows repeated whole repeat their record.  An empty table gives an empty manifest.
    """
    rows = _payloads(pages)
    keys = stored(spark, rows.select("page_id", "payload_bytes", "payload_digest"), "payloads")
    place = F.coalesce("page_id", F.xxhash64("payload_digest"))  # pages without an id are spread by their content
    starts = np.array(shard_starts(keys.withColumn("place", place), shard_bytes), np.int64)

    @F.arrow_udf("int")
    def shard_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, places.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    first = (keys.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("page_id") > F.col("first")
    rows = rows.join(stored(spark, first, "originals"), "payload_digest", "left")
    rows = (rows.withColumn("refers_to", F.when(revisits, F.col("first")))
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
            .withColumn("shard", shard_of(place))
            .repartitionById(len(starts) + 1, "shard").sortWithinPartitions("shard", "page_id", "url", "payload_digest"))
    run_folder = f"{folder}/_temporary-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, target, shard, part, done = uuid.uuid4().hex, None, None, 0, []
        system, root = fs.FileSystem.from_uri(run_folder)
        system.create_dir(root, recursive=True)

        def close() -> None:
            target.close()
            done.append({"name": f"pages-{shard:06d}-{part:04d}.warc.gz", "temporary": name,
                         "records": count, "bytes": size, "sha256": whole.hexdigest()})

        for batch in batches:
            for row in batch.to_pylist():
                if target and (row["shard"] != shard or size >= file_bytes):
                    close()
                    target = None
                if target is None:
                    part = part + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    name = f"{attempt}-{shard}-{part}"
                    target = system.open_output_stream(f"{root}/{name}", compression=None)
                    count, size, whole = 0, 0, hashlib.sha256()
                record = record_bytes(row["page_id"], row["url"], row["payload"], row["payload_bytes"],
                                      row["payload_digest"], row["refers_to"], date)
                packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                target.write(member)
                whole.update(member)
                count, size = count + 1, size + len(member)
        if target:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    written = stored(spark, rows.select("page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to", "shard")
                     .mapInArrow(write, MANIFEST_SCHEMA), "written")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        temporary = run_folder.rpartition("/")[2]
        for batch in batches:
            for row in batch.to_pylist():
                source = f"{root}/{temporary}/{row['temporary']}"
                if system.get_file_info(source).type == fs.FileType.File:  # else a lost attempt has moved it already
                    system.move(source, f"{root}/{row['name']}")
            yield batch

    written.mapInArrow(publish, MANIFEST_SCHEMA).drop("temporary").write.parquet(f"{folder}/manifest.parquet")
    system, root = fs.FileSystem.from_uri(run_folder)
    if system.get_file_info(root).type == fs.FileType.Directory:
        system.delete_dir(root)  # what failed attempts of this run left
    return spark.read.parquet(f"{folder}/manifest.parquet")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` lists, digests checked."""
    names = spark.read.parquet(f"{folder}/manifest.parquet").select("name")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                for record in _members(system, f"{root}/{name}"):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A task per file: by its few bytes alone the list would be read in one.
    return names.repartition(max(1, names.count())).mapInArrow(read, RECORD_SCHEMA)


def _members(system: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one record each."""
    with system.open_input_stream(path, compression=None) as source:
        unpacker, parts = zlib.decompressobj(31), []
        while chunk := source.read(1 << 20):
            while chunk:
                parts.append(unpacker.decompress(chunk))
                chunk = unpacker.unused_data
                if unpacker.eof:
                    yield b"".join(parts)
                    unpacker, parts = zlib.decompressobj(31), []
        if parts:
            raise ValueError(f"{path} ends inside a record")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ``pages`` as archives and report each record as read back from them."""
    folder = new_work_dir(spark, "archives")
    write_archives(spark, table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).drop("payload", "url")
