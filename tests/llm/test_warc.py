"""Archives: exact round trips, deterministic files and revisit records."""

import gzip
import hashlib
import os
from collections import Counter

from pyarrow import fs

from larder.llm.warc import archived_pages, read_archives, shard_starts, write_archives
from larder.session import new_work_dir


def expected(rows):
    """Plain rule for (page_id, bytes, digest, type, refers_to)."""
    payloads = [(r.page_id, (r.html or "").encode()) for r in rows]
    first = {}
    for page_id, payload in payloads:
        first[payload] = min(first.get(payload, page_id), page_id)
    for page_id, payload in payloads:
        again = len(payload) >= 100 and page_id > first[payload]
        yield (page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
               first[payload] if again else None)


def found(rows):
    return Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)


def test_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        sf_dir = os.path.join(data_root, name)
        pages = spark.read.parquet(f"{sf_dir}/pages.parquet").collect()
        assert found(archived_pages(spark, sf_dir).collect()) == Counter(expected(pages))


def pages_with_copies(spark):
    # Made-up pages: copies of a long and a short one, NULLs, line breaks in an address.
    rows = [(i, f"http://h/{i}", "long page é" * 30 if i % 3 == 0 else f"page {i} " * 50) for i in range(1, 60)]
    rows += [(100, None, None), (101, "a\r\nb%0A", ""), (102, "x", "short"), (103, "x", "short"), (104, "x", "\r\n\r\n" * 9000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "7 as shard")


def test_same_files_every_time_and_whole_payloads(spark):
    pages = pages_with_copies(spark)
    contents = []
    for parts in (1, 7):
        folder = new_work_dir(spark, "test-archives")
        manifest = write_archives(spark, pages.repartition(parts), folder, file_bytes=300).collect()
        system, root = fs.FileSystem.from_uri(folder)
        files = {}
        for row in manifest:
            with system.open_input_stream(f"{root}/{row.name}", compression=None) as file:
                files[row.name] = file.read()
            assert (len(files[row.name]), hashlib.sha256(files[row.name]).hexdigest()) == (row.bytes, row.sha256)
            assert gzip.decompress(files[row.name]).startswith(b"WARC/1.1\r\n")
        left = [x.base_name for x in system.get_file_info(fs.FileSelector(root))]
        assert sorted(left) == sorted([*files, "manifest.parquet"])
        contents.append(files)
        rows = read_archives(spark, folder).collect()
        assert found(rows) == Counter(expected(pages.collect()))
        assert {r.page_id: r.url for r in rows} == {r.page_id: r.url for r in pages.collect()}
        texts = {r.page_id: (r.html or "").encode() for r in pages.collect()}
        assert all(bytes(r.payload) == texts[r.page_id] for r in rows if r.record_type == "response")
    assert contents[0] == contents[1] and len(contents[0]) > 24


def test_no_pages(spark):
    folder = new_work_dir(spark, "test-archives")
    assert write_archives(spark, pages_with_copies(spark).limit(0), folder).count() == 0
    assert read_archives(spark, folder).count() == 0


def test_shards_of_200_terabytes_with_an_outlying_id(spark):
    # Sizes alone are made up: 40,000 pages of 5 GB, and one small page far away.
    keys = spark.range(40_000).selectExpr("id as place", "5000000000 as payload_bytes")
    far = spark.createDataFrame([(-2 ** 62, 9), (2 ** 63 - 1, 9)], keys.schema)
    starts = shard_starts(keys.union(far), 1 << 30)
    held = [b - a for a, b in zip(starts, starts[1:])]
    assert len(starts) > 6000 and max(held[1:-1]) <= 8
    assert shard_starts(keys.limit(0), 1 << 30) == []


def test_many_pages_without_an_id_are_spread(spark, tmp_path):
    pages = spark.range(400).selectExpr("nullif(id, id) as page_id", "'u' as url", "repeat(cast(id as string), 60) as html")
    manifest = write_archives(spark, pages, (tmp_path / "out").as_uri())
    assert manifest.count() > 12
    assert read_archives(spark, (tmp_path / "out").as_uri()).where("page_id is null").count() == 400
