"""Sharding against an exhaustive search over all contiguous cuts."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from larder.llm.sharding import shard_bounds, shard_documents, sharded_documents


@pytest.mark.parametrize("seed", range(6))
def test_largest_shard_is_the_smallest_possible(spark, seed):
    rng = random.Random(seed)
    groups = {rng.randrange(1 << rng.choice([12, 59, 60])): rng.choice([1, 3, 9, 40, 300]) for _ in range(14)}
    order = sorted(groups)
    bounds = shard_bounds(spark.createDataFrame(list(groups.items()), "place long, size long"), 4)
    largest = lambda cuts: max(sum(groups[x] for x in order if a <= x < b) for a, b in zip([0, *cuts], [*cuts, 1 << 60]))
    assert len(bounds) <= 3
    assert largest(bounds) == min(largest(cuts) for cuts in combinations(order, 3))


def test_many_groups_are_looked_into_step_by_step(spark):
    groups = spark.range(50_000).selectExpr("id * 1000003 % (1L << 42) as place", "id % 7 + 1 as size")
    bounds = shard_bounds(groups, 8)
    sizes = [0] * 8
    total = 0
    for row in groups.collect():
        sizes[sum(row.place >= x for x in bounds)] += row["size"]
        total += row["size"]
    assert max(sizes) <= total / 8 + 7


def check(rows, texts):
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        text = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[row.shard].append(row.slot)
        shards[text].add(row.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in shards.values())
    assert set(slots) <= set(range(8))


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "copy", 4: "copy", 5: "é" * 9000}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()] + [(5, texts[5], "x")], "doc_id long, text string, place string")
    rows = shard_documents(spark, docs).collect()
    assert len(rows) == 6
    check(rows, texts)
    assert shard_documents(spark, docs.limit(0)).count() == 0


def test_table(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = sharded_documents(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    sizes = defaultdict(int)
    for row in rows:
        sizes[row.shard] += row.size
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * sum(sizes.values()) / 8
