"""Linked vectors against a comparison of all pairs."""

import os

import numpy as np
import pytest

from larder.llm import near_vectors as module
from larder.llm.near_vectors import in_at_least, near_embeddings, near_vectors


def plain(rows, similarity=0.93):
    good = [r for r in rows if r.label is not None and r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    links, group = {r.vec_id: 0 for r in rows}, {r.vec_id: r.vec_id for r in rows}
    for label in {(r.label, len(r.embedding)) for r in good}:
        own = [r for r in good if (r.label, len(r.embedding)) == label]
        x = np.array([r.embedding for r in own], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= similarity
        np.fill_diagonal(near, False)
        tops = np.array([r.vec_id for r in own])
        while True:
            lower = np.minimum(tops, np.where(near, tops[None, :], tops.max()).min(axis=1))
            if (lower == tops).all():
                break
            tops = lower
        for r, n, t in zip(own, near.sum(axis=1), tops):
            links[r.vec_id], group[r.vec_id] = int(n), int(t)
    return {k: (links[k], group[k]) for k in links}


@pytest.mark.parametrize("size", [1, 2, 3, 7, 48])
def test_bits_counted_over_sets(size):
    bits = np.random.default_rng(size).integers(0, 2, (size, 3, 128)).astype(bool)
    sets = [np.packbits(x, axis=1).view(np.uint64) for x in bits]
    for needed in range(size + 2):
        got = np.unpackbits(in_at_least(sets, needed).view(np.uint8), axis=1).astype(bool)
        assert (got == (bits.sum(axis=0) >= needed)).all()


@pytest.mark.parametrize("block", [8192, 90])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = np.random.default_rng(block)
    centres = rng.standard_normal((40, 32))
    vectors = [(c + rng.standard_normal(32) * rng.choice([0.05, 0.2, 0.3])).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, x, None if i % 50 == 7 else i % 3 // 2, "x") for i, x in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark, table).collect()}
    assert got == plain(table.collect())


def test_no_vectors(spark):
    assert near_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_table(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.1")
    got = near_embeddings(spark, sf_dir).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain(spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect())
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
