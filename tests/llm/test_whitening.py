"""Whitening equals numpy on the distinct vectors, on rows made up here."""

import numpy as np
import pytest

from larder.llm.whitening import exact_sums, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def reference(vectors, by_copies=False):
    """Grid vectors, sums, variances and whitened rows computed plainly."""
    grid = np.floor(np.float64(vectors) * 256).astype(int)
    distinct, copies = np.unique(grid, axis=0, return_counts=True)
    weight = copies if by_copies else np.ones(len(distinct), int)
    n, sums = int(weight.sum()), weight @ distinct
    centred = distinct - sums / n
    variance, direction = np.linalg.eigh((centred * weight[:, None]).T @ centred / n)
    lead = np.argsort(-variance)[:4]
    whitened = (grid - sums / n) @ direction[:, lead] / np.sqrt(variance[lead])
    deviation = [sum(int(n * a - b) ** 2 for a, b in zip(row, sums, strict=True)) for row in grid.tolist()]
    return n, deviation, whitened, variance[lead] / variance.sum()


@pytest.mark.parametrize("by_copies", [False, True])
def test_equals_numpy_with_many_copies(spark, by_copies):
    random = np.random.default_rng(1)
    base = (random.normal(size=(60, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32)
    vectors = np.concatenate([base, np.repeat(base[:1], 300, 0), base[5:20]])
    rows = [(i, v.tolist(), None, "clash") for i, v in enumerate(vectors)]
    unusable = [(900, None, 1, ""), (901, [1.0] * 5 + [None], 1, ""), (902, [1.0] * 5 + [float("nan")], 1, ""),
                (903, [float("-inf")] * 6, 1, "")]
    found = {r.vec_id: r for r in whiten(spark, spark.createDataFrame(rows + unusable, SCHEMA), by_copies=by_copies).collect()}
    n, deviation, whitened, explained = reference(vectors, by_copies)
    assert sorted(found) == list(range(len(vectors)))
    got = np.array([found[i].whitened for i in range(len(vectors))])
    signs = np.sign((got * whitened).sum(0))
    assert np.allclose(got * signs, whitened, atol=1e-9)
    assert [int(found[i].deviation) for i in range(len(vectors))] == deviation
    assert np.allclose(found[0].explained, explained, rtol=1e-9)
    assert all(r.n == n and r.identity_error < 1e-9 for r in found.values())


def test_sums_are_exact_beyond_64_bits():
    x = np.array([[2 ** 62, -5], [2 ** 62, -2 ** 63], [2 ** 62, 1]])
    assert exact_sums(x, np.array([1, 2, 3])) == [6 * 2 ** 62, -2 - 2 ** 64]


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([(1, None, 1, "")], 0), ([(1, [], 1, "")], 0), ([(1, [0.5, 2.0], 1, ""), (2, [0.5, 2.0], 1, "")], 0),
    ([(1, [0.5, 2.0], 1, ""), (1, [0.5], 1, ""), (None, [0.5], 1, "")], 1),
    ([(1, [1e30, 2.0], 1, ""), (2, [-1e30, 1.0], 1, "")], 1)])
def test_odd_tables(spark, rows, components):
    found = whiten(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == (len(rows) if components else 0)
    assert all(len(r.whitened) == components for r in found)
