"""Near-duplicate groups against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pytest

from larder.llm.near_text import (REGISTERS, likely_similar, near_documents, near_groups, pairs_sharing_rare_shingles, shingle_sets,
                                   sketch)


def plain_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))}


def plain_groups(texts, words, percent):
    """Smallest id reachable by links, from all pairs that share a shingle."""
    sets = {k: plain_set(v, words) for k, v in texts.items()}
    group = {k: k for k in texts}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    holders = {}
    for k, x in sets.items():
        for s in x:
            holders.setdefault(s, []).append(k)
    tried = set()
    for ks in holders.values():
        for i, a in enumerate(ks):
            for b in ks[i + 1:]:
                if (a, b) not in tried:
                    tried.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        a1, b1 = sorted((top(a), top(b)))
                        group[b1] = a1
    return {k: (len(sets[k]), top(k)) for k in texts}


def buffer(texts):
    raw = [x.encode() for x in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def test_shingles_do_not_depend_on_place_or_neighbours():
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "B", "b", " ", "\n", "\x0b", "\xa0", "é", "word "], k=rng.randrange(30))) for _ in range(500)]
    sizes = [len(x) for x in shingle_sets(*buffer(texts), 3)]
    assert sizes == [len(plain_set(x, 3)) for x in texts]
    alone = [shingle_sets(*buffer([x]), 3)[0] if x else np.zeros(0, np.uint64) for x in texts]
    assert all((a == b).all() for a, b in zip(alone, shingle_sets(*buffer(texts), 3), strict=True))


def test_registers_merge_and_follow_similarity():
    rng = np.random.default_rng(3)
    values = [rng.integers(0, 2 ** 63, 4000).astype(np.uint64) for _ in range(200)]
    for overlap in (0.5, 0.9):
        shared = int(2 * 1000 * overlap / (1 + overlap))
        left, right = [x[:1000] for x in values], [x[1000 - shared:2000 - shared] for x in values]
        a, b = sketch(left), sketch(right)
        assert abs((a == b).mean() - overlap) < 0.02
        assert (np.maximum(a, b) == sketch([np.union1d(x, y) for x, y in zip(left, right, strict=True)])).all()
        size = np.full(200, 1000.0)
        assert likely_similar(a, b, size, size, overlap).all()
        assert not likely_similar(a, sketch([x[2000:3000] for x in values]), size, size, 0.5).any()
    assert a.shape[1] == REGISTERS


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, words, percent):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts, key = {}, 0
    for _ in range(60):  # made-up families of copies with a few words changed, some near the limit
        base = rng.choices(vocabulary, k=rng.choice([2, 12, 60, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 50 + 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[key], key = " ".join(copy), key + 1
    texts |= {key: None, key + 1: "", key + 2: " \n", key + 3: "w1", key + 4: "W1 ", key + 5: "long " * 60_000}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(spark, docs, words, percent).collect()}
    assert got == plain_groups(texts, words, percent)


def test_template_texts_are_not_compared_with_each_other(spark):
    """Texts made up from one template, each with three words of its own, and a few real copies."""
    texts = {}
    for k in range(300):
        words = [f"b{i}" for i in range(100)]
        words[10], words[40], words[70] = f"x{k}", f"y{k}", f"z{k}"
        texts[k] = " ".join(words)
    texts |= {300 + k: texts[50 * k] + " more" for k in range(3)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    plain = plain_groups(texts, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(spark, docs, 3, 85).collect()} == plain

    sets = [(k, x.tobytes()) for k, x in zip(texts, shingle_sets(*buffer(texts.values()), 3), strict=True)]
    places = spark.createDataFrame([(k, k, plain[k][0]) for k in texts], "doc_id long, component long, n_shingles long")
    pairs = pairs_sharing_rare_shingles(spark.createDataFrame(sets, "doc_id long, shingles binary"), places, 85)
    assert {tuple(r) for r in pairs.collect()} == {(0, 300), (50, 301), (100, 302)}


def test_no_documents(spark):
    assert near_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = near_documents(spark, sf_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
