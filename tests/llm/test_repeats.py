"""Repeated passages against a table of all earlier strings."""

import hashlib
import os
import random

import pytest

from larder.llm import repeats
from larder.llm.repeats import texts_without_repeats, unrepeated_documents, without_repeats


def plain(texts, length=100):
    """(bytes, removed, runs, digest of the rest) by looking up every string."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            string = raw[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(string)
        runs = bytes(gone).replace(b"\0", b" ").split()
        kept = bytes(x for x, cut in zip(raw, gone) if not cut)
        out[doc_id] = (len(raw), sum(gone), len(runs), hashlib.sha256(kept).hexdigest())
    return out


def found(spark, docs):
    from pyspark.sql import functions as F
    rows, kept, n_spans = without_repeats(spark, docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return {r.doc_id: (r.size, r.size - len(r.kept), r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in rows.select("doc_id", size.alias("size"), kept.alias("kept"), n_spans.alias("n_spans")).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_planted_passages(spark, seed):
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [word(rng.choice([40, 95, 99, 100, 101, 130, 260, 900])) for _ in range(12)]
    texts = {}
    for i in range(150):  # made-up texts that share passages whole, in part, and with a byte changed
        parts = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            if rng.random() < 0.4:
                cut = rng.randrange(len(passage))
                passage = rng.choice([passage[cut:], passage[:cut], passage[:cut] + "X" + passage[cut + 1:]])
            parts += [word(rng.choice([0, 1, 30, 200])), passage]
        texts[i * 3] = "".join(parts)
    texts |= {1: None, 2: "", 4: "a" * 700, 5: "ab" * 300, 7: texts[3] + "", 1000: texts[3], 1001: "xyz" * 40_000}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, place int")
    expected, got = plain(texts), found(spark, docs.repartition(5))
    assert {k: (got[k], expected[k]) for k in expected if got.get(k) != expected[k]} == {}


def test_no_documents(spark):
    assert found(spark, spark.createDataFrame([], "doc_id long, text string")) == {}


def test_table(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in unrepeated_documents(spark, sf_dir).collect()}
    assert got == plain(texts)


@pytest.mark.parametrize("most", [0, 20])
def test_a_common_line_is_never_sorted_in_one_task(spark, monkeypatch, most):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdé \n", k=n))
    line, ends = word(60), [word(50) for _ in range(5)]
    # Made-up texts with one line in common, most of them with surroundings of their own.
    texts = {i: word(rng.randrange(90)) + rng.choice(["", "x", *ends]) + line + rng.choice(["", "y", *ends]) + word(70) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    sorted_rows, with_bytes = [], repeats._with_bytes

    def watched(docs, anchors):
        sorted_rows.append(max((r["count"] for r in anchors.groupBy("anchor").count().collect()), default=0))
        return with_bytes(docs, anchors)

    monkeypatch.setattr(repeats, "_with_bytes", watched)
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (most,))
    expected, got = plain(texts), found(spark, docs)
    assert {k: (got[k], expected[k]) for k in expected if got.get(k) != expected[k]} == {}
    assert sorted_rows[0] > most >= sorted_rows[-1]


def test_texts_pass_through_python_once(spark):
    rng = random.Random(4)
    passage = "é" + "".join(rng.choices("abcd ", k=120)) + "é"
    # Made-up texts: one repeats whole, one with half a letter more than the passage (é and è share their first byte).
    rows = [(1, "one " + passage, 0), (2, passage, 0), (3, passage[:-1] + "è end", 0), (4, None, None), (5, " ", 0), (6, "plain", 0)]
    cut = texts_without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert {(r.doc_id, r.text, r.n_chars) for r in cut.collect()} == {
        (1, "one " + passage, 126), (3, " end", 4), (4, None, None), (5, " ", 1), (6, "plain", 5)}
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1
