"""Packing: token ids against the tokenizer, placement laws, and bounds against exhaustive search."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.packing import WordTokenizer, best_fit, default_tokenizer, pack, pack_documents, packed_documents, sequence_bound


def check_places(rows, capacity=4096):
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_word_ids_equal_whole_text_ids():
    library = Tokenizer.from_file(default_tokenizer())
    rng = random.Random(5)
    # Made-up strings of letters, accents, odd white space and marks of the tokenizer itself.
    texts = ["".join(rng.choices(["a", "The", " ", "\n", "é", "é", " ́", "'s", "7", "!?", "\xa0", " ", "\x1c", "\x0b",
                                  "<|endoftext|>", "你", "\U0001f600", "İ"], k=rng.randrange(20))) for _ in range(600)]
    words = WordTokenizer(library.to_str())
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def fewest(lengths, capacity):
    """The least number of sequences, by trying every placement."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= lengths[k]:
                place(k + 1, [*rooms[:i], room - lengths[k], *rooms[i + 1:]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    rng = random.Random(7)
    for _ in range(150):
        capacity = rng.choice([10, 13, 24])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        optimum = fewest(lengths, capacity)
        assert np.ceil(sequence_bound(np.bincount(lengths, minlength=capacity + 1)) - 1e-9) <= optimum
        assert len(best_fit(np.array(lengths), capacity)[2]) >= optimum


def test_exchange_between_partitions(spark):
    rng = random.Random(11)
    lengths = [rng.randint(1, 100) for _ in range(2000)]
    pieces = spark.createDataFrame([(i, x) for i, x in enumerate(lengths)], "doc_id long, length long")
    first = sum(len(best_fit(np.array(lengths[k:k + 100]), 100)[2]) for k in range(0, 2000, 100))
    rows = pack(spark, pieces, capacity=100, per_partition=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000))
    assert check_places(rows, 100) < first


@pytest.mark.parametrize("empty", [False, True])
def test_documents_with_odd_rows(spark, empty):
    rows = [(1, None, 1), (2, "", 2), (3, "same", 3), (3, "same", 3), (4, "word " * 9000, None)]
    docs = spark.createDataFrame([] if empty else rows, "doc_id long, text string, sequence_id int")
    got = pack_documents(spark, docs).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in got) == ([] if empty else [
        (1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 2), (3, 0, 0, 2), (4, 0, 0, 4096), (4, 1, 4096, 4096), (4, 2, 8192, 809)])
    check_places(got)


def test_table(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_file(default_tokenizer())
    expected = set()
    for row in spark.read.parquet(f"{sf_dir}/documents.parquet").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            part = np.array(ids[k:k + 4096], "<u4")
            expected.add((row.doc_id, k // 4096, k, len(part), zlib.crc32(part.tobytes())))
    got = packed_documents(spark, sf_dir).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got} == expected
    assert check_places(got) <= -(-sum(x[3] for x in expected) // 4096) + 1
