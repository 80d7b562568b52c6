"""Alignments equal a plain version that tokenises whole texts and compares all pairs."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm.alignment import Aligner, align_documents, byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
FIRST = Tokenizer.from_file(BYTES)
FIRST.encode_special_tokens = True
SECOND = SentencePieceProcessor(model_file=PIECES)
LETTERS = byte_letters()
BOTH = Aligner(FIRST.to_str(), SECOND.serialized_model_proto())


def plain_groups(text):
    """Groups of (A ids, B ids) of a whole text, from the ends of its tokens."""
    if not text:
        return []
    a, b = FIRST.encode(" " + text, add_special_tokens=False).ids, SECOND.encode(text)
    as_bytes = [bytes(LETTERS[c] for c in FIRST.id_to_token(x)) for x in a]
    pieces = [SECOND.id_to_piece(x) for x in b]
    bs_bytes = [bytes([int(p[3:5], 16)]) if SECOND.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, pieces)]
    if not b"".join(as_bytes) == b"".join(bs_bytes) == (" " + text).encode():
        return []

    def ends(parts):
        at = 0
        return [at := at + len(part) for part in parts]

    ends_a, ends_b = ends(as_bytes), ends(bs_bytes)
    cuts = sorted(set(ends_a) & set(ends_b))
    return [([x for x, e in zip(a, ends_a) if low < e <= high], [x for x, e in zip(b, ends_b) if low < e <= high])
            for low, high in zip([0, *cuts], cuts)]


def joined(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def digest(groups):
    return sha256(joined(groups).encode()).hexdigest() if groups else ""


def expected(rows):
    """All returned columns by the definition, with every pair of occurrences written out."""
    groups = [plain_groups(text) for _, text in rows]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return sorted((-1 if doc is None else doc, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found),
                   sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found), digest(g))
                  for (doc, _), g, found in zip(rows, groups, links))


TEXT = st.lists(st.sampled_from(["word", "Wörter", " ", "  ", "\n", "\r\n", ";\r\n", "\t", "'s", "don't", "123", "<s>", "<|endoftext|>",
                                 "</s>", "\x1c", "\x85", "　", "日本語", "😀", "ﬁ", "\0", "a", ".", "...", "})", ">\r", " \r", "\xa0"])
                | st.text(max_size=3), max_size=15).map("".join)


@settings(max_examples=500, deadline=None)
@given(TEXT)
def test_groups_equal_those_of_whole_texts(text):
    measures, found, starts, pairs, times = BOTH.align(["one two", text, "three"])
    groups = plain_groups(text)
    assert found[1] == digest(groups)
    links = Counter((x, y) for a, b in groups for x in a for y in b)
    assert [int(x[1]) for x in measures.values()] == [sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total()]
    mine = slice(starts[1], starts[2])
    assert {divmod(int(p), len(SECOND)): int(n) for p, n in zip(pairs[mine], times[mine])} == links


@pytest.mark.parametrize("broadcast_pairs", [0, 20, 200_000])
def test_counts_equal_all_pairs(spark, broadcast_pairs):
    words = "the cat sat on a mat with étrange 東京 tokens; unbelievably-long 12345 ()\r\n".split(" ")
    rows = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 9 + i % 5))) for i in range(60)]
    rows += [(100 + i, "the same text in many copies") for i in range(60)]
    rows += [(300, None), (301, ""), (302, "has ▁ inside"), (303, "a" * 5000), (304, "a" * 5000), (None, "no id"), (0, "repeated id")]
    docs = spark.createDataFrame([(doc, text, "clash", 1) for doc, text in rows], "doc_id long, text string, pairs string, copies int")
    found = align_documents(spark, docs, BYTES, PIECES, broadcast_pairs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in found) == expected(rows)


def test_empty_table(spark):
    assert align_documents(spark, spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count() == 0
