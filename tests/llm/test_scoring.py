"""Pseudo-likelihood: natural order scores above shuffled order on texts the model has not seen."""

import math
import random
from collections import Counter

import numpy as np

from larder.llm import scoring
from larder.llm.scoring import CLASSES, EDGE, FREQUENT, learn, neighbours, score_documents


def sentences(rng, n):
    """Made-up text with a fixed word order."""
    kinds = [["the", "a", "one"], ["cat", "dog", "man", "fish"], ["sees", "eats", "has"], ["small", "red", "old"], ["trees.", "cars.", "bones."]]
    return " ".join(rng.choice(kinds[i % 5]) for i in range(5 * n))


def test_order_matters_on_held_out_texts(spark):
    rng = random.Random(1)
    model = learn(spark.createDataFrame([(i, sentences(rng, 40)) for i in range(60)], "doc_id long, text string"))
    assert np.allclose(np.exp(model.table).sum(axis=2), 1, atol=1e-4)
    fresh = [sentences(rng, 20) for _ in range(20)]
    mixed = [" ".join(rng.sample(x.split(), 100)) for x in fresh]
    rows = score_documents(spark.createDataFrame(list(enumerate(fresh + mixed)), "doc_id long, text string"), model).collect()
    mean = {r.doc_id: r.mean_log_likelihood for r in rows}
    assert all(mean[i] > mean[i + 20] + 0.5 for i in range(20))
    assert all(mean[i] > -2.0 for i in range(20))  # guessing among three to four words costs about 1.2


def test_neighbours_stay_within_texts():
    edge = CLASSES - 1
    found = neighbours(np.array([1, 2, 3, 4]), np.array([0, 3, 0, 1, 0]))
    assert [(x // CLASSES ** 2, x // CLASSES % CLASSES, x % CLASSES) for x in found.tolist()] == [
        (edge, 2, 1), (1, 3, 2), (2, edge, 3), (edge, edge, 4)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, " \n", 1), (3, "one", 1), (3, "one", 1), (4, "one two " * 50_000, None)],
                                 "doc_id long, text string, n_words int")
    rows = sorted((r.doc_id, r.n_words, r.mean_log_likelihood is None, r.log_likelihood <= 0) for r in score_documents(docs).collect())
    assert rows == [(1, 0, True, True), (2, 0, True, True), (3, 1, False, True), (3, 1, False, True), (4, 100_000, False, True)]
    assert score_documents(docs.limit(0)).count() == 0


def test_every_word_has_its_own_share(spark, monkeypatch):
    """Scores equal those of plain word counts, also for words that tasks don't hold."""
    monkeypatch.setattr(scoring, "COMMON_PART", 3000)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randrange(200))) for _ in range(80)]
    docs = spark.createDataFrame([(i % 70, x) for i, x in enumerate(texts)], "doc_id long, text string")
    model = learn(docs)
    counts = Counter(word for text in texts for word in text.split())
    assert model.words.count() == len(counts) > len(model.vocabulary.common) > FREQUENT

    def coded(word):
        words, endings, _ = scoring.hashed_words(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))
        return int(model.vocabulary.classes(words, endings)[0])

    group = {word: coded(word) for word in [*counts, "unseen7"]}
    assert sorted(counts[w] for w, c in group.items() if c < FREQUENT) == sorted(counts.values())[-FREQUENT:]
    size = Counter()
    for word, n in counts.items():
        size[group[word]] += n + 1

    def plain(text):
        classes = [EDGE, *(group[w] for w in text.split()), EDGE]
        return sum(model.table[classes[k], classes[k + 2], classes[k + 1]]
                   + math.log((counts[w] + 1) / (size[classes[k + 1]] + (classes[k + 1] >= FREQUENT))) for k, w in enumerate(text.split()))

    more = docs.union(spark.createDataFrame([(99, "w1 unseen7 w2")], docs.schema))
    found = sorted((r.doc_id, r.log_likelihood) for r in score_documents(more, model).collect())
    assert np.allclose(found, sorted([*((i % 70, plain(x)) for i, x in enumerate(texts)), (99, plain("w1 unseen7 w2"))]), atol=1e-2)
