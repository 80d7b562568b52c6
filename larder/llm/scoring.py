"""Scoring documents by masked pseudo-likelihood.

Every word is hidden in turn and predicted from the words on both its sides; the sum of
the logarithms scores the document.  A word's probability is that of its class, given by a
small network over the neighbouring classes, times its share of the class in the corpus.
Frequent words are classes of their own; others are classed by their ending.

Every distinct word of the corpus is counted into a stored table that grows with it.  Common
words, of which there can only be so many, are looked up inside the tasks; the others are
joined with that table.

The network has to see each combination of two neighbours and a middle only once, with the
number of times it occurs.  So the tasks count combinations over the whole corpus, and
training time does not depend on its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import stored, table, text_slices
from larder.llm.near_text import word_hashes

ENDINGS = 64
FREQUENT = 63
#: Classes: frequent words, endings, and the edge of a text.
CLASSES = FREQUENT + ENDINGS + 1
EDGE = CLASSES - 1
HIDDEN = 24
STEPS = 150
#: A word is common if it makes up at least this part of all words, so there are at most as many common words.
COMMON_PART = 500_000


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash and the ending (below :data:`ENDINGS`) of every word, and words per text."""
    hashes, ends, counts = word_hashes(data, offsets)
    last = data[ends - 1].astype(np.uint64) | np.uint64(32)
    ending = (last * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)
    return hashes.view(np.int64), ending.astype(np.int64), counts


def neighbours(classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Index (left, right, middle) of every word in a table of class combinations."""
    starts = np.cumsum(counts) - counts
    filled = counts > 0
    left, right = np.append(EDGE, classes[:-1]), np.append(classes[1:], EDGE)
    if len(classes):
        left[starts[filled]] = EDGE
        right[(starts + counts - 1)[filled]] = EDGE
    return (left[:len(classes)] * CLASSES + right[:len(classes)]) * CLASSES + classes


def count_words(docs: DataFrame) -> DataFrame:
    """How often each distinct ``word`` (hash) occurs as ``n``, with its ``ending``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, limit=4 << 20):
            words, endings, _ = hashed_words(data, offsets)
            found, first, times = np.unique(words, return_index=True, return_counts=True)
            yield pa.record_batch({"word": found, "ending": endings[first], "n": times.astype(np.int64)})

    return (docs.select("text").mapInArrow(run, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def train(counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Logarithms of the class probabilities between each two neighbours.

    ``counts[left, right, middle]`` holds the whole corpus.  One hidden layer sees both
    neighbours; Adam minimises the cross-entropy over all combinations at once.
    """
    seen = counts.reshape(CLASSES * CLASSES, CLASSES)
    used = np.flatnonzero(seen.sum(axis=1))
    if not len(used):
        return np.full((CLASSES,) * 3, -np.log(CLASSES), np.float32)
    wanted = (seen[used] / seen.sum()).astype(np.float32)
    weight, left, right = wanted.sum(axis=1, keepdims=True), used // CLASSES, used % CLASSES
    rng = np.random.default_rng(5)
    shapes = [(CLASSES, HIDDEN), (CLASSES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,)]
    weights = [(rng.standard_normal(x) * 0.3).astype(np.float32) for x in shapes]
    weights[3] = np.log(wanted.sum(axis=0) + 1e-7)
    mean, square = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]

    def log_probabilities(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][a] + weights[1][b])
        scores = hidden @ weights[2] + weights[3]
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    for step in range(1, steps + 1):
        hidden, logs = log_probabilities(left, right)
        error = np.exp(logs) * weight - wanted
        back = (error @ weights[2].T) * (1 - hidden * hidden)
        slopes = [np.zeros_like(weights[0]), np.zeros_like(weights[1]), hidden.T @ error, error.sum(axis=0)]
        np.add.at(slopes[0], left, back)
        np.add.at(slopes[1], right, back)
        for k, slope in enumerate(slopes):
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.001 * (slope * slope - square[k])
            weights[k] = weights[k] - 0.03 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-9)
    every = np.arange(CLASSES * CLASSES)
    return log_probabilities(every // CLASSES, every % CLASSES)[1].reshape((CLASSES,) * 3)


def _places(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in the sorted ``known`` ones, and whether it is there at all."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


@dataclass
class Vocabulary:
    """What tasks know about words: common ones (sorted) with their counts, frequent ones with their classes.

    A word seen n times has the share (n + 1) / ``sizes[class]`` of its class; one share is left
    for words never seen.
    """

    common: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    sizes: np.ndarray

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, found = _places(words, self.frequent)
        return np.where(found, at, endings + FREQUENT)


@dataclass
class WindowModel:
    """The stored counts of all words, the vocabulary of the tasks, and the network's table (logarithms)."""

    words: DataFrame
    vocabulary: Vocabulary
    table: np.ndarray


def _vocabulary(words: DataFrame) -> Vocabulary:
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") * COMMON_PART >= total).orderBy("word").toArrow()
    names, counts = (common.column(x).to_numpy().astype(np.int64) for x in ("word", "n"))
    frequent = np.sort(names[np.argsort(-counts, kind="stable")[:FREQUENT]])
    others = words.where(~F.col("word").isin(frequent.tolist())).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("size"))
    sizes = np.ones(CLASSES)
    for ending, size in others.collect():  # at most ENDINGS rows
        sizes[FREQUENT + ending] += size
    at, _ = _places(frequent, names)
    sizes[:len(frequent)] = counts[at] + 1  # alone in its class
    return Vocabulary(names, counts, frequent, sizes)


def _combinations(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each (left, right, middle) combination of classes occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for _, data, offsets in text_slices(batches, limit=1 << 20):
            words, endings, counts = hashed_words(data, offsets)
            found, times = np.unique(neighbours(shared.value.classes(words, endings), counts), return_counts=True)
            total[found] += times
        found = np.flatnonzero(total)
        for first in range(0, len(found), 50_000):
            part = found[first:first + 50_000]
            yield pa.record_batch({"code": part, "n": total[part]})

    rows = docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CLASSES ** 3, np.int64)
    out[rows.column("code").to_numpy()] = rows.column("n").to_numpy()
    return out.reshape((CLASSES,) * 3)


def learn(docs: DataFrame) -> WindowModel:
    """Count all words and neighbours of ``docs`` and train on the counts."""
    words = stored(docs.sparkSession, count_words(docs), "words")
    vocabulary = _vocabulary(words)
    return WindowModel(words, vocabulary, train(_combinations(docs, vocabulary)))


def score_documents(docs: DataFrame, model: WindowModel | None = None) -> DataFrame:
    """``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` of every whole ``text``.

    Learns from ``docs`` unless a model is given.  Texts that are NULL or without words have a
    likelihood of 1 (logarithm 0) and no mean.  Repeated rows are kept; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = model or learn(docs)
    shared = spark.sparkContext.broadcast((model.vocabulary, model.table.ravel()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, logs = shared.value
        known, sizes = np.log(vocabulary.counts + 1.0), np.log(vocabulary.sizes)
        row = TaskContext.get().partitionId() << 40
        for rows, data, offsets in text_slices(batches, limit=1 << 20):
            words, endings, counts = hashed_words(data, offsets)
            classes = vocabulary.classes(words, endings)
            values = logs[neighbours(classes, counts)] - sizes[classes]
            at, common = _places(words, vocabulary.common)
            values[common] += known[at[common]]
            ends = np.cumsum(counts)
            sums, rare = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(~common))
            yield pa.record_batch({
                "row": np.arange(row, row + len(counts)), "doc_id": rows.column("doc_id"), "n_words": counts.astype(np.int64),
                "known": sums[ends] - sums[ends - counts],
                "rare": pa.ListArray.from_arrays(np.append(0, rare[ends]).astype(np.int32), words[~common])})
            row += len(counts)

    # Stored, so that the numbers of the rows stay the same when a task runs again.
    scored = stored(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(run, "row long, doc_id long, n_words long, known double, rare array<long>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(model.words, "word")
            .groupBy("row").agg(F.sum(F.log1p("n")).alias("more")))
    value = F.col("known") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", value.alias("log_likelihood"), F.when(F.col("n_words") > 0, value / F.col("n_words")).alias("mean_log_likelihood"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the words of each document follow from their neighbours, by the corpus itself."""
    return score_documents(table(spark, sf_dir, "documents"))
