"""Language identification with a string kernel.

A text is the set of its byte n-grams of length 1 to 3 (a blended spectrum, presence
only); the kernel of two texts is the cosine of their sets.  Nystroem landmarks turn the
kernel into features, and one-versus-rest kernel ridge regression over them gives one
score per language.  Whole texts are scored, in batches, by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.frames import table, text_slices

CODES = 1 << 13
LONGEST = 3
#: The fit uses at most this many labelled documents per language, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 128
RIDGE = 1e-3
UNDETERMINED = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text of a buffer (rows) which n-gram codes occur in it (columns).

    ASCII capitals count as small letters and everything but letters and bytes beyond
    ASCII as a blank, so that digits and marks say nothing about the language.
    """
    fold = np.full(256, 32, np.uint32)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    size = len(offsets) - 1
    found = np.zeros(size * CODES, bool)
    text = fold[data]
    row = np.repeat(np.arange(size, dtype=np.int64) * CODES, np.diff(offsets))
    gram = np.zeros(len(text), np.uint32)
    for n in range(1, LONGEST + 1):
        gram = (gram[:len(text) - n + 1] << np.uint32(8)) | text[n - 1:]
        if not len(gram):
            break
        inside = row[:len(gram)] == row[n - 1:]
        code = ((gram + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - 13)
        found[(row[:len(gram)] + code)[inside]] = True
    return found.reshape(size, CODES)


def _normalised(found: np.ndarray) -> np.ndarray:
    sets = found.astype(np.float32)
    return sets / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark sets (normalised) and the weights of each language over their kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        """One score per text and language, near 1 for its own and 0 for others."""
        kernel = _normalised(found) @ self.landmarks.T
        return np.hstack([kernel, np.ones((len(kernel), 1), np.float32)]) @ self.weights


def fit(found: np.ndarray, languages: list[str]) -> LanguageModel:
    """Nystroem features over evenly spaced landmarks, then ridge regression per language."""
    names = sorted(set(languages))
    sets = _normalised(found)
    by_language = np.argsort(np.array([names.index(x) for x in languages]), kind="stable")
    chosen = by_language[np.unique(np.linspace(0, len(sets) - 1, min(LANDMARKS, len(sets))).astype(int))]
    landmarks = sets[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = np.hstack([(sets @ landmarks.T) @ root, np.ones((len(sets), 1))])
    wanted = np.array(languages)[:, None] == np.array(names)[None, :]
    # Rare languages weigh as much as common ones.
    weight = 1 / wanted.sum(axis=0)[wanted.argmax(axis=1)]
    gram = (features * weight[:, None]).T @ features
    solved = np.linalg.solve(gram + RIDGE * np.eye(len(gram)), (features * weight[:, None]).T @ wanted)
    return LanguageModel(names, landmarks, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids that is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on a bounded sample of the labelled documents that are not held out.

    The sample holds ``per_language`` documents of each language, chosen by a hash of their
    id; their n-gram sets, not their texts, reach the driver.  None without any labels.
    """
    labelled = docs.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & has_letter(F.col("text")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("k", F.row_number().over(order)).where(F.col("k") <= per_language)
    sample = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def run(batches):
        for rows, data, offsets in text_slices(batches):
            bits = np.packbits(presence(data, offsets), axis=1)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "lang": rows.column("lang"),
                                   "bits": pa.array([x.tobytes() for x in bits], pa.binary())})

    rows = sample.mapInArrow(run, "doc_id long, lang string, bits binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.bits))
    found = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(found.astype(bool), [r.lang for r in rows])


def predicted(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for whole texts.

    Texts that are NULL or have no letter get ``und`` and 0, as does every text if there was
    nothing to learn from.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def score(texts: pa.Array) -> pa.Array:
        names, out = np.array(model.languages, object), []
        for _, data, offsets in text_slices([pa.record_batch({"text": texts})]):
            scores = model.scores(presence(data, offsets))
            best = scores.argmax(axis=1)
            sure = np.clip(scores[np.arange(len(best)), best], 0, 1).astype(float)
            out.append(pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(sure)], ["lang_pred", "score"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), score(text)).otherwise(none)


def identify(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Predict the language of every row from its text alone.

    Learns from ``docs`` unless a model is given.  Repeated rows are kept; other columns are
    ignored; an empty table gives an empty result.
    """
    model = model or learn(docs)
    rows = docs.select("doc_id", predicted(F.col("text"), model).alias("found"))
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                       "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of the fit."""
    return identify(table(spark, sf_dir, "documents"))
