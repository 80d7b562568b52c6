"""Prepares a document corpus for training, stage by stage.

Every stage takes the documents that the one before it kept and returns those it keeps,
with the same columns; the last returns the places of their tokens in training sequences.
Each result is written to the shared checkpoint folder and read again, so a lost executor
or a failed stage never costs more than that stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import free_name, stored, table
from larder.llm.language import UNDETERMINED, has_letter, learn, predicted
from larder.llm.near_text import near_groups
from larder.llm.packing import pack_documents
from larder.llm.quality import judge_documents
from larder.llm.repeats import texts_without_repeats

#: Score below which a text belongs to none of the known languages.
MIN_LANGUAGE_SCORE = 0.3


def by_row(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage that decides by ``doc_id`` decide on each row, also where ids repeat or are NULL.

    The stage then sees unique numbers in the order of the ids, stored with the rows so that
    a task run again finds the same ones.  Its result has the given ids.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
            return stage(spark, docs, sf_dir)
        order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        given = free_name(docs, "given_doc_id")
        rows = (docs.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumns({given: F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}))
        found = stage(spark, stored(spark, rows, "numbered"), sf_dir)
        return found.withColumn("doc_id", F.col(given)).select(*docs.columns)

    return run


@by_row
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble no labelled language.

    Without any labels to learn from, every text with a letter stays.
    """
    model = learn(docs)
    if model is None:
        return docs.where(has_letter(F.col("text")))
    found = free_name(docs, "language_found")
    return (docs.withColumn(found, predicted(F.col("text"), model))
            .where((F.col(found)["lang_pred"] != UNDETERMINED) & (F.col(found)["score"] >= MIN_LANGUAGE_SCORE))
            .drop(found))


@by_row
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short and repetitive texts and outliers of their language and source."""
    rejected = judge_documents(spark, docs).where("not kept").select("doc_id")
    return docs.join(stored(spark, rejected, "rejected"), "doc_id", "left_anti").select(*docs.columns)


@by_row
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five words, 80 %)."""
    rejected = near_groups(spark, docs, words=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(spark, rejected, "rejected"), "doc_id", "left_anti").select(*docs.columns)


@by_row
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occur earlier in the corpus."""
    return texts_without_repeats(spark, docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    return pack_documents(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
