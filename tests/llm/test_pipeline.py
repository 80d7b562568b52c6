"""The pipeline on tables, on odd rows, and stage by stage."""

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """What each stage returns on the small tables."""
    sf_dir = os.path.join(data_root, "sf0.01")
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf_dir).persist()
        out.append((docs, result))
        docs = result
    return out


def test_columns_stay_and_rows_only_go(stages):
    for docs, result in stages[:-1]:
        assert result.columns == docs.columns
        assert result.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        assert 0.7 * docs.count() <= result.count() <= docs.count()


def test_every_kept_document_is_packed(stages):
    docs, packed = stages[-1]
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_clean_documents_pass_the_filters(spark, data_root, stages):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    before, after = ({r.doc_id for r in x.select("doc_id").collect()} for x in (stages[0][0], stages[1][1]))
    long_enough = {r.doc_id for r in stages[0][0].where("size(split(text, ' ')) >= 60").collect()}
    assert len(good & after & long_enough) >= 0.98 * len(good & before & long_enough)


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows(spark, data_root, tmp_path, empty):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).limit(0 if empty else 10_000)
    docs.selectExpr("*", "1 as score", "2 as spans", "3 as component").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert (packed.count() == 0) == empty


def test_texts_stay_without_language_labels(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "12 + 3", None), (3, None, None), (4, "flere ord", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rng = random.Random(3)
    # Made-up texts; two rows are loaded twice, and different texts share an id or have none.
    twice, other, third = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(3))
    rows = [(1, twice), (1, twice), (2, other), (2, "too short"), (None, third), (None, third), (None, "short")]
    docs = spark.createDataFrame([(i, x, "en", "s") for i, x in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([twice, twice, other, third, third])
    single = corpus_pipeline.keep_one_of_near_copies(spark, kept, "")
    assert {(r.doc_id, r.text) for r in single.collect()} == {(1, twice), (2, other), (None, third)}
    assert single.count() == 3
    passages = spark.createDataFrame([(5, other + third), (5, twice), (5, third + "end")], "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_passages(spark, passages, "")
    assert sum(len(r.text) for r in cut.collect()) == len(other + third + twice + "end")
