"""Language identification: accuracy on held-out documents and defined results for odd rows."""

import os
import zlib

from larder.llm.language import document_languages, identify


def test_held_out_accuracy(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = document_languages(spark, sf_dir).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    judged = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id]]
    assert sum(judged) >= 0.97 * len(judged)


def test_odd_rows(spark):
    # Made-up texts, labels and a text column full of digits.
    rows = [(i, *x) for i, x in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 12
                                          + [(None, "en"), ("", None), ("12 34 !?", "de"), ("und die Hunde " * 20_000, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as score")
    got = {r.doc_id: r for r in identify(docs).collect()}
    assert [got[k].lang_pred for k in (0, 1, 24, 25, 26, 27)] == ["en", "de", "und", "und", "und", "de"]
    assert got[24].score == 0
    assert identify(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify(docs.selectExpr("doc_id", "text", "string(null) as lang")).collect()} == {"und"}
