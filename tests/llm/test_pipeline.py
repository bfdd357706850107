"""The corpus pipeline on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import needs_vocabulary, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, later long, row string, tag string, items string, lines string"


def folder(spark, path, texts):
    rows = [(i, t, "aa" if i else None, None, len(t or ""), 1, "r", None, "x", "y") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, words(50, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@needs_vocabulary
def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    shared = words(60, 8) + "\n" + words(61, 8)
    texts = [(1, words(51, 60)), (2, words(51, 60).upper()), (3, words(52, 9) + " " + words(50, 40)), (4, None), (5, "12 34"), (6, ""),
             (7, words(53, 30) + "\n" + shared), (8, shared + "\n" + words(54, 30)), (9, shared), (None, words(55, 30)), (10, words(56, 3000)),
             (11, words(51, 60))]
    path = folder(spark, tmp_path, texts)
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {1, 2, 3, 7, 8, 9, 10, 11, None}
    assert set(kept[1]) == {1, 2, 3, 7, 8, 10, None} and kept[1][8] == words(54, 30)
    assert set(kept[2]) == {1, 3, 7, 8, 10, None}
    assert set(kept[3]) == {1, 7, 8, 10, None}
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == set(kept[3])


@needs_vocabulary
@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_nothing_to_keep(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, texts)).count() == 0
