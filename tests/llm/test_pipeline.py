"""Stages that turn raw documents into training sequences."""

import os

import pytest

import corpus_pipeline
from spillway.llm.line_dedup import remove_repeated_lines
from tests.llm.test_duplicates import brute_components


def test_one_document_of_each_group_stays(spark, docs, rows, no_docs):
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    want = {i for i, _, component in brute_components(rows) if i == component}
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.keep_one_of_similar(spark, no_docs, "").count() == 0


def test_different_texts_under_one_id_stay(spark):
    table = spark.createDataFrame([(1, "a b c d e f"), (1, "g h i j k l"), (1, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, table, "")
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d e f"), (1, "g h i j k l")]


def test_benchmark_items_in_documents_without_id(spark, tmp_path):
    """The item and the documents are made up."""
    item = " ".join(f"asked{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"before {item} after"), (None, "clean without id"), (1, item), (1, "clean with a shared id"), (2, None)]
    kept = corpus_pipeline.drop_benchmark_items(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_lines_of_documents_without_id(spark):
    lines = "one\ntwo\nthree"
    table = spark.createDataFrame([(None, f"{lines}\n{k}") for k in range(20)] + [(None, f"{lines}\n0")], "doc_id long, text string")
    removed = sorted(r.n_removed for r in remove_repeated_lines(table).collect())
    assert removed[0] == 0 and removed[1] >= 3


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizer files")
def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "words that no text here has at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(len(r.input_ids) == 4096 for r in packed)


def test_documents_without_language_labels_all_stay(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, "", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, table, "").count() == 2
