"""The whole pipeline on a small corpus, and the queries over their tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from gavel.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(data_dir, "sf0.001")


def test_pipeline_keeps_columns_and_drops_known_cases(spark, folder):
    docs = queries.read(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.names == docs.columns
    out = corpus_pipeline.run(spark, folder).select("doc_id", "token_ids").collect()
    ids = {r["doc_id"] for r in out}
    classes = queries.near_duplicate_classes(spark, folder).collect()
    leaked = {r["doc_id"] for r in queries.benchmark_passages(spark, folder).collect()}
    assert len(ids) == len(out) > 0.5 * docs.count() and not leaked & ids
    assert not ids & {r["doc_id"] for r in classes if r["doc_id"] != r["class_id"]}


@pytest.mark.parametrize("name", ["token_digests", "toxic_severity", "fluency", "quality_verdicts", "texts_without_repeats", "languages", "near_duplicate_classes"])
def test_one_row_for_each_document(spark, data_dir, folder, name):
    for part in (folder, os.path.join(data_dir, "odd")):
        if os.path.isdir(part):
            docs = queries.read(spark, part, "documents")
            assert getattr(queries, name)(spark, part).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows_and_clashing_columns(spark, folder):
    text = "one two three four five six seven eight nine ten eleven twelve of the quick brown fox"
    rows = [(1, text, "en", "x", 1, "a"), (1, text, "en", "x", 1, "b"), (None, text, "en", "x", 1, "c"), (None, "another text of words that the first one does not have", "en", "x", 1, "d"),
            (2, "the same number but a different text for the second row of it", "en", "x", 1, "e"), (2, "quite other words stand here in this row of the table", "en", "x", 1, "f")]
    names = "doc_id bigint, text string, lang string, source string, number bigint, language string"
    docs = spark.createDataFrame(rows, names)
    kept = corpus_pipeline.one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    letters = {r["language"] for r in kept.collect()}
    assert {"d", "e", "f"} <= letters and len(letters & {"a", "b", "c"}) == 1 and "c" not in letters
    named = docs.withColumnRenamed("number", "benchmark_matches").withColumnRenamed("source", "row")
    for stage in (corpus_pipeline.known_languages, corpus_pipeline.without_benchmarks):
        assert stage(spark, named, folder).columns == named.columns
        assert stage(spark, named, folder).select("benchmark_matches").distinct().collect() == [(1,)]
