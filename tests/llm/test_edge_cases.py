"""Corpora without rows or labels, columns with names that clash, and the toxicity classifier's two kinds of error."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import queries
from cadenza.llm.line_dedup import drop_repeated_lines
from cadenza.llm.pieces import encode_pieces
from cadenza.llm.source_mixing import mix_sources, with_copies
from cadenza.llm.tables import table


@pytest.fixture(scope="module")
def corpus(spark, data_root, tmp_path_factory):
    """Writes a folder of the small corpus with conditions on its documents and labels."""

    def make(documents="true", labels="true"):
        folder = str(tmp_path_factory.mktemp("corpus"))
        for name, condition in (("documents", documents), ("labels", labels)):
            table(spark, os.path.join(data_root, "sf0.001"), name).where(condition).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


def test_tables_without_rows(spark, corpus):
    folder = corpus("false", "false")
    for job in (queries.document_quality, queries.document_toxicity, queries.token_alignment, queries.document_personal_data, corpus_pipeline.run):
        assert job(spark, folder).count() == 0


def test_labels_missing_or_of_one_class(spark, corpus):
    for labels, good in (("false", 1), ("quality = 0", 0), ("quality = 1", 1)):
        folder = corpus(labels=f"({labels}) AND toxic = 0")
        docs = table(spark, folder, "documents")
        assert {r.predicted for r in queries.document_quality(spark, folder).collect()} == {good}
        assert {r.score for r in queries.document_toxicity(spark, folder).collect()} == {0.0}
        assert corpus_pipeline.keep_good_text(spark, docs, folder).count() == good * docs.count()


def test_columns_of_any_name_pass_through(spark):
    rows = [(1, "a b", "s", 7, 8, 9, 10), (2, None, None, 7, 8, 9, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, N_Lines int, _source int, _made int, _copy int")
    assert drop_repeated_lines(docs).columns == [*docs.columns, "n_dropped"][:3] + ["n_lines", "_source", "_made", "_copy", "n_dropped"]
    assert {(r._source, r._copy) for r in with_copies(docs).collect()} == {(8, 10)}
    assert mix_sources(docs).columns == docs.columns and "_made" in encode_pieces(docs).columns


def test_toxic_texts_are_caught_and_others_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.document_toxicity(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id")
    caught, alarms = scored.agg(*(F.avg(F.when(F.col("toxic") == k, F.col("predicted"))) for k in (1, 0))).first()
    assert caught > 0.7 and alarms < 0.02
