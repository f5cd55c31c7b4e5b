from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import ODD

UNNAMED = [(None, "only here, with no id at all", "en", "a"), (None, "plain words of a small text", "en", "a"),
           (None, "two copies that have no id", "en", "a"), (None, "two copies that have no id", "en", "b"), (None, "two  copies that have no id", "en", "b")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "only here, with no id")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD + UNNAMED, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "length(text) AS n_chars", "doc_id AS digest", "doc_id AS lines_removed", "1 AS removed").repartition(3)


def texts(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


def test_quality_keeps_all_without_labels(spark, docs, folder):
    assert texts(pipeline.drop_low_quality(spark, docs, folder)) == texts(docs)


def test_stages_leave_other_columns_alone(spark, docs, folder):
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.filter("NOT (digest <=> doc_id AND lines_removed <=> doc_id AND removed = 1)").count() == 0


def test_line_dedup_keeps_unrepeated_texts(spark, docs, folder):
    kept = texts(pipeline.drop_repeated_lines(spark, docs, folder))
    assert kept[None, "only here, with no id at all"] == 1 and {i for i, _ in kept} == {r[0] for r in ODD} | {None}


def test_near_duplicates_leave_one_of_each_group(spark, docs, folder):
    kept = texts(pipeline.drop_near_duplicates(spark, docs, folder))
    unnamed = [" ".join(text.split()) for i, text in kept.elements() if i is None]
    assert sorted(unnamed) == ["only here, with no id at all", "two copies that have no id"]
    assert sorted(i for i, _ in kept.elements() if i is not None) == [1, 2, 6, 7]


def test_benchmark_leaks_go_without_an_id_too(spark, docs, folder):
    assert texts(docs) - texts(pipeline.drop_benchmark_leaks(spark, docs, folder)) == {(None, "only here, with no id at all"): 1}


def test_packing_has_every_document(spark, docs, folder):
    pieces = pipeline.pack_sequences(spark, docs, folder).collect()
    assert sum(p.start == 0 for p in pieces) == len(ODD + UNNAMED)
