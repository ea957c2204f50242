"""What each stage of the corpus pipeline keeps and drops. All texts are made up for the tests."""

import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, keep_good, one_of_each_class, packed, without_benchmarks

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, words("question", 30)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: spark.createDataFrame([(i, t, None, "web", len(t) if t else None) for i, t in rows], COLUMNS)


def kept(found):
    return {r.doc_id: r.text for r in found.collect()}


def test_quality_drops_what_it_rejects(spark, table, tables):
    rows = [(i, f"Plain sentences {i}, as people write them. They end in full stops." if i % 2 else f"$$$ BUY {i} %%% ### !!! &&&") for i in range(100)]
    found = keep_good(spark, table(rows), tables)
    assert found.columns == table([]).columns and set(kept(found)) == {i for i in range(100) if i % 2}


def test_passages_are_cut_and_emptied_documents_go(spark, table, tables):
    passage = words("shared", 60)
    rows = [(1, f"first\n{passage}"), (2, f"second\n{passage}\nend"), (3, passage), (4, None), (5, "")]
    found = cut_repeated_passages(spark, table(rows), tables)
    assert kept(found) == {1: f"first\n{passage}", 2: "second\nend", 4: None, 5: ""}
    assert {r.doc_id: r.n_chars for r in found.collect()}[2] == len("second\nend")


def test_one_document_of_each_class_stays(spark, table, tables):
    text = words("w", 200)
    rows = [(1, text), (2, text), (3, f"{text} more"), (4, words("v", 200)), (5, None), (6, "")]
    assert set(kept(one_of_each_class(spark, table(rows), tables))) == {1, 4, 5}


def test_documents_with_benchmark_items_go(spark, table, tables):
    rows = [(1, f"before {words('question', 30)} after"), (2, words("question", 12)), (3, None), (4, "clean")]
    assert set(kept(without_benchmarks(spark, table(rows), tables))) == {2, 3, 4}


def test_every_remaining_document_is_packed(spark, table, tables):
    found = packed(spark, table([(1, "a text"), (2, None), (3, words("w", 3000))]), tables).collect()
    for doc_id in (1, 2, 3):
        pieces = [r for r in found if r.doc_id == doc_id]
        assert sum(r.length for r in pieces) == pieces[0].doc_tokens


def test_all_stages_take_an_empty_table(spark, table, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table([]), tables).count() == 0
