"""The pipeline's stages lose no document they should keep."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, _doc_id int, text_key int, doc string, times int, size int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Six different made-up texts, three without an id and two with the same one; copies of
    one; a repeated row; texts without words; columns named like the operators' own."""
    texts = [(None, prose(1, 80)), (None, prose(2, 80)), (None, prose(3, 80)), (7, prose(4, 80)), (7, prose(5, 80)), (8, prose(6, 80)),
             (9, prose(6, 80).upper()), (None, prose(6, 80) + " x"), (8, prose(6, 80)), (10, None), (11, "")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(4, 80)[:300]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame([(k, t, "xx", None if k == 7 else "s", 1, 2, "d", 3, 4) for k, t in texts], SCHEMA), folder


def test_stages(spark, corpus):
    docs, folder = corpus
    one = corpus_pipeline.one_of_each_group(spark, docs, folder)
    kept = sorted(((r.doc_id, r.text) for r in one.collect()), key=str)
    want = [(None, prose(k, 80)) for k in (1, 2, 3)] + [(7, prose(4, 80)), (7, prose(5, 80)), (8, prose(6, 80)), (10, None), (11, "")]
    assert kept == sorted(want, key=str) and one.columns == docs.columns
    clean = corpus_pipeline.without_benchmark(spark, one, folder)
    assert {(r.doc_id, r.text) for r in clean.collect()} == {w for w in want if w[1] != prose(4, 80)}
    mixed = corpus_pipeline.mixed_sources(spark, clean, folder)
    assert mixed.columns == docs.columns and 5 <= mixed.count() <= 10
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
