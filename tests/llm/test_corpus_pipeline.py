import os

import pytest

import corpus_pipeline
from ledgerline.sources import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_takes_and_keeps_the_documents_columns(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables here")
    docs = first = read_table(spark, root, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.dtypes == first.dtypes
        assert 0 < kept.count() <= docs.count()
        docs = kept
    _, last = corpus_pipeline.STAGES[-1]
    assert last(spark, docs, root).count() == docs.count()
    assert last(spark, docs.limit(0), root).count() == 0


def test_copies_without_an_id_are_dropped(spark):
    texts = [" ".join(f"{c}{i * i % 37}" for i in range(60)) for c in "abc"]
    rows = [(None, texts[0]), (7, texts[0]), (4, texts[0]), (4, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2])]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(4, texts[0]), (None, texts[1]), (9, texts[2])]
