import corpus_pipeline
from mercato.llm.work import written


def test_every_stage_keeps_columns_and_clean_documents(spark, odd_docs, sf001):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = written(stage(spark, docs, sf001), "stage")
        assert docs.dtypes == before.dtypes, name
        if name == "language":
            assert {4, 5, 6, 10} & {r["doc_id"] for r in docs.collect()} == set()
        if name == "near duplicates":
            ids = [r["doc_id"] for r in docs.collect()]
            assert 1 in ids and 2 not in ids and ids.count(7) == 1 and None in ids
    name, stage = corpus_pipeline.STAGES[-1]
    assert {r["doc_id"] for r in stage(spark, docs, sf001).collect()} == {r["doc_id"] for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs.limit(0), sf001).count() == 0
