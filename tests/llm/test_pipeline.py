import os

import corpus_pipeline
from tidings.llm.common import stored, table


def test_stages_pass_documents_on_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(spark, stage(spark, docs, folder), "stage")
        counts.append(docs.count() if "ids" not in docs.columns else docs.select("doc_id").distinct().count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5]
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
