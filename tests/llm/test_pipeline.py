"""The corpus pipeline from documents to token ids."""

import corpus_pipeline
from rotaflow.session import scratch_path
from tests.llm.samples import documents, words


def test_stages_keep_columns_and_last_gives_ids(spark):
    root = scratch_path(spark, "t-corpus")
    text = " ".join(f"the {w} of" for w in words(21, 60))
    more = spark.createDataFrame([(100, text, "en", "s1", len(text)), (101, text, "en", "s2", len(text))],
                                 documents(spark).schema)
    documents(spark).union(more).write.parquet(f"{root}/documents.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, root)
        assert docs.schema == more.schema
    ids = corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()
    assert 100 in [r[0] for r in ids] and 101 not in [r[0] for r in ids]
