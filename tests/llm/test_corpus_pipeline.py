import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    own = " ".join(f"unique{i}" for i in range(80))
    docs = docs.unionByName(documents(spark, [own, own + " more"], first_id=10_000).select(*docs.columns))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, data_root)
        if name != "packing":
            assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(a >= b for a, b in zip(kept, kept[1:])) and kept[-1] == kept[-2]
    assert 10_000 in kept[-1] and 10_001 in kept[1] and 10_001 not in kept[2]


def test_stages_survive_odd_and_missing_rows(spark):
    odd = documents(spark, ODD_TEXTS).selectExpr("if(doc_id = 3, null, doc_id) as doc_id", "text", "lang", "source",
                                                 "n_chars", "'clash' as n_words", "1 as rank")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, "").collect()
