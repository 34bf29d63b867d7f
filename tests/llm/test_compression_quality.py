from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm.compression_quality import score_quality


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = score_quality(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels.where("quality is not null"), "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert sum(a.score > b.score for a in good for b in bad) > 0.9 * len(good) * len(bad)
    assert sum(r.predicted == r.quality for r in rows) > 0.9 * len(rows)


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(12)] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels).collect())
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_long_texts_are_judged_on_all_they_hold(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = docs.join(labels.where("quality is not null"), "doc_id").orderBy("doc_id").collect()
    good, bad = ("\n".join(r.text for r in rows if r.quality == q and r.text) for q in (1, 0))
    size = min(len(good), len(bad), 300_000)
    # Made up for the test: the beginning of each text is of the other kind.
    long = [(-1, bad[:8_000] + good[:size]), (-2, good[:8_000] + bad[:size])]
    scored = score_quality(docs.unionByName(spark.createDataFrame(long, docs.schema)), labels).where("doc_id < 0")
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[-1] > 0.7 and score[-2] < 0.3
