import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm import jobs, quality_rules
from tillsight.llm.quality_rules import POLICIES, RULES, ablations, judged, mask, passing_documents, quality_ledger


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measurements_match_a_plain_count(spark, data_root):
    texts = ODD_TEXTS + ["a b c a b c a", "x y\x0bz x y z", "## 100% <b> | $5 & *", "é漢 é漢 é漢 é漢"] + \
        [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    rows = judged(documents(spark, texts), "2").collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == measured(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r.kept and r.base_failed) and r.kept == (r.failures == 0)


def test_clean_documents_stay_and_junk_goes(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality is not null")
    got = judged(docs, "2").where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r.quality, r.kept): r["count"] for r in got}
    assert n.get((1, False), 0) == 0 and n.get((0, True), 0) < 0.2 * n[0, False]


def test_policies_and_ablations_read_only_the_ledger(spark):
    texts = [" ".join(f"word{i}" for i in range(60)), "short", "# " * 60, None]
    ledger = quality_ledger(documents(spark, texts))
    bits = {r.doc_id: r.failures for r in ledger.collect()}
    assert bits[0] == 0 and bits[3] == mask(["few_words"])
    got = {r.rule: r for r in ablations(ledger, "2").collect()}
    for rule in RULES:
        own = mask([rule])
        assert got[rule].n_failed == sum(bool(b & own) for b in bits.values())
        assert got[rule].n_alone == sum(b & mask(POLICIES["2"]) == own for b in bits.values())
    assert quality_ledger(documents(spark, texts).limit(0)).count() == 0


def test_a_clean_book_is_measured_as_long_but_kept(spark, tmp_path):
    docs = documents(spark, [" ".join(f"word{i}" for i in range(100_001)), "too short"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.kept, r.failures) for r in jobs.quality_ledger(spark, str(tmp_path)).collect()}
    assert got[0] == (True, mask(["many_words"])) and not got[1][0]
    assert [r.doc_id for r in corpus_pipeline.quality(spark, docs, "").collect()] == [0]


def test_documents_pass_by_the_bits_of_the_ledger(spark, monkeypatch):
    docs = documents(spark, [" ".join(f"word{i}" for i in range(60)), "too short"])
    assert [r.doc_id for r in passing_documents(docs, "3").collect()] == [0]
    monkeypatch.setattr(quality_rules, "failed_rules", lambda: F.lit(0))
    assert passing_documents(docs, "3").count() == quality_ledger(docs).where("failures = 0").count() == 2
