from hashlib import sha256

from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm.fingerprints import (fingerprint, fingerprint_edits, likeness, vectors, with_paragraphs,
                                        without_paragraphs)


def test_order_does_not_matter_and_paragraphs_can_be_added_and_removed():
    a, b, c = "First paragraph here.", "A second one, longer than the first.", "Third."
    whole = fingerprint(f"{a}\n{b}\n{c}")
    assert whole == fingerprint(f"{c}\n{a}\n{b}") != fingerprint(f"{a}\n{b}\n{b}\n{c}")
    assert with_paragraphs(fingerprint(f"{a}\n{c}"), fingerprint(b)) == whole
    assert without_paragraphs(whole, fingerprint(a)) == fingerprint(f"{b}\n{c}")


def test_a_string_repeated_many_times_still_counts_as_shared():
    whole, half = "-" * 40_000, "-" * 20_000 + " ".join(map(str, range(4_000)))
    assert likeness(vectors([whole]), vectors([half]))[0] > 0.5
    assert without_paragraphs(fingerprint(f"{whole}\n{half}"), fingerprint(half)) == fingerprint(whole)


def edited(texts):
    """The half-replaced text of each document, by position, one after another."""
    order = sorted(range(len(texts)), reverse=True)
    out = {}
    for at, i in enumerate(order):
        own, after = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        half = len(own) // 2
        out[i] = own[:len(own) - half] + after[:half]
    return out


def test_edits_across_ranges_of_ids(spark):
    texts = [f"{t or ''} {i}" if i % 3 else t for i, t in enumerate(ODD_TEXTS * 12)]
    expected = edited(texts)
    got = {r.doc_id: r for r in fingerprint_edits(documents(spark, texts)).collect()}
    assert sorted(got) == sorted(expected)
    for i, r in got.items():
        assert r.n_chars == len(texts[i] or "")
        assert r.edited_sha256 == sha256(expected[i].encode()).hexdigest()
        assert r.fingerprint == fingerprint(texts[i] or "") and r.edited_fingerprint == fingerprint(expected[i])
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_likeness_follows_the_shared_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("n_chars > 500")
    rows = fingerprint_edits(docs).collect()
    assert sum(r.near_edited > r.near_next for r in rows) > 0.95 * len(rows)
    assert 0.4 < sum(r.near_edited for r in rows) / len(rows) < 0.7


def test_one_document_follows_itself_and_no_rows_give_none(spark):
    one = documents(spark, ["abcd"])
    row, = fingerprint_edits(one).collect()
    assert row.edited_sha256 == sha256(b"abab").hexdigest() and row.near_next == 1
    assert fingerprint_edits(one.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, "ab"), (5, "cd"), (5, "cd")], "doc_id long, text string")
    assert len(fingerprint_edits(nulls).collect()) == 3
