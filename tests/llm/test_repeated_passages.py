import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm import repeated_passages as rp
from tillsight.llm.repeated_passages import drop_repeats


def plain(texts):
    """For each text: bytes, removed, spans and what is left, by looking up every 50-byte string."""
    seen, out = {}, []
    raw = [(t or "").encode() for t in texts]
    for i, b in enumerate(raw):
        for at in range(len(b) - 49):
            seen.setdefault(b[at:at + 50], i)
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for at in range(len(b) - 49):
            if seen[b[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def texts_with_repeats(seed):
    rng = random.Random(seed)
    passage = ["".join(rng.choice("abcdefgh é\n") for _ in range(rng.randint(30, 260))) for _ in range(12)]
    out = []
    for _ in range(90):
        own = "".join(rng.choice(passage) if rng.random() < 0.6 else
                      "".join(rng.choice("xyzuvw ") for _ in range(rng.randint(1, 120))) for _ in range(rng.randint(0, 6)))
        if own and rng.random() < 0.4:
            at = rng.randrange(len(own))
            own = own[:at] + "#" + own[at + 1:]
        out.append(own)
    return out + ["ab" * 60, "ab" * 45, "b" + "ab" * 50, "x" * 49, "x" * 50, "x" * 51, "q" * 3000, "q" * 100]


def test_removed_bytes_match_a_lookup_of_every_string(spark):
    texts = texts_with_repeats(1) + ODD_TEXTS
    rows = {r.doc_id: r for r in drop_repeats(documents(spark, texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, expected in enumerate(plain(texts)):
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected, i


def test_real_documents_and_digests(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect()
    docs = documents(spark, [r.text for r in rows])
    got = {r.doc_id: r for r in drop_repeats(docs, digest=True).collect()}
    for i, (n, removed, spans, left) in enumerate(plain([r.text for r in rows])):
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (removed, spans, sha256(left).digest())


def test_missing_and_equal_ids(spark):
    rows = [(None, "y" * 60), (3, "y" * 60), (3, "y" * 60), (None, None)]
    got = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 60), (3, 0), (3, 0)]
    assert drop_repeats(documents(spark, ["a"]).limit(0)).count() == 0


def test_buckets_that_share_half_a_name_by_chance_only_cost_a_closer_look():
    """Two runs of unlike windows are compared window by window when half of their buckets' names agree."""
    keys = np.array([(7 << 32) | 1, (7 << 32) | 2, (7 << 32) | 1, (8 << 32) | 1], np.uint64)
    docs = np.array([5, 6, 9, 9])
    entries = rp.by_bucket(np.zeros(4, np.int32), docs, keys=keys)
    group = entries.append_column("settled", pa.array([False]))
    found = rp.compared_runs(1, group)
    got = {(int(k), int(d), bool(w)) for k, d, w in zip(*(rp.values(found, c, t) for c, t in (
        ("keys", np.uint64), ("docs", np.int64), ("whole", np.bool_))))}
    assert got == {(int(keys[0]), 5, False), (int(keys[1]), 6, False), (int(keys[0]), 9, True)}


def test_rows_keep_their_own_columns(spark):
    rows = [(1, "y" * 60 + " a", "x", 7), (1, "b", "z", 8), (2, "y" * 60, "gone", 9), (2, "y" * 60 + "c", "w", 10),
            (None, "y" * 61 + "é", "n", 11), (None, None, "m", 12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _id string, n_removed int")
    got = rp.without_repeats(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "y" * 60 + " a", "x", 7), (1, "b", "z", 8), (2, "c", "w", 10), (None, "é", "n", 11), (None, "", "m", 12)], key=str)


def test_blocks_are_the_same_in_spark_and_numpy(spark):
    ids = [0, 1, -1, 7, 2**63 - 1, -2**63, 123456789012345]
    rows = spark.createDataFrame([(i,) for i in ids], "id long").selectExpr("id", "pmod(xxhash64(id), 51) AS block").collect()
    assert {r.id: r.block for r in rows} == dict(zip(ids, rp.home(np.array(ids), 51).tolist()))
