import zlib
from collections import defaultdict

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm.positions import with_positions
from tillsight.llm.sharding import jump, shard_documents


def slow_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b, key = b, (key * 2862933555777941757 + 1) % 2**64
        b, j = j, int((j + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_jump_matches_the_scalar_definition_and_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(5).integers(-2**63, 2**63 - 1, 3000)
    at = {n: jump(keys, n) for n in (1, 2, 7, 40, 41)}
    for n, got in at.items():
        assert got.tolist() == [slow_jump(int(k) % 2**64, n) for k in keys]
    moved = at[40] != at[41]
    assert (at[41][moved] == 40).all() and 0.01 < moved.mean() < 0.05
    assert np.bincount(at[40], minlength=40).min() > 40


def test_every_document_gets_a_gapless_slot(spark):
    texts = ODD_TEXTS * 20
    rows = shard_documents(documents(spark, texts), 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, 5)
        slots[r.shard].append(r.slot)
    assert len(slots) == 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_null_and_repeated_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b")], "doc_id long, text string")
    got = shard_documents(rows, 4).collect()
    assert len(got) == 4 and len({r.shard for r in got if r.doc_id == 3}) == 1
    assert shard_documents(rows.limit(0), 4).count() == 0


def test_positions_of_one_group_with_most_rows(spark):
    rows = spark.range(500).selectExpr("id", "if(id % 10 = 0, id % 3, null) as g")
    got = with_positions(rows, ["g"], ["id"], "n", pieces=7).collect()
    for g in (None, 0, 1, 2):
        own = sorted(r.n for r in got if r.g == g)
        assert own == list(range(len(own))) and own
