import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm import batches, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most=3):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("size", [1, 7, 64, 1 << 20])
def test_fingerprints_of_odd_texts_in_pieces_of_any_size(monkeypatch, size):
    monkeypatch.setattr(batches, "PIECE_BYTES", size)
    for text in [*ODD_TEXTS, "a b", "a b c", " a  b\tc d ", "Ab aB ab AB"]:
        if size > 7 or len(text or "") < 1000:
            assert simhash.fingerprint(text) == plain_fingerprint(text), text


def near_prints(rng, n):
    """Made-up fingerprints: clusters around a few centres, a dense one in the last bits, and lone ones."""
    centres = [rng.getrandbits(64) for _ in range(n // 20)]
    out = [rng.getrandbits(64) for _ in range(n // 4)] + [0, 1, (1 << 64) - 1]
    for _ in range(n // 2):
        x = rng.choice(centres)
        for _ in range(rng.randint(0, 5)):
            x ^= 1 << rng.randrange(64)
        out.append(x)
    return np.unique(np.array(out + [centres[0] & ~0xFF | i for i in range(200)], np.uint64))


def test_the_trie_finds_every_near_pair(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    prints = near_prints(random.Random(1), 600)
    expected = {(a, b) for i, a in enumerate(prints.tolist()) for b in prints.tolist()[:i] if (a ^ b).bit_count() <= 3}
    found = [(a, b) for x, y in simhash.near_pairs(prints, prints, 3) for a, b in zip(x.tolist(), y.tolist())]
    assert len(found) == len(expected) and {(max(p), min(p)) for p in found} == expected
    trie, starts = simhash.trie_leaves(prints[::37])
    leaf = np.searchsorted(starts, prints, "right") - 1
    pairs = list(simhash.leaf_pairs(trie, trie, 3))
    assert len({frozenset(p) for p in pairs}) == len(pairs)
    found = {(max(a, b), min(a, b)) for i, j in pairs for sides in [[prints[leaf == i]] if i == j else
                                                                    [prints[leaf == i], prints[leaf == j]]]
             for x, y in simhash.near_pairs(sides[0], sides[-1], 3) for a, b in zip(x.tolist(), y.tolist())}
    assert found == expected


def test_components_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([2, 4, 60, 300]))]
        for _ in range(rng.randint(1, 9)):
            own = list(words)
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = f"n{rng.randrange(999)}"
            texts.append(" ".join(own))
    rng.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_components(documents(spark, texts)).collect()}
    roots = components(prints)
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))}
    assert 30 < len(set(roots)) < len(set(prints))


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, None), (None, "d")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.simhash_components(rows).collect()]
    assert sorted(got, key=str) == [(4, 4), (4, 4), (9, 9), (None, 4), (None, None)]
    assert simhash.simhash_components(rows.limit(0)).count() == 0
