import random
import re

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm import near_duplicates as nd


def components(texts, width, percent=80):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def copies(seed):
    rng = random.Random(seed)
    out = []
    for _ in range(14):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 4, 5, 12, 40, 160]))]
        for _ in range(rng.randint(1, 9)):
            own = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                own[rng.randrange(len(own))] = f"n{rng.randrange(9999)}"
            out.append(" ".join(own + ["more"] * rng.randint(0, 1)).upper() if rng.random() < 0.3 else "\n".join(own))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("width, most", [(2, nd.BLOCK_SHINGLES), (5, 100)])
def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch, width, most):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", most)  # a small bound cuts blocks into parts
    texts = copies(width) + ODD_TEXTS
    rows = {r.doc_id: r for r in nd.near_duplicates(documents(spark, texts), width).collect()}
    expected = components(texts, width)
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == dict(enumerate(expected))
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_missing_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    got = nd.near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert nd.near_duplicates(rows.limit(0)).count() == 0


def test_one_row_of_each_component_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, f"{b} more"), (None, b), (3, c), (5, f"{c} more"), (5, d), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text[:1]) for r in nd.one_of_each(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, "a"), (None, "b"), (3, "c"), (5, "d"), (None, ""), (None, "")], key=str)
    assert nd.near_duplicates(docs).where("kept").count() == 6


def test_texts_from_one_template_are_hardly_compared(monkeypatch):
    rng, compared = np.random.default_rng(4), []
    template = rng.integers(0, 1 << 60, 85, np.uint64)
    sets = [np.unique(np.append(template, rng.integers(0, 1 << 60, own, np.uint64))) for own in [15, 40] * 1000]
    sets.append(np.append(sets[7][:-3], np.uint64(1 << 62)))
    add = np.add.reduceat
    monkeypatch.setattr(nd.np, "add", type("add", (), {"reduceat": lambda x, at: compared.append(len(at)) or add(x, at)}))
    root = nd.linked(sets, 80)
    assert [i for i, r in enumerate(root) if r != i] == [len(sets) - 1] and root[-1] == 7
    assert sum(compared) < 10
