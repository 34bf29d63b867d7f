import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.rows import ODD_TEXTS
from tillsight.llm import source_divergence as sd


def plain_divergence(rows, top):
    """The same audit, term by term."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        own = {s: Counter({t: c[t] for t in kept}) for (x, s), c in groups.items() if x == lang}
        whole = sum(own.values(), Counter())

        def weight(counts):
            total = sum(counts.values()) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        weights, q = {s: weight(c) for s, c in own.items()}, weight(whole)
        for s, p in weights.items():
            pairs = [(-sum((p[t] - w[t]) ** 2 // w[t] for t in kept), o) for o, w in weights.items() if o != s]
            marks = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[s][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", marks)):
                for rank, (value, item) in enumerate(sorted(found)[:top if part == "term" else None], 1):
                    out.append((lang, s, part, item if part == "pair" else item.decode(), -value, rank))
    return sorted(out)


def test_matches_a_plain_audit(spark):
    rng = random.Random(3)
    rows = [(None, "odd", t) for t in ODD_TEXTS] + [("xx", "lone", "once"), ("yy", "a", None), ("yy", None, "é É")]
    for _ in range(150):
        words = [f"{'Wé'[rng.random() < 0.3]}{'abcdefghij'[int(rng.random() ** 3 * 10)]}" for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "d", None]), "-".join(words)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int").repartition(4)
    assert sorted(map(tuple, sd.source_divergence(docs, top=5).collect())) == plain_divergence(rows, 5)
    assert sd.source_divergence(docs.limit(0)).count() == 0


def test_prices_are_exact_for_huge_counts():
    counts, total = [0, 7, 10 ** 12, 4 * 10 ** 15 - 1], 4 * 10 ** 15
    assert sd.price(np.array(counts), np.full(4, total)).tolist() == [1 + 10 ** 9 * (c + 1) // total for c in counts]


def test_blocks_of_any_size_give_the_same_sums(monkeypatch):
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 4, (300, 7)) ** rng.integers(0, 5, (300, 1))
    totals = counts.sum(0) + len(counts)
    whole = sd.divergences(counts, totals)
    p = 1 + 10 ** 9 * (counts + 1) // totals
    assert (whole == [[((p[:, a] - p[:, b]) ** 2 // p[:, b]).sum() for b in range(7)] for a in range(7)]).all()
    for columns in (3, 12, 40):  # fewer than a row's sources, too
        monkeypatch.setattr(sd, "MOST_COLUMNS", columns)
        assert (sd.divergences(counts, totals) == whole).all()
