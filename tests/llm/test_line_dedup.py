import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm import line_dedup
from tillsight.llm.line_dedup import repeated_lines, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def judged(texts, got, k, shortest, repeats):
    """Hold dropped lines against a comparison of all lines; returns the near pairs of which both stay."""
    def near(a, b):
        size = min(len(a), len(b))
        most = k if isinstance(k, int) else max([n for start, n in k.items() if size >= start], default=0)
        return size >= shortest and abs(len(a) - len(b)) <= most and distance(a, b) <= most

    lines = [(i, at, line) for i, t in enumerate(texts) for at, line in enumerate((t or "").split("\n"))
             if line.strip(" \t\n\x0b\f\r")]
    gone, missed, pairs = {(i, at) for i, own in got.items() for at in own}, 0, 0
    assert gone <= {(i, at) for i, at, _ in lines}
    for n, (i, at, line) in enumerate(lines):
        equal = [a for a in lines if a[2] == line]
        earlier = [(j, a) for j, a, other in lines[:n] if other != line and near(line, other)]
        if len(equal) >= repeats and equal[0][:2] != (i, at):
            assert (i, at) in gone
        elif (i, at) in gone:
            assert earlier, (i, at, line)
        pairs += len(earlier)
        missed += sum(a not in gone for a in earlier) if (i, at) not in gone else 0
    return missed, pairs


@pytest.mark.parametrize("seed, k", [(1, 1), (2, 2), (3, 3), (4, {10: 1, 13: 2, 16: 3})])
def test_dropped_lines_have_an_earlier_one_and_few_near_ones_stay(spark, seed, k):
    rng = random.Random(seed)
    bases = ["".join(rng.choice("ab é.") for _ in range(rng.randint(8, 16))) for _ in range(6)]

    def variant():
        line = list(rng.choice(bases))
        for _ in range(rng.randint(0, min(seed, 3) + 1)):
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", " "])
        return "".join(line)

    texts = ["\n".join(variant() for _ in range(rng.randint(0, 5))) for _ in range(40)] + ODD_TEXTS[:12]
    got = {r.doc_id: r for r in repeated_lines(documents(spark, texts), k, shortest=10, repeats=3).collect()}
    missed, pairs = judged(texts, {i: r.dropped for i, r in got.items()}, k, 10, 3)
    assert missed <= 0.05 * pairs
    assert all(r.n_dropped == len(r.dropped) <= r.n_lines for r in got.values())


@pytest.mark.parametrize("crowd, pairs", [(10_000, 4_000_000), (0, 4_000_000), (0, 2)])
@pytest.mark.parametrize("k", [1, 2, 3, 4])
def test_every_line_near_an_earlier_one_goes_where_many_unlike_lines_share_a_phrase(spark, monkeypatch, k, crowd, pairs):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    monkeypatch.setattr(line_dedup, "PAIRS", pairs)
    rng = random.Random(k)
    lines = ["The following committee " + "".join(rng.choice("abcde ") for _ in range(24)) + "." for _ in range(15)]
    for line in lines[:15] * 2:
        line = list(line)
        for _ in range(rng.randint(1, k + 1)):
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
        lines.append("".join(line))
    near = {i for i, line in enumerate(lines) if any(abs(len(line) - len(a)) <= k and distance(line, a) <= k for a in lines[:i])}
    got = repeated_lines(documents(spark, lines), k).collect()
    assert len(near) > 15 and {r.doc_id for r in got if r.n_dropped} == near


def test_documents_lose_repeated_lines_but_keep_their_columns(spark):
    shared = "This line of a licence stands in every document, number {}."
    texts = [f"{shared.format(i)}\nOwn text of document {'abcdefgh'[i] * 9}." for i in range(8)] + \
        [shared.format(0), None, ""]
    docs = documents(spark, texts)
    left = without_repeated_lines(docs)
    assert left.columns == docs.columns
    got = {r.doc_id: r.text for r in left.collect()}
    assert got == {0: texts[0], **{i: texts[i].split("\n")[1] for i in range(1, 8)}, 9: None, 10: ""}
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_two_long_lines_are_a_family_but_short_phrases_need_six(spark):
    long, short = "A notice that stands in two documents, word for word.", "See also:"
    texts = [f"{long}\n{short}\nOwn {c * 40}" for c in "ab"] + [f"{short}\nOwn {c * 40}" for c in "cde"]
    got = {r.doc_id: r.dropped for r in repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [0], 2: [], 3: [], 4: []}
    got = {r.doc_id: r.dropped for r in repeated_lines(documents(spark, texts + [short])).collect()}
    assert got == {0: [], 1: [0, 1], 2: [0], 3: [0], 4: [0], 5: [0]}


def test_longer_lines_may_differ_by_more_characters(spark):
    notice = "Annual report of the harbour office for 2019, printed by order of the council"
    pairs = [(notice, notice.replace("2019", "2024")),
             (f"{notice}, with all tables and maps", f"{notice}, with few tables and maps"),
             ("The office opens at nine on day 19.", "The office opens at nine on day 24.")]
    texts = [f"{line}\n{i}" for i, line in enumerate(line for pair in pairs for line in pair)]
    got = {r.doc_id: r.dropped for r in repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [0], 2: [], 3: [0], 4: [], 5: []}


def test_documents_without_an_id_or_with_one_id_lose_only_their_own_lines(spark):
    shared = "A notice that stands in several documents, word for word."
    for doc_id in (None, 7):
        texts = [f"{shared}\nOwn {'a' * 40}", f"Own {'b' * 40}\n{shared}", f"Own {'c' * 40}", f"Own {'d' * 40}"]
        docs = spark.createDataFrame([(1, shared), *[(doc_id, t) for t in texts]], "doc_id long, text string")
        left = sorted(r.text for r in without_repeated_lines(docs).collect() if r.text != shared)
        cut = [f"Own {c * 40}" for c in "abcd"]
        if doc_id is None:  # rows without an id come first, so one of them keeps the notice
            assert sum(shared in t for t in left) == 1 and sorted(t.replace(shared, "").strip() for t in left) == cut
        else:
            assert left == cut


def test_a_large_family_is_compared_with_its_first_line_only(spark):
    texts = [f"A notice that stands in very many documents, {i:03d} times by now." for i in range(400)]
    docs = documents(spark, texts)
    lines = line_dedup.hashed_lines(docs, "doc_id", "text").withColumn("place", F.struct("doc_id", "of_text", "at"))
    kinds = lines.groupBy("h").agg(F.min("place").alias("first"), F.any_value("line").alias("line"))
    pairs = line_dedup._compared(kinds, {30: 3})
    assert pairs.count() < 3 * len(texts) and pairs.where("near").select("h").distinct().count() == len(texts) - 1
    assert line_dedup.repeated_lines(docs, 3).agg(F.sum("n_dropped")).first()[0] == len(texts) - 1


def test_copies_changed_at_different_places_are_not_compared_in_pairs(spark, monkeypatch):
    rng = random.Random(5)
    notice = "".join(rng.choice("abcdefgh ") for _ in range(400))  # made up for the test
    lines = [notice] + [notice[:at] + "".join(rng.sample("KLMNOPQRSTUVWXYZ", 4)) + notice[at:] for at in range(0, 400, 4)]
    lines += [line[:200] + "x" + line[201:390] + "yz" + line[390:] for line in lines[1:4]]
    keep, compared = line_dedup._judged, []

    def judged(pairs, *rest):
        compared.append(pairs.count())
        return keep(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_judged", judged)
    got = repeated_lines(documents(spark, lines), 3).collect()
    assert {r.doc_id for r in got if r.n_dropped} == {101, 102, 103}
    assert sum(compared) < 2500  # of 5,356 pairs


def test_lines_of_other_lengths_are_not_alike(spark):
    line = "A notice that stands in several documents."
    rows = [(line, line + "aaaa", False), (line, line + "a", True), (line, line.replace("v", "w"), True), (line, line[1:], True)]
    pairs = spark.createDataFrame(rows, "line string, next string, alike boolean")
    pairs = pairs.select("alike", "next", F.lit(1).alias("k"), line_dedup._marks().alias("marks"), F.length("line").alias("n_chars"))
    pairs = pairs.withColumnRenamed("next", "line").select("*", line_dedup._marks().alias("other_marks"),
                                                           F.length("line").alias("other_n_chars"))
    assert [r.got == r.alike for r in pairs.select("alike", line_dedup._alike().alias("got")).collect()] == [True] * 4


def test_long_lines_are_gathered_from_the_documents_once(spark, monkeypatch, tmp_path):
    documents(spark, [f"A notice that stands in document {i}, and in others." for i in range(3)]).write.parquet(f"{tmp_path}/docs")
    keep, reads = line_dedup.written, []

    def written(df, name):
        reads.append(any(f"{tmp_path}/docs" in path for path in df.inputFiles()))
        return keep(df, name)

    monkeypatch.setattr(line_dedup, "written", written)
    lines = line_dedup.hashed_lines(spark.read.parquet(f"{tmp_path}/docs"), "doc_id", "text")
    near = line_dedup._near_earlier(lines.withColumn("place", F.struct("doc_id", "of_text", "at")), {30: 1})
    assert near.count() == 2 and reads.count(True) == 1
