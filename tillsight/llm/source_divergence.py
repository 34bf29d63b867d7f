"""How far the sources of each language diverge in the words they use, and which words set them apart.

A term's weight in a source depends only on how often it occurs there, its count level. So two sources are compared by
how many terms have each pair of levels, their joint table. For a block of terms, one indicator column
for each source and level, multiplied by the transpose, gives the joint tables of all pairs of sources at once; each
cell is then priced once for all its terms. Products of zeros and ones are exact in single precision up to 2**24 terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import bounded_slices, word_pieces
from tillsight.session import scratch_path

SCALE = 1_000_000_000
MOST_COLUMNS = 2048
MOST_CELLS = 1 << 22
HELD_TERMS = 300_000
#: ASCII capitals as small letters; all other ASCII characters but letters end a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of each term by ``lang`` and ``source``; each task adds up its own first."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                        ("docs", pa.int64())])

    def held(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            yield pa.RecordBatch.from_arrays([
                pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.repeat(pa.scalar(source, pa.string()), len(n)),
                pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                pa.array([docs[t] for t in n], pa.int64())], schema=schema)
        groups.clear()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                for lang, source, text in zip(*[c.to_pylist() for c in part.columns]):
                    n, docs = groups[lang, source]
                    seen = set()
                    for words in word_pieces(text.encode().translate(TERM_BYTES)):
                        n.update(words)
                        seen.update(words)
                    docs.update(seen)
                if sum(len(n) for n, _ in groups.values()) > HELD_TERMS:
                    yield from held(groups)
        yield from held(groups)

    return docs.mapInArrow(counted, "lang string, source string, term string, n long, docs long")


def price(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), digit by digit, so that no product is too large for 64 bits."""
    out, rest = np.divmod(count + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + more
    return out + 1


def divergences(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each ordered pair of sources the summed divergence of some terms.

    ``counts`` has a row for each term and a column for each source; ``totals`` holds what a source's counts are divided by.
    """
    out = np.zeros((counts.shape[1],) * 2, np.int64)
    counts = counts[np.argsort(counts.sum(1))]  # terms of like counts have few levels among them
    start = 0
    while start < len(counts):
        size = min(len(counts) - start, max(1, MOST_CELLS // counts.shape[1]))
        while True:
            block = counts[start:start + size]
            levels = [np.unique(c, return_inverse=True) for c in block.T]
            begins = np.cumsum([0, *[len(own) for own, _ in levels]])
            if begins[-1] <= MOST_COLUMNS or size == 1:
                break
            size = (size + 1) // 2
        start += size
        hot = np.zeros((size, begins[-1]), np.float32)
        for (_, level), begin in zip(levels, begins):
            hot[np.arange(size), begin + level] = 1
        source = np.repeat(np.arange(len(levels)), np.diff(begins))
        weight = price(np.concatenate([own for own, _ in levels]), totals[source])
        for i in range(0, len(source), MOST_COLUMNS):
            for k in range(0, len(source), MOST_COLUMNS):
                joint = hot[:, i:i + MOST_COLUMNS].T @ hot[:, k:k + MOST_COLUMNS]
                a, b = np.nonzero(joint)
                n = joint[a, b].astype(np.int64)
                a, b = a + i, b + k
                np.add.at(out, (source[a], source[b]), n * ((weight[a] - weight[b]) ** 2 // weight[b]))
    return out


def _price(count: Column, total: Column) -> Column:
    """As :func:`price`, as an expression."""
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language pair by pair, and list the terms that mark each source.

    Terms are runs of letters, ASCII capitals as small ones, and of all characters beyond ASCII. A language keeps those
    that at least ``least_docs`` of its documents hold. A kept term weighs p = 1 + floor(10**9 * (count + 1) / (N + V)) in a
    source, N being the source's kept occurrences and V the number of kept terms; likewise in the whole language. The
    divergence of a weight p from q is floor((p - q)**2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. For ``part`` "pair", ``item`` is another source of
    the language and ``value`` the divergence from it over all kept terms, with every source ranked. For "term", ``item`` is a
    term that the source uses more than the language does, and the ``top`` are listed. Ties rank by item.

    ``docs`` holds ``lang``, ``source`` and ``text``; nulls count as empty texts, repeated rows count again, other columns are
    ignored, and no rows give no rows. The result has a row for each pair of sources, so the list of sources is small
    beside it and is sent to every task.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "divergence")
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt out by term once, which serves both groupings.
    (term_counts(rows).repartition("lang", "term").groupBy("lang", "term", "source")
     .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).groupBy("lang", "term")
     .agg(F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .where(F.col("docs") >= least_docs).select("lang", "term", "n", "sources").write.parquet(f"{path}/terms"))
    terms = spark.read.parquet(f"{path}/terms")
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("n") + F.count("*")).alias("lang_total"))
    (rows.select("lang", "source").distinct().join(uses.groupBy("lang", "source").agg(F.sum("n").alias("n")),
                                                   ["lang", "source"], "left")
     .join(languages, "lang", "left")
     .select("lang", "source", F.coalesce(F.coalesce("n", F.lit(0)) + F.col("terms"), F.lit(0)).alias("total"), "lang_total")
     .write.parquet(f"{path}/groups"))
    groups = spark.read.parquet(f"{path}/groups")
    listed = defaultdict(list)
    for r in groups.orderBy("lang", "source").collect():
        listed[r["lang"]].append((r["source"], r["total"]))
    shared = spark.sparkContext.broadcast({lang: ({s: i for i, (s, _) in enumerate(own)}, np.array([t for _, t in own]))
                                           for lang, own in listed.items()})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, each = batch.column("lang").to_pylist(), batch.column("sources")
            own, sizes = each.flatten(), np.diff(each.offsets.to_numpy())
            source, n = own.field("source").to_pylist(), own.field("n").to_numpy()
            of_row = np.repeat(np.arange(len(langs)), sizes)
            for lang in set(langs):
                places, totals = shared.value[lang]
                mine = np.array([x == lang for x in langs])
                use = np.flatnonzero(mine[of_row])
                counts = np.zeros((int(mine.sum()), len(totals)), np.int64)
                counts[(np.cumsum(mine) - 1)[of_row[use]], [places[source[i]] for i in use.tolist()]] = n[use]
                sums[lang] = sums.get(lang, 0) + divergences(counts, totals)
        for lang, value in sums.items():
            names = list(shared.value[lang][0])
            for name, row in zip(names, value):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [name] * len(names), "item": names,
                                                  "value": row})

    sums = terms.select("lang", "sources").mapInArrow(compared, "lang string, source string, item string, value long")
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = (sums.unionByName(others.withColumn("value", F.lit(0).cast("long"))).where("source != item")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    p, q = _price(F.col("n"), F.col("total")), _price(F.col("lang_n"), F.col("lang_total"))
    marks = (uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, found: DataFrame) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", pairs).unionByName(ranked("term", marks).where(F.col("rank") <= top))
