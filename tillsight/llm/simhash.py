"""Near-duplicate documents by SimHash, joined on a binary trie.

A document's fingerprint has one bit for each of 64 positions: whether more than half of its shingles have it
in their hash. Documents are linked where few bits differ. All distinct fingerprints form a binary trie, and
the trie is joined with itself: pairs of nodes are followed down together, the bits in which they differ
are added up, and a pair is left as soon as they exceed what is allowed.

The top of the trie is laid out once, from quantiles of the fingerprints, so that each of its leaves holds
about as many of them. Its pairs of leaves are the tasks, in which the join goes on below them. A task returns links that
connect what it found, never more than it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillsight.llm.batches import bounded_slices, word_pieces
from tillsight.operators.components import connected_components
from tillsight.session import scratch_path

BITS, SEED = 64, 42
PAIRS_AT_ONCE = 1 << 19
MOST_LEAVES = 4096


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64 bits of a text; without words, zero."""
    ones, n = np.zeros(BITS, np.int64), 0
    for words in word_pieces((text or "").encode().lower(), width):
        if len(words) < width:
            if n or not words:
                continue  # the last words of a text that had full shingles before
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), 1).sum(0, np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def trie_leaves(cuts: np.ndarray) -> tuple[object, np.ndarray]:
    """A binary trie in which no leaf holds two of the cuts, and where its leaves begin.

    A node is a leaf's number or the pair of its children.
    """
    starts: list[int] = []

    def grown(start: int, bit: int, own: np.ndarray) -> object:
        if len(own) < 2 or bit < 0:
            starts.append(start)
            return len(starts) - 1
        middle = start + (1 << bit)
        at = int(np.searchsorted(own, np.uint64(middle)))
        return grown(start, bit - 1, own[:at]), grown(middle, bit - 1, own[at:])

    return grown(0, BITS - 1, np.unique(cuts)), np.array(starts, np.uint64)


def leaf_pairs(a: object, b: object, spare: int) -> Iterator[tuple[int, int]]:
    """All pairs of leaves below two nodes whose known bits differ in ``spare`` positions at most."""
    if isinstance(a, int) and isinstance(b, int):
        yield a, b
    elif isinstance(a, int) or isinstance(b, int):
        for x, y in ((a, child) for child in b) if isinstance(a, int) else ((child, b) for child in a):
            yield from leaf_pairs(x, y, spare)
    else:
        yield from leaf_pairs(a[0], b[0], spare)
        yield from leaf_pairs(a[1], b[1], spare)
        if spare:
            yield from leaf_pairs(a[0], b[1], spare - 1)
            if a is not b:
                yield from leaf_pairs(a[1], b[0], spare - 1)


def near_pairs(a: np.ndarray, b: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fingerprints of two sorted arrays that differ in ``most`` bits at most, pair by pair.

    A trie node is a range of an array. Its children are told apart by a running count of the zeros at their
    bit. Of an array with itself each pair is given once.
    """
    same = a is b
    zeros: dict[tuple[bool, int], np.ndarray] = {}

    def split(second: bool, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if (second, depth) not in zeros:
            bit = ((b if second else a) >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            zeros[second, depth] = np.append(0, np.cumsum(bit == 0, dtype=np.int32)).astype(np.int32)
        count = zeros[second, depth]
        return low + count[high] - count[low]

    todo = [(0, np.array([[0, len(a), 0, len(b), 0]], np.int32).T)]
    while todo:
        depth, (a0, a1, b0, b1, apart) = todo.pop()
        a_mid, b_mid = split(False, depth, a0, a1), split(not same, depth, b0, b1)
        other = a0 != b0 if same else np.ones(len(a0), bool)
        nodes = np.concatenate([
            (a0, a_mid, b0, b_mid, apart), (a_mid, a1, b_mid, b1, apart), (a0, a_mid, b_mid, b1, apart + 1),
            np.stack((a_mid, a1, b0, b_mid, apart + 1))[:, other]], 1)
        a0, a1, b0, b1, apart = nodes
        nodes = nodes[:, (a1 > a0) & (b1 > b0) & (apart <= most)]
        a0, a1, b0, b1, apart = nodes
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a[a0[single]], b[b0[single]]
        near = (np.bitwise_count(x ^ y) <= most) & (x != y)
        if near.any():
            yield x[near], y[near]
        nodes = nodes[:, ~single]
        if nodes.shape[1] and depth + 1 < BITS:
            todo += [(depth + 1, nodes[:, i:i + PAIRS_AT_ONCE]) for i in range(0, nodes.shape[1], PAIRS_AT_ONCE)]


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the given ones do, one for each fingerprint but the smallest of its component."""
    names, codes = np.unique(np.concatenate((a, b)), return_inverse=True)
    u, v = codes[:len(a)], codes[len(a):]
    root, before = np.arange(len(names)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[u], root[v])
        np.minimum.at(root, before[u], least)
        np.minimum.at(root, before[v], least)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


def linked_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``bits``) with ``most`` or fewer unlike bits."""
    spark = prints.sparkSession
    leaves = min(MOST_LEAVES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = prints.approxQuantile("bits", [i / leaves for i in range(1, leaves)], 0.2 / leaves)
    trie, starts = trie_leaves(np.array(cuts, np.float64).astype(np.int64).view(np.uint64))
    tasks: list[list[int]] = [[] for _ in starts]
    for n, pair in enumerate(leaf_pairs(trie, trie, most)):
        for leaf in set(pair):
            tasks[leaf].append(n)

    @F.pandas_udf("int")
    def leaf_of(bits: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, bits.to_numpy().view(np.uint64), "right").astype(np.int32) - 1)

    def gathered(group: pa.Table) -> pa.Table:
        own = np.sort(group.column("bits").to_numpy().view(np.uint64))
        return pa.table({"leaf": group.column("leaf")[:1], "own": pa.array([own.tobytes()], pa.binary())})

    def compared(group: pa.Table) -> pa.Table:
        sides = [np.frombuffer(own, np.uint64) for own in group.column("own").to_pylist()]
        found = [(np.zeros(0, np.uint64),) * 2]
        for a, b in near_pairs(sides[0], sides[-1], most):
            found.append((a, b))
            if sum(len(x) for x, _ in found) > 4 * PAIRS_AT_ONCE:
                found = [star_links(*map(np.concatenate, zip(*found)))]
        a, b = star_links(*map(np.concatenate, zip(*found)))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = spark.createDataFrame(list(enumerate(tasks)), "leaf int, tasks array<int>")
    return (prints.withColumn("leaf", leaf_of("bits")).groupBy("leaf").applyInArrow(gathered, "leaf int, own binary")
            .join(dealt, "leaf").select(F.explode("tasks").alias("task"), "own")
            .groupBy("task").applyInArrow(compared, "a long, b long"))


def simhash_components(docs: DataFrame, most: int = 3, width: int = 3,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document its fingerprint and the smallest id that it reaches over links of near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``. Shingles are runs of ``width``
    words with ASCII capitals as small letters, each counted as often as it occurs; a shorter text is one
    shingle. Null texts and those without words have a fingerprint of zeros, which links like any other. Repeated
    rows give repeated rows, a null id names no component unless it is alone in it, other columns are ignored, and
    no rows give no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                bits = np.array([fingerprint(t, width) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        signed, "doc_id long, bits long").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.groupBy("bits").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    linked_fingerprints(prints.select("bits"), most).write.parquet(f"{path}/links")
    groups = connected_components(spark.read.parquet(f"{path}/links"))
    named = prints.join(groups, F.col("bits") == F.col("node")).select("bits", "first", "component")
    named.write.parquet(f"{path}/named")  # linked fingerprints only: the others keep their own smallest id
    named = spark.read.parquet(f"{path}/named")
    firsts = named.groupBy("component").agg(F.min("first").alias("least"))
    named = named.join(firsts, "component").select("bits", "least")
    named = prints.join(named, "bits", "left").select("bits", F.coalesce("least", "first").alias("component_id"))
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
