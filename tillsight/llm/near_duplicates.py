"""Documents that share most of their word shingles, grouped into components.

One-permutation hashing: every shingle is hashed once and falls into one of the signature's bins, which
keeps its smallest hash; an empty bin borrows from the first filled one in an order of its own
(optimal densification). Bands of the signature are bucket keys. In each bucket only the edges to its
smallest document are made, so their number follows the documents, not their pairs. The edges join
documents into blocks, and within a block links are confirmed on the full shingle sets.
Documents with equal sets are one member throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import bounded_slices, flat_bytes, mixed, release_memory
from tillsight.operators.components import connected_components
from tillsight.session import scratch_path

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: For each bin, the order in which it asks the others when it is empty.
BORROW = np.argsort(np.argsort(mixed(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), 1), 1).astype(np.uint8)
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one run."""
    flat, starts = flat_bytes(texts)
    flat = np.append(flat, np.uint8(32))
    letter = np.where((flat >= 65) & (flat <= 90), flat + 32, flat).astype(np.uint64)
    space = (flat == 32) | ((flat >= 9) & (flat <= 13))
    begins = ~space & np.concatenate(([True], space[:-1]))
    begins[starts[:-1][~space[starts[:-1]]]] = True  # a text's first word, whatever stands before it
    first = np.flatnonzero(begins)
    if not len(first):
        return [np.zeros(0, np.uint64)] * len(texts)
    within = np.arange(len(flat)) - np.repeat(np.append(0, first), np.diff(np.concatenate(([0], first, [len(flat)]))))
    codes = np.where(space, np.uint64(0), mixed(letter | (within.astype(np.uint64) << np.uint64(8)) | np.uint64(1 << 60)))
    words = mixed(np.add.reduceat(codes, first))
    ends = np.searchsorted(first, starts)
    out = []
    for a, b in zip(ends, ends[1:]):
        own = words[a:b]
        n = max(min(len(own), 1), len(own) - width + 1)
        run = np.full(n, min(len(own), width), np.uint64)
        for k in range(min(width, len(own))):
            run = mixed(run * np.uint64(0x9E3779B97F4A7C15) + own[k:k + n])
        out.append(np.unique(run))
    return out


def signature(hashes: np.ndarray) -> np.ndarray:
    """One hash for each bin of a set that isn't empty."""
    bins = ((mixed(hashes) >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    out, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[::-1]] = hashes[::-1]  # ascending, so the smallest is written last
    filled[bins] = True
    if not filled.all():
        full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
        out[empty] = out[full[BORROW[np.ix_(empty, full)].argmin(1)]]
    return out


def signed_sets(docs: DataFrame, width: int) -> DataFrame:
    """For each document the size of its set, two hashes of the set and its bucket keys."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                keys = np.array([signature(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets])
                bands = np.tile(salt, (len(sets), 1))
                for k in range(ROWS):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + keys[:, k::ROWS])
                flat = pa.array(bands.view(np.int64).reshape(-1))
                yield pa.RecordBatch.from_arrays([
                    *[part.column(c) for c in ("doc_id", "of_text", "row")], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([int(mixed(~s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, flat)],
                    ["doc_id", "of_text", "row", "n_shingles", "key", "other_key", "bands"])
        release_memory()

    return docs.mapInArrow(signed, "doc_id long, of_text long, row long, n_shingles long, key long, other_key long, "
                                   "bands array<long>")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one in its component.

    Links need an intersection of at least ``percent`` per cent of the union. So each set must share one of its
    rarest shingles with its neighbour, as all the others are too few: only sets that meet in such a shingle are
    compared. Texts from one template, which share frequent shingles alone, never are.
    """
    sizes = np.array([len(s) for s in sets])
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    most_shared = sizes - np.bincount(owner, counts[codes] == 1, len(sets)).astype(np.int64)
    rare_first = np.lexsort((codes, counts[codes], owner))
    front = rare_first[np.arange(len(codes)) - starts[owner] <= (sizes - -(-percent * sizes // 100))[owner]]
    front = front[counts[codes[front]] > 1]
    front = front[np.lexsort((owner[front], codes[front], counts[codes[front]]))]
    root, marked = np.arange(len(sets)), np.zeros(len(counts), bool)
    for met in np.split(owner[front], np.flatnonzero(np.diff(codes[front])) + 1):
        while len(met) > 1:
            i, met = met[0], met[1:]
            rest = met[root[met] != root[i]]
            possible = np.minimum(most_shared[rest], most_shared[i])
            rest = rest[100 * possible >= percent * (sizes[rest] + sizes[i] - possible)]
            if not len(rest):
                if (root[met] == root[i]).all():
                    break
                continue
            own = codes[starts[i]:starts[i] + sizes[i]]
            marked[own] = True
            n = sizes[rest]
            at = np.repeat(starts[rest] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            shared = np.add.reduceat(marked[codes[at]].astype(np.int64), np.cumsum(n) - n)
            marked[own] = False
            near = rest[100 * shared >= percent * (n + sizes[i] - shared)]
            if len(near):
                joined = np.isin(root, np.append(root[near], root[i]))
                root[joined] = root[joined].min()
    return root


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document the smallest id that it reaches over links of near-equal shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, true for one document of each component.
    ASCII capitals count as small letters. Texts without words (null ones too) have an empty set and stay
    alone; rows that share an id, or have none, are judged each by its own text; rows without an id are kept
    last and never a component's name; other columns are ignored, and no rows give no rows.
    """
    return _judged(docs, width, percent, doc_id, text).select("doc_id", "n_shingles", "component_id", "kept")


def _judged(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of :func:`near_duplicates` with ``of_text``, a hash that tells apart texts with one id."""
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("of_text"))
    signed_sets(rows.withColumn("row", F.monotonically_increasing_id()), width).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    same = ["n_shingles", "key", "other_key"]
    (sets.where("n_shingles > 0").groupBy(*same)
     .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "of_text", "row")).alias("first"),
          F.any_value("bands").alias("bands"))
     .withColumn("member", F.xxhash64(*same)).write.parquet(f"{path}/members"))
    members = spark.read.parquet(f"{path}/members")

    buckets = members.select("member", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("member").alias("centre"), F.count("*").alias("n")).where("n > 1")
    edges = buckets.join(centres, "bucket").where("member != centre").select("member", "centre").distinct()
    blocks = connected_components(edges, "member", "centre")
    blocks = blocks.join(members.select("member", "n_shingles"), F.col("node") == F.col("member"))
    sizes = (blocks.groupBy("component").agg(F.sum("n_shingles").alias("n"))
             .select("component", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("parts")))
    (blocks.join(sizes, "component").select("member", F.col("component").alias("block"), "parts")
     .write.parquet(f"{path}/blocks"))
    blocks = spark.read.parquet(f"{path}/blocks")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                own = [s.tobytes() for s in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("member", "block", "parts")], pa.array(own)],
                                                 ["member", "block", "parts", "shingles"])
        release_memory()

    def confirmed(group: pa.Table) -> pa.Table:
        names, at = np.unique(group.column("member").to_numpy(), return_index=True)  # equal rows are one member
        root = linked([np.frombuffer(s, np.uint64) for s in group.column("shingles").take(at).to_pylist()], percent)
        return pa.table({"member": names, "root": names[root]})

    # A block too large for one task is cut, and every two of its parts meet in a task of their own.
    part, parts = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int"), F.col("parts")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(
        F.least(i, part).alias("i"), F.greatest(i, part).alias("j")))
    named = blocks.join(members.select("member", F.col("first.doc_id").alias("_id"), F.col("first.of_text").alias("_of")),
                        "member")
    full = (rows.join(named, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("of_text") == F.col("_of")))
            .select("member", "block", "parts", "text"))
    links = (full.mapInArrow(hashed, "member long, block long, parts int, shingles binary")
             .select("member", "block", "shingles", F.explode(meets).alias("pair"))
             .groupBy("block", "pair").applyInArrow(confirmed, "member long, root long"))
    links.write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    if blocks.where("parts > 1").limit(1).count():
        links = connected_components(links, "member", "root").toDF("member", "root")

    named = members.join(links, "member", "left").select(*same, "first", F.coalesce("root", "member").alias("root"))
    firsts = named.groupBy("root").agg(F.min("first").alias("first"))
    named = named.drop("first").join(firsts, "root").select(*same, "first")
    return (sets.select("doc_id", "of_text", "row", *same).join(named, same, "left")
            .select("doc_id", "of_text", "n_shingles",
                    F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    (F.col("first").isNull() | (F.col("row") == F.col("first.row"))).alias("kept")))


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """One document of each component, the one with the smallest id, all columns kept.

    Of rows with the same id and text any one stays, unless they have no words.
    """
    path = scratch_path(docs.sparkSession, "one-of-each")
    (_judged(docs, **settings).groupBy(F.col("doc_id").alias("_id"), F.col("of_text").alias("_of"))
     .agg(F.count_if("kept").alias("n_kept"), F.count("*").alias("n")).where("n_kept < n").write.parquet(path))
    found = docs.sparkSession.read.parquet(path)
    doc_id, text = settings.get("doc_id", "doc_id"), settings.get("text", "text")
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_of"))
    out = docs.join(found, same, "left_anti")
    repeated = found.where("n_kept > 0")
    if repeated.limit(1).count():
        out = out.unionByName(docs.join(repeated, same).dropDuplicates(["_id", "_of"]).select(*docs.columns))
    return out.select(*docs.columns)
