"""Passages that an earlier document already holds, found without sorting every suffix.

Bucket-pointer refinement: every offset first falls into the bucket of its 16-byte string, and a longer
string's bucket follows from the buckets at later offsets, so 28- and 50-byte strings need no second look
at the text. Windows that share their smallest 28-byte bucket form a run. Runs, about one for every 12
bytes, are compared across documents first; only where documents agree on a run's smallest bucket but
not on the run, at the edges of a repeat, are its windows compared one by one.

Buckets and strings are named by 64-bit hashes. Tasks exchange them in binary blocks. A run goes to a block by one hash
of its smallest bucket and is told apart there by half of another and half a hash of what is in it: as more data means
more blocks, not larger ones, chance matches stay as rare at any size. A task settles what its own documents repeat
before it sends anything, so a passage that very many documents hold is sent once for each task. Texts about which
nothing was found are not looked at again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillsight.llm.batches import bounded_slices, flat_bytes, mixed, release_memory

WINDOW, GRAM = 50, 28
SLICE = 1 << 18
HELD = 500_000
STEP = np.uint64(0x9E3779B97F4A7C15)
ENTRIES = "bucket int, settled boolean, keys binary, docs binary"


def windows(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The 50-byte windows inside the texts: offset, text, smallest 28-byte bucket, and own name."""
    if len(flat) < WINDOW:
        none = np.zeros(0, np.uint64)
        return none.astype(np.int64), none.astype(np.int64), none, none
    gram = flat.astype(np.uint64)
    for n in (1, 2, 4):
        gram = gram[:-n] | (gram[n:] << np.uint64(8 * n))
    bucket = mixed(gram[:-8] * STEP + mixed(gram[8:]))
    n = len(flat) - WINDOW + 1
    name = bucket[:n] * STEP + bucket[16:16 + n]
    name = mixed(name * STEP + bucket[32:32 + n]) * STEP + gram[42:42 + n]
    least, span = mixed(bucket[:-12] * STEP + bucket[12:]), 1
    while span < WINDOW - GRAM + 1:
        more = min(span, WINDOW - GRAM + 1 - span)
        least = np.minimum(least[:-more], least[more:])
        span += more
    sizes = np.maximum(np.diff(starts) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(int(sizes.sum())) + np.repeat(starts[:-1] - (np.cumsum(sizes) - sizes), sizes)
    return at, text, least[at], mixed(name[at])


def runs(text: np.ndarray, least: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of windows begins, and its key: half for the bucket, half for what is in the run."""
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    inside = mixed(np.add.reduceat(name, begins) + np.diff(np.append(begins, len(text))).astype(np.uint64))
    return begins, (least[begins] << np.uint64(32)) | (inside >> np.uint64(32))


def earliest(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry the smallest document that has its key."""
    if not len(keys):
        return docs
    order = np.argsort(keys)
    begins = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], begins), np.diff(np.append(begins, len(keys))))
    return out


def home(names: np.ndarray, parts: int) -> np.ndarray:
    """The block for a bucket's name, or for a document, whose text and all that is found about it meet there.

    The same as Spark's ``pmod(xxhash64(name), parts)``.
    """
    one, two, three, four, five = (np.uint64(p) for p in (  # the primes of XXH64
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = (np.uint64(42 + 8) + five) ^ (turned(names.view(np.uint64) * two, 31) * one)
    h = turned(h, 27) * one + four
    h = (h ^ (h >> np.uint64(33))) * two
    h = (h ^ (h >> np.uint64(29))) * three
    return ((h ^ (h >> np.uint64(32))).view(np.int64) % parts).astype(np.int32)


def by_bucket(bucket: np.ndarray, docs: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each bucket, its entries as binary columns.

    Entries are ordered by document, and documents are written as the gaps between them, which compress well.
    """
    order = np.lexsort((docs, bucket))
    begins = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    gaps = np.diff(docs[order], prepend=0)
    gaps[begins] = docs[order][begins]
    columns = {"docs": gaps, **{n: c[order] for n, c in columns.items()}}
    ends = np.append(begins, len(order))
    return pa.table({"bucket": pa.array(bucket[order][begins], pa.int32()),
                     **{n: pa.array([c[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                        for n, c in columns.items()}})


def values(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All entries of a binary column."""
    own = [np.frombuffer(v, kind) for v in table.column(column).to_pylist() if v]
    if column == "docs":
        own = [np.cumsum(v) for v in own]
    return np.concatenate(own) if own else np.zeros(0, kind)


def compared_runs(parts: int, group: pa.Table) -> pa.Table:
    """Tell documents which of their runs an earlier one holds, and which runs need a closer look."""
    settled = group.column("settled")
    done, open_ = group.filter(settled), group.filter(pc.invert(settled))
    keys, docs = values(open_, "keys", np.uint64), values(open_, "docs", np.int64)
    repeated = docs > earliest(keys, docs)
    # Several runs with one smallest bucket: their windows may still agree.
    kinds = np.unique(keys) >> np.uint64(32)
    unlike = ~repeated & np.isin(keys >> np.uint64(32), kinds[1:][kinds[1:] == kinds[:-1]])
    keys = np.concatenate((keys[repeated], values(done, "keys", np.uint64), keys[unlike]))
    docs = np.concatenate((docs[repeated], values(done, "docs", np.int64), docs[unlike]))
    whole = np.arange(len(keys)) < len(keys) - unlike.sum()
    return by_bucket(home(docs, parts), docs, keys=keys, whole=whole).select(["bucket", "keys", "docs", "whole"])


def compared_windows(parts: int, group: pa.Table) -> pa.Table:
    """Tell documents which of their windows an earlier one holds."""
    keys, docs = values(group, "keys", np.uint64), values(group, "docs", np.int64)
    repeated = docs > earliest(keys, docs)
    docs = docs[repeated]
    return by_bucket(home(docs, parts), docs, places=values(group, "places", np.uint32)[repeated])


def without(flat: np.ndarray, starts: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Remove the windows that begin at ``covered``: bytes removed, runs of them, and what is left of each text."""
    change = np.bincount(covered, minlength=len(flat) + 1) - np.bincount(covered + WINDOW, minlength=len(flat) + 1)
    gone = np.append(np.cumsum(change[:len(flat)]) > 0, False)
    opens = gone & ~np.concatenate(([False], gone[:-1]))
    opens[starts[:-1]] = gone[starts[:-1]]  # texts stand side by side, but runs end with them
    removed, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(opens))
    left = flat[~gone[:len(flat)]].tobytes()
    at = starts - removed[starts]
    return np.diff(removed[starts]), np.diff(spans[starts]), [left[a:b] for a, b in zip(at, at[1:])]


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Strings are judged on the input, overlaps count, and matches never cross documents. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of removed bytes) and ``kept``, the remaining bytes, or
    with ``digest`` their SHA-256. Null texts are empty, rows without an id come after all others, rows with
    the same id don't repeat each other, other columns are ignored, and no rows give no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return _judged(rows, "doc_id", "text", (lambda b: sha256(b).digest()) if digest else bytes).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def _judged(docs: DataFrame, doc_id: str, text: str, written: Callable[[bytes], bytes]) -> DataFrame:
    """The results of :func:`drop_repeats`, each with all other columns of its document in ``row``.

    ``written`` turns what is left of a text into ``kept``.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = np.iinfo(np.int64).max
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(last))).alias("doc"), F.col(text).alias("text"),
                       F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("row"))

    def entries(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        keys, least, ids = map(np.concatenate, zip(*held))
        settled = ids > earliest(keys, ids)
        for own, done in ((settled, True), (~settled, False)):
            table = by_bucket(home(ids[own] if done else least[own], parts), ids[own], keys=keys[own])
            yield from pa.table({"bucket": table["bucket"], "settled": pa.array([done] * len(table), pa.bool_()),
                                 "keys": table["keys"], "docs": table["docs"]}).to_batches()

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        held, n = [], 0
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE):
                _, own, least, name = windows(*flat_bytes(part.column("text")))
                begins, keys = runs(own, least, name)
                held.append((keys, least[begins], part.column("doc").to_numpy()[own[begins]]))
                n += len(keys)
                if n > HELD:
                    yield from entries(held)
                    held, n = [], 0
        if n:
            yield from entries(held)
        held.clear()
        release_memory()

    def judged(texts: pa.Table, found: pa.Table) -> Iterator[tuple]:
        """The windows of all texts with findings: those in repeated runs, and those to be compared themselves."""
        keys, about = values(found, "keys", np.uint64), values(found, "docs", np.int64)
        whole = values(found, "whole", np.bool_)
        pairs = mixed(about.view(np.uint64)) * STEP + keys
        order = np.argsort(pairs)
        pairs, whole = np.append(pairs[order], np.uint64(0)), np.append(whole[order], False)
        for batch in texts.to_batches():
            for part in bounded_slices(batch, "text", SLICE):
                ids = part.column("doc").to_numpy()
                flat, starts = flat_bytes(part.column("text"))
                at, own, least, name = windows(flat, starts)
                begins, key = runs(own, least, name)
                sought = mixed(ids[own[begins]].view(np.uint64)) * STEP + key
                slot = np.searchsorted(pairs[:-1], sought)
                hit = (pairs[slot] == sought) & (slot < len(pairs) - 1)
                sizes = np.diff(np.append(begins, len(own)))
                yield part, flat, starts, at, own, least, name, np.repeat(hit & whole[slot], sizes), \
                    np.repeat(hit & ~whole[slot], sizes)

    def concerned(texts: pa.Table, found: pa.Table) -> np.ndarray:
        return np.isin(texts.column("doc").to_numpy(), values(found, "docs", np.int64))

    def open_windows(texts: pa.Table, found: pa.Table) -> pa.Table:
        """The windows that must be compared one by one."""
        keys, about, whole = (values(found, c, t) for c, t in (("keys", np.uint64), ("docs", np.int64), ("whole", np.bool_)))
        asked = [np.zeros(0, t) for t in ("u8", "u8", "i8", "u4")],
        if not whole.all():
            about = np.isin(texts.column("doc").to_numpy(), about[~whole])
            asked += tuple((name[o], least[o], part.column("doc").to_numpy()[own[o]], (at - starts[own])[o].astype(np.uint32))
                           for part, _, starts, at, own, least, name, _, o in judged(texts.filter(pa.array(about)), found))
        names, least, ids, places = map(np.concatenate, zip(*asked))
        return by_bucket(home(least, parts), ids, keys=names, places=places).select(["bucket", "keys", "docs", "places"])

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Remove what runs and windows have shown to be repeated."""
        release_memory()
        windows_found = pc.is_valid(found.column("places"))
        by_window, by_run = found.filter(windows_found), found.filter(pc.invert(windows_found))
        about, places = values(by_window, "docs", np.int64), values(by_window, "places", np.uint32)
        order = np.argsort(about, kind="stable")
        about, places = about[order], places[order].astype(np.int64)

        def result(part: pa.RecordBatch, n_bytes, removed, spans, left: list[bytes]) -> pa.Table:
            return pa.table({"row": part.column("row"), "n_bytes": pa.array(n_bytes, pa.int64()),
                             "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                             "kept": pa.array([written(b) for b in left], pa.binary())})

        touched = concerned(texts, found)
        out = []
        for batch in texts.filter(pa.array(~touched)).to_batches():
            for part in bounded_slices(batch, "text", SLICE):
                left = [(t or "").encode() for t in part.column("text").to_pylist()]
                none = np.zeros(len(left), np.int64)
                out.append(result(part, [len(b) for b in left], none, none, left))
        for part, flat, starts, at, _, _, _, covered, _ in judged(texts.filter(pa.array(touched)), by_run):
            ids = part.column("doc").to_numpy()
            begin, end = (np.searchsorted(about, ids, side) for side in ("left", "right"))
            n = end - begin
            more = places[np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())] + np.repeat(starts[:-1], n)
            sizes = np.repeat(np.diff(starts), n)
            more = more[more - np.repeat(starts[:-1], n) + WINDOW <= sizes]  # rows with one id may differ in text
            removed, spans, left = without(flat, starts, np.unique(np.concatenate((at[covered], more))))
            out.append(result(part, np.diff(starts), removed, spans, left))
        return pa.concat_tables(out) if out else result(texts.slice(0, 0), [], [], [], [])

    texts = rows.withColumn("bucket", F.pmod(F.xxhash64("doc"), F.lit(parts)).cast("int"))  # shuffled once for both passes
    by_run = (rows.select("doc", "text").mapInArrow(all_runs, ENTRIES).groupBy("bucket")
              .applyInArrow(lambda group: compared_runs(parts, group), "bucket int, keys binary, docs binary, whole binary"))
    by_window = (texts.groupBy("bucket").cogroup(by_run.groupBy("bucket"))
                 .applyInArrow(open_windows, "bucket int, keys binary, docs binary, places binary").groupBy("bucket")
                 .applyInArrow(lambda group: compared_windows(parts, group), "bucket int, docs binary, places binary"))
    found = by_run.unionByName(by_window, allowMissingColumns=True)
    schema = StructType([rows.schema["row"], *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
                         StructField("kept", BinaryType())])
    return texts.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(finish, schema)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the passages that :func:`drop_repeats` removes, all columns kept.

    What is left of a character whose other bytes went goes too, and so does a document that loses its
    last word.
    """

    found = _judged(docs, doc_id, text, lambda b: b.decode("utf-8", "ignore").encode())
    left = found.select("row", "n_removed", F.col("kept").cast("string").alias("kept"))
    left = left.where((F.col("n_removed") == 0) | (F.length(F.btrim("kept", F.lit(" \t\n\x0b\f\r"))) > 0))
    return left.select(*[F.col("kept").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
