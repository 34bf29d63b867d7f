"""Token ids in word-aligned binary pages, written in document order and read back in bulk.

Ids are packed by Simple-8b: every 64-bit word starts with a 4-bit selector that says how many ids
share its other 60 bits. An id too wide to share is an escape, alone in its word. Each block of
1,024 ids starts at a word of its own, so readers decode all blocks of a page at once or only those
they need. A page is a row of a Parquet table: the documents it holds, their lengths, the packed
words and the first word of each block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import bounded_slices
from tillsight.llm.token_ids import token_ids, tokenizer_text

BLOCK = 1024
#: Selector: ids in the word and bits for each. Selector 0 is the escape.
IDS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BITS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAGE_COLUMNS = ("run long, page int, ids_before long, doc_ids array<long>, lengths binary, "
                "n_ids long, words binary, blocks binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words of some ids below 2**53, and the first word of each block."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + int(IDS[-1])), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(ids)] = ids
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widest = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    selector, span = np.zeros((blocks, BLOCK), np.uint8), 1
    for code in range(1, len(IDS)):  # widest: the most bits of any of the next span ids
        n = int(IDS[code])
        while span < n:
            step = min(span, n - span)
            widest = np.maximum(widest[:, :widest.shape[1] - step], widest[:, step:])
            span += step
        selector[widest[:, :BLOCK] <= BITS[code]] = code
    at, row, found = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(row):  # all blocks take their next word together
        chosen = selector[row, at[row]]
        found.append((row, at[row], chosen))
        at[row] += IDS[chosen]
        row = row[at[row] < BLOCK]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    row, start, chosen = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, row))
    row, start, chosen = row[order], start[order], chosen[order]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for code, (n, bits) in enumerate(zip(IDS, BITS)):
        own = np.flatnonzero(chosen == code)
        for k in range(n):
            words[own] |= padded[row[own], start[own] + k] << np.uint64(k * bits)
    return words, np.searchsorted(row, np.arange(blocks)).astype(np.uint32)


def unpack(words: np.ndarray, blocks: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids behind :func:`pack`'s words."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(IDS[chosen]) - IDS[chosen]
    sizes = np.diff(np.append(blocks, len(words)))
    row = np.repeat(np.arange(len(blocks)), sizes)
    start = before - np.repeat(before[blocks.astype(np.int64)], sizes) if len(blocks) else before
    out = np.zeros((len(blocks), BLOCK + int(IDS[-1])), np.uint64)
    for code, (n, bits) in enumerate(zip(IDS, BITS)):
        own = np.flatnonzero(chosen == code)
        for k in range(n):
            out[row[own], start[own] + k] = (words[own] >> np.uint64(k * bits)) & np.uint64((1 << int(bits)) - 1)
    return out[:, :BLOCK].reshape(-1)[:n_ids]


def write_token_pages(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each document closed by ``end_id``, in ascending id order.

    The order is that of (run, page) with runs by their first document. Null texts are empty,
    null ids come first, and no rows give an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(docs.sparkSession, tokenizer))
    end = end_id.to_bytes(4, "little")

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(shared.value)
        run, before, page = None, 0, 0
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                names = part.column("doc_id")
                own = [ids + end for ids in encoder.encode(part.column("text"))]
                if page == 0:
                    run = names[0].as_py()
                ids = np.frombuffer(b"".join(own), "<u4")
                words, blocks = pack(ids)
                yield pa.RecordBatch.from_pydict({
                    "run": pa.array([run], pa.int64()), "page": pa.array([page], pa.int32()),
                    "ids_before": pa.array([before], pa.int64()),
                    "doc_ids": pa.array([names.to_pylist()], pa.list_(pa.int64())),
                    "lengths": [np.array([len(x) // 4 for x in own], "<u4").tobytes()],
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "words": [words.astype("<u8").tobytes()], "blocks": [blocks.astype("<u4").tobytes()]})
                before, page = before + len(ids), page + 1

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
     .mapInArrow(pages, PAGE_COLUMNS).write.mode("error").parquet(path))


def read_token_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Decode the pages under ``path`` and say where each document's ids lie.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                page = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                lengths = np.frombuffer(page["lengths"], "<u4").astype(np.int64)
                ids = unpack(np.frombuffer(page["words"], "<u8"), np.frombuffer(page["blocks"], "<u4"),
                             page["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "run": pa.array([page["run"]] * len(lengths), pa.int64()),
                    "doc_id": pa.array(page["doc_ids"], pa.int64()),
                    "within": page["ids_before"] + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(ids[4 * (e - n):4 * e])
                                           for e, n in zip(ends.tolist(), lengths.tolist())], pa.int64())})

    table = spark.read.parquet(path)
    earlier = Window.orderBy(F.col("run").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    runs = (table.groupBy("run").agg(F.sum("n_ids").alias("n"))  # a row for each written partition
            .select(F.col("run").alias("of_run"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    found = table.mapInArrow(documents, "run long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(runs, F.col("run").eqNullSafe(F.col("of_run"))).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
