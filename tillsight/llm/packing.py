"""Pack documents of any length into training sequences with little padding.

Shortest-pack-first over the length histogram: only the number of pieces of each length matters for
a good packing, so the packing is found once on the histogram, longest pieces first, each
into the sequences with the most room. The result is a list of patterns and how often each
occurs. Pieces then find their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import bounded_slices, release_memory
from tillsight.llm.positions import with_positions
from tillsight.llm.token_ids import TokenIds, token_ids, tokenizer_text
from tillsight.session import scratch_path


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns as (sequences of that kind, pieces in each as (length, how many)).

    Work and result depend on the distinct lengths, at most ``capacity``, not on the number of pieces.
    """
    open_packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by tokens held
    shortest: list[int] = []

    def put(count: int, held: int, pieces: tuple) -> None:
        if not open_packs[held]:
            heappush(shortest, held)
        open_packs[held].append((count, pieces))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while shortest and not open_packs[shortest[0]]:
                heappop(shortest)
            if shortest and shortest[0] + length <= capacity:
                held = shortest[0]
                count, pieces = open_packs[held].pop()
                if count > left:
                    open_packs[held].append((count - left, pieces))
                    count = left
                times, below = (pieces[1] + 1, pieces[2]) if pieces[0] == length else (1, pieces)
                put(count, held + length, (length, times, below))
                left -= count
            else:  # it fits nowhere: new sequences, filled with this length
                each = min(left, capacity // length)
                put(left // each, each * length, (length, each, None))
                left %= each
    out = []
    for packs in open_packs.values():
        for count, pieces in packs:
            own = []
            while pieces:
                own.append(pieces[:2])
                pieces = pieces[2]
            out.append((count, own[::-1]))
    return out


def places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, offset): who lies where."""
    rank, out, first = defaultdict(int), defaultdict(list), 0
    for count, pieces in patterns:
        offset = 0
        for length, times in pieces:
            for _ in range(times):
                out[length].append((rank[length], first, offset))
                rank[length] += count
                offset += length
        first += count
    return {length: np.array(rows, np.int64) for length, rows in out.items()}


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ranges of every whole text: full sequences first, then what remains."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(docs.sparkSession, tokenizer))
    end = end_id.to_bytes(4, "little")

    def cut(encoder: TokenIds, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for name, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
            ids += end
            for at in range(0, len(ids), 4 * capacity):
                own = ids[at:at + 4 * capacity]
                rows.append((name, at // 4, len(own) // 4, zlib.crc32(own), len(ids) // 4))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                yield cut(token_ids(shared.value), part)
        token_ids.cache_clear()  # idle workers would keep it while other stages run
        release_memory()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every token of every document, closed by ``end_id``, in exactly one sequence.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, which its pieces fill
    from 0 without gaps. A null text holds the end id alone, a null id stays null, repeated rows are
    packed each on its own, other columns are ignored, and no rows give no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    cut_into_pieces(docs, tokenizer, end_id, capacity, doc_id, text).write.parquet(path)  # tokenized once
    pieces = spark.read.parquet(path)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shared = spark.sparkContext.broadcast(places(packing_patterns(histogram, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        out = np.zeros((len(lengths), 2), np.int64)
        order = np.argsort(lengths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            table = shared.value[int(lengths[own[0]])]
            row = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1]
            out[own, 0], out[own, 1] = row[:, 1] + ranks[own] - row[:, 0], row[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = with_positions(pieces, ["length"], ["doc_id", "start", "ids_crc32"], "rank", pieces=64)
    return ranked.withColumn("place", placed("length", "rank")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")
