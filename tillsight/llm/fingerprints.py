"""Document fingerprints that are sums: order-free, and changed by a paragraph without a re-read.

Every paragraph (a line of the text) is hashed to a wide vector, and a document's vector is
the sum over its paragraphs. The first lanes come from a cryptographic digest and are summed
modulo 2**64: texts with the same paragraphs, in any order, have equal lanes, and others
practically never. The remaining lanes count the paragraph's 8-byte strings, each added to
or taken from one lane, modulo 2**32 (no text is long enough to wrap): their scalar product
estimates how much two texts share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import bounded_slices, mixed

EXACT_LANES, LIKE_LANES = 8, 128
GRAM = 8


def vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The exact lanes (uint64) and the likeness lanes (int32) of each text, one row per text."""
    raw = [t.encode() for t in texts]
    parts = [r.split(b"\n") for r in raw]
    digests = np.frombuffer(b"".join(blake2b(p).digest() for ps in parts for p in ps), np.uint64)
    digests = digests.reshape(-1, EXACT_LANES)
    counts = np.array([len(ps) for ps in parts])
    exact = np.add.reduceat(digests, np.cumsum(counts) - counts, axis=0)

    whole = [_lanes(digests[:, 0], np.repeat(np.arange(len(texts)), counts))]
    flat = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)  # a break also ends each text
    if len(flat) > GRAM:
        owner = np.repeat(np.arange(len(raw)), [len(r) + 1 for r in raw])[:1 - GRAM]
        gram = flat.astype(np.uint64)
        for n in (1, 2, 4):
            gram = gram[:-n] | (gram[n:] << np.uint64(8 * n))
        breaks = np.concatenate(([0], np.cumsum(flat == 10, dtype=np.int32)))
        inside = breaks[GRAM:] == breaks[:-GRAM]
        whole.append(_lanes(mixed(gram[inside]), owner[inside]))
    like = sum(np.bincount(lane, sign, len(texts) * LIKE_LANES) for lane, sign in whole)
    return exact, like.astype(np.int64).astype(np.int32).reshape(len(texts), LIKE_LANES)


def _lanes(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lane = owner * LIKE_LANES + (hashes >> np.uint64(57)).astype(np.int64)
    return lane, 1.0 - 2.0 * (hashes & np.uint64(1)).astype(np.float64)


def fingerprint(text: str) -> str:
    """The fingerprint of one text."""
    exact, like = vectors([text])
    return _written(exact, like)[0]


def _written(exact: np.ndarray, like: np.ndarray) -> list[str]:
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(exact, like)]


def _read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw[:8 * EXACT_LANES], np.uint64), np.frombuffer(raw[8 * EXACT_LANES:], np.int32)


def with_paragraphs(document: str, added: str) -> str:
    """The document's fingerprint after inserting the paragraphs behind the fingerprint ``added``."""
    (a, x), (b, y) = _read(document), _read(added)
    return _written([a + b], [x + y])[0]


def without_paragraphs(document: str, removed: str) -> str:
    """The document's fingerprint after deleting the paragraphs behind the fingerprint ``removed``."""
    (a, x), (b, y) = _read(document), _read(removed)
    return _written([a - b], [x - y])[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Row by row, the estimated share of text that two documents have in common, 0 to 1."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    norm = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    near = np.clip((x * y).sum(1) / np.where(norm > 0, norm, 1.0), 0.0, 1.0)
    return np.where((a[0] == b[0]).all(1), 1.0, near)


def with_next_document(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts in ranges of ids, each range in descending order and closed by the document that follows it.

    Returns ``doc_id``, ``text``, ``range`` and ``closing``. The text is shuffled once. Of each
    range only the largest id is gathered, so what the driver holds follows the number
    of ranges, not of documents.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    least = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(doc_id).cast("long"), least).alias("key"))
    cuts = np.unique(rows.approxQuantile("key", [i / n for i in range(1, n)], 0.1 / n) or [0.0])

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy().astype(np.float64), "right").astype(np.int32))

    largest = {r["range"]: r["key"] for r in
               rows.groupBy(range_of("key").alias("range")).agg(F.max("key").alias("key")).collect()}
    held = sorted(largest)
    closes = {largest[r]: held[(i + 1) % len(held)] for i, r in enumerate(held)}
    edge = np.array(sorted(closes), np.int64)
    target = np.array([closes[k] for k in edge.tolist()], np.int32)

    @F.pandas_udf("array<int>")
    def ranges(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, keys.to_numpy().astype(np.float64), "right")
        at = np.minimum(np.searchsorted(edge, keys.to_numpy()), len(edge) - 1)
        return pd.Series([[r, target[e]] if edge[e] == k else [r] for r, e, k in zip(own, at, keys)])

    return (rows.select("doc_id", "text", "key", F.posexplode(ranges("key")).alias("closing", "range"))
            .repartition(n, "range").sortWithinPartitions("range", "closing", F.desc("key"))
            .select("doc_id", "text", "range", "closing"))


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a half-replaced version of it, to see what the likeness tells.

    The edited text swaps the last half of the code points (rounded down) for as many from
    the start of the next document in descending id order, or all it has; the last document
    is followed by the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document). A null text is empty, null ids come last, a lone document
    follows itself, other columns are ignored, and no rows give no rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                ids = part.column("doc_id").to_pylist()
                texts = [t or "" for t in part.column("text").to_pylist()]
                places = list(zip(part.column("range").to_pylist(), part.column("closing").to_pylist()))
                if held:
                    ids, texts, places = [held[0], *ids], [held[1], *texts], [held[2], *places]
                held = ids[-1], texts[-1], places[-1]
                at = [i for i in range(len(ids) - 1) if places[i][1] == 0 and places[i][0] == places[i + 1][0]]
                if not at:
                    continue
                edited = []
                for i in at:
                    half = len(texts[i]) // 2
                    edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
                exact, like = vectors(texts)
                own, after, changed = (exact[at], like[at]), \
                    (exact[[i + 1 for i in at]], like[[i + 1 for i in at]]), vectors(edited)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[i] for i in at], pa.int64()),
                    "n_chars": pa.array([len(texts[i]) for i in at], pa.int64()),
                    "edited_sha256": [sha256(e.encode()).hexdigest() for e in edited],
                    "fingerprint": _written(*own),
                    "edited_fingerprint": _written(*changed),
                    "near_edited": likeness(own, changed),
                    "near_next": likeness(own, after)})

    return with_next_document(docs, doc_id, text).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
