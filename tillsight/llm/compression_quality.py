"""Text quality by compression: does a text shrink more beside good examples or beside bad ones?

Two zstandard dictionaries are trained, on good and on bad labelled texts. A text is compressed with either
in pieces of a few KB, as a dictionary says little about what follows a long beginning. The summed sizes
give a difference, normalised by their sum, and a logistic curve fitted on other labelled texts turns it
into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import bounded_slices

DICTIONARY_BYTES = 112_640
LONGEST_EXAMPLE = 1 << 16
PIECE_BYTES = 1 << 12


def dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what the texts share; of few texts, the texts themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """How much smaller each text is with the good dictionary, from -1 to 1."""
    sizes = []
    for own in (good, bad):
        settings = {"dict_data": zstandard.ZstdCompressionDict(own)} if own else {}
        compress = zstandard.ZstdCompressor(level=3, write_content_size=False, **settings).compress
        sizes.append(np.array([sum(len(compress(t[at:at + PIECE_BYTES])) for at in range(0, max(len(t), 1), PIECE_BYTES))
                               for t in texts], np.float64))
    return (sizes[1] - sizes[0]) / (sizes[0] + sizes[1])


def logistic(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from difference to score, both classes weighing the same."""
    if good.all() or not good.any():
        return 0.0, 0.0
    weight = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
    scale = float(np.sqrt((weight * (x - (weight * x).sum()) ** 2).sum())) or 1.0
    features, w = np.column_stack((x / scale, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):  # Newton's steps, with a little shrinkage for classes that don't overlap
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (good - p)) - 1e-3 * w
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        w = w + np.linalg.solve(bend, slope)
    return float(w[0] / scale), float(w[1])


def examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` texts of each label, drawn by a hash of their ids: ``doc_id``, ``text``, ``quality`` and
    ``fits``, true for the half that the curve is fitted on."""
    ids = labels.where(F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    drawn = [ids.where(F.col("quality") == q).orderBy(*order).limit(most) for q in (1, 0)]
    drawn = drawn[0].unionByName(drawn[1]).withColumn("fits", F.xxhash64("doc_id", F.lit("half")) % 2 == 0)
    return docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality", "fits")


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3,
                  most_examples: int = 4000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by examples from ``labels`` (``doc_id`` and ``quality``, 1 good or 0 bad).

    Rows whose crc32 of the id's text leaves no remainder modulo ``folds`` are held out of training. At
    most ``most_examples`` texts of each label are used for it: half for the dictionaries, of which 64 KB from
    anywhere in a longer text are gathered, half, as a whole, for the curve. Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``
    (1 from ``threshold`` on). Null texts count as empty, null labels teach nothing, repeated rows are
    scored alike, other columns are ignored, and without both labels every score is 0.5.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds == 0
    taught = labels.where(~held_out)
    drawn = examples(rows, taught, most_examples)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - LONGEST_EXAMPLE, F.lit(0)) + 1).cast("int") + 1
    texts = (drawn.where("not fits and text is not null")
             .select("doc_id", "quality", F.substring("text", start, F.lit(LONGEST_EXAMPLE)).alias("text"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(2 * most_examples).collect())
    dictionaries = tuple(dictionary([r.text.encode()[:LONGEST_EXAMPLE] for r in texts if r.quality == q]) for q in (1, 0))
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                x = differences([t.encode() for t in part.column("text").to_pylist()], *shared.value)
                yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(x)], ["good", "x"])

    fitted = (drawn.where("fits and text is not null").select("text", (F.col("quality") == 1).alias("good"))
              .mapInArrow(compared, "good boolean, x double").orderBy("good", "x").collect())
    slope, offset = logistic(np.array([r.x for r in fitted]), np.array([r.good for r in fitted], bool))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                x = differences([(t or "").encode() for t in part.column("text").to_pylist()], *shared.value)
                score = 1 / (1 + np.exp(-np.clip(slope * x + offset, -700, 700)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(score)],
                                                 ["doc_id", "held_out", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.select("doc_id", "text", held_out.alias("held_out"))
            .mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
