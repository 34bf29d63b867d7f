"""Arrow batches of texts as flat byte arrays, in slices of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = PIECE_BYTES = 1 << 20


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column one after another, and the start of each text (plus the end).

    Nulls count as empty texts.
    """
    col = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(col):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = col.buffers()
    starts = np.frombuffer(offsets, np.int64)[col.offset:col.offset + len(col) + 1]
    size = int(starts[-1] - starts[0])
    flat = np.frombuffer(data, np.uint8, size, int(starts[0])) if size else np.zeros(0, np.uint8)
    return flat, starts - starts[0]


def bounded_slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about ``most`` text bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(batch):
        done = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def word_pieces(raw: bytes, width: int = 1) -> Iterator[list[bytes]]:
    """The words of a text, split at ASCII white space, in lists of bounded size.

    Each list begins with the last ``width`` - 1 words of the one before.
    """
    at, held = 0, []
    while at < len(raw):
        words = raw[at:at + PIECE_BYTES].split()
        to = at + PIECE_BYTES
        if to < len(raw) and words:  # the last word may go on: leave it to the next piece
            last = words.pop()
            to = raw.rindex(last, at, to)
            if not words and to == at:  # a word longer than a piece
                word, *after = raw[at:].split(None, 1)
                words, to = [word], len(raw) - len(after[0]) if after else len(raw)
        at = to
        held += words
        if len(held) >= width or at >= len(raw):
            yield held
            held = held[len(held) - width + 1:] if width > 1 else []


def release_memory() -> None:
    """Give memory that this worker has freed back to the system, as far as its C library can.

    Spark reuses workers, so what one stage's tasks have freed would otherwise count beside the next one's.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
