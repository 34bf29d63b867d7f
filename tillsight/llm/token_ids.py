"""Token ids of whole texts, as the tokenizers library gives them, with every distinct word encoded once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillsight.llm.batches import flat_bytes, mixed, release_memory
from tillsight.llm.pair_index import NumberTable, PairIndex, byte_letters, encode_bytes

REMEMBERED_WORDS = 500_000
#: Longer words are encoded each time they occur.
LONGEST_WORD = 256
PLACES = mixed(np.arange(1, LONGEST_WORD + 1, dtype=np.uint64)) | np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes lie in some ranges, both ends included."""
    codes = np.arange(256)
    return np.logical_or.reduce([(codes >= a) & (codes <= b) for a, b in ranges])


SPACE = byte_set((9, 13), (32, 32))
ASCII_LETTER = byte_set((65, 90), (97, 122))
#: First bytes of the two-byte letters from À to ɏ; × and ÷ among them are told apart by the second byte.
LATIN_LEAD = byte_set((0xC3, 0xC9))
#: Bytes after white space that can't belong to more white space, as those of non-breaking and wide spaces can.
OPENS = ~SPACE & ~byte_set((0x80, 0xC2), (0xE1, 0xE3))


def tokenizer_text(spark: SparkSession, path: str) -> str:
    """The content of a tokenizer file, read once by Spark from any file system it knows."""
    return "".join(r[0] for r in spark.read.text(path, wholetext=True).collect())


class TokenIds:
    """Encode texts as a tokenizer file does, without adding special tokens.

    Texts are cut where no token can span: in tokenizers that drop white space, at all white space; in byte-level
    ones, before a single space or line break that a word follows; in both, before a comma or full stop that ends a word
    of Latin letters. The parts, called words here, are looked up by a 64-bit hash, all of a batch at once. New
    words of Latin letters are merged together in a pair index; all else goes through the library. Texts that
    hold special tokens, and tokenizers of another kind, are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        parts = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        kind, model, letters = parts["pre_tokenizer"] or {}, parts["model"], byte_letters()
        self.drops_space = bool(model.get("end_of_word_suffix"))
        self.byte_level = kind.get("type") == "ByteLevel" and kind.get("use_regex") \
            and not kind.get("add_prefix_space") and not parts["normalizer"]
        if self.drops_space or self.byte_level:
            vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
            pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
            self.index = PairIndex([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
            self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int32)
            self.last = np.array([vocab[letters[b] + end] for b in range(256)], np.int32)
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.words = NumberTable(REMEMBERED_WORDS)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text has none."""
        flat, starts = flat_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        if not len(flat):
            return [b""] * len(texts)
        begins, used, latin = self._cut(flat, starts)
        if not len(begins):
            return [b""] * len(texts)
        counts, ids = self._look_up(flat, begins, used, latin)
        ends = 4 * np.append(0, np.cumsum(counts))[np.searchsorted(begins, starts)]
        raw = ids.astype("<u4").tobytes()
        return [raw[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def _cut(self, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words begin, which bytes count, and which belong to Latin letters."""
        first = starts[:-1][np.diff(starts) > 0]
        last = np.append(first[1:], len(flat)) - 1
        before, after = np.roll(flat, 1), np.roll(flat, -1)
        before[first] = after[last] = 32
        space, lead = SPACE[flat], LATIN_LEAD[flat]
        lead &= ~((flat == 0xC3) & ((after == 0x97) | (after == 0xB7)) | (flat == 0xC4) & (after == 0xB0))
        lead &= ~((flat == 0xC9) & (after > 0x8F))
        latin = ASCII_LETTER[flat] | lead
        latin[1:] |= lead[:-1]
        after_latin = np.roll(latin, 1)
        after_latin[first] = False
        begin = ((flat == 44) | (flat == 46)) & after_latin & SPACE[after]
        used = ~space
        if self.drops_space:
            begin |= used & SPACE[before]
        elif self.byte_level:
            opens = OPENS[after]
            line = (flat == 10) & opens & (after_latin | (before < 128) & ~SPACE[before])
            begin |= (flat == 32) & opens | line
            begin[1:] |= line[:-1]
            begin[first] = True
            used = np.ones(len(flat), bool)
        else:
            begin = np.zeros(len(flat), bool)
        raw = flat.tobytes()
        whole = set() if self.drops_space or self.byte_level else set(range(len(starts) - 1))
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                whole.add(int(np.searchsorted(starts, at, "right")) - 1)
                at = raw.find(token, at + 1)
        for i in whole:
            a, b = starts[i:i + 2]
            begin[a:b], used[a:b], latin[a:b] = False, True, False
            begin[a:a + 1] = a < b
        return np.flatnonzero(begin), used, latin

    def _look_up(self, flat: np.ndarray, begins: np.ndarray, used: np.ndarray,
                 latin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids in one run."""
        spans = np.diff(np.append(begins, len(flat)))
        within = np.arange(begins[0], len(flat)) - np.repeat(begins, spans)
        codes = (flat[begins[0]:].astype(np.uint64) + np.uint64(1)) * PLACES[within & (LONGEST_WORD - 1)]
        codes[~used[begins[0]:]] = 0
        sizes = np.add.reduceat(used[begins[0]:], begins - begins[0], dtype=np.int64)
        keys = mixed(np.add.reduceat(codes, begins - begins[0])).view(np.int64)
        if self.words.held > REMEMBERED_WORDS:
            self.forget()
        number = self.words.get(keys)
        long = sizes > LONGEST_WORD
        number[long] = -1
        new = np.flatnonzero(number < 0)
        if len(new):
            short, of_key = np.unique(keys[new[~long[new]]], return_index=True)
            one_of_each = np.concatenate((new[~long[new]][of_key], np.flatnonzero(long)))
            known = len(self.ends) - 1
            self._learn(flat, begins[one_of_each], sizes[one_of_each], latin)
            added = np.arange(known, known + len(one_of_each), dtype=np.int32)
            self.words.put(short, added[:len(short)])
            number[new] = self.words.get(keys[new])
            number[long] = added[len(short):]
        counts = self.ends[number + 1] - self.ends[number]
        at = np.repeat(self.ends[number] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return counts, self.ids[at]

    def _learn(self, flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray, latin: np.ndarray) -> None:
        """Encode some words and remember their ids in this order."""
        letters = np.append(0, np.cumsum(latin))
        spaced = (flat[begins] == 32) & (sizes > 1)
        plain = letters[begins + sizes] - letters[begins] == sizes - spaced
        raw = flat.tobytes()
        words = [raw[a:a + n] for a, n in zip(begins.tolist(), sizes.tolist())]
        of_letters = [w for w, p in zip(words, plain.tolist()) if p]
        if self.drops_space:
            of_letters = b"\n".join(of_letters).decode().lower().encode().split(b"\n") if of_letters else []
        ids, counts = encode_bytes(self.index, of_letters, self.inner, self.last) if of_letters else ([], [])
        other = self.library.encode_batch([w.decode() for w, p in zip(words, plain.tolist()) if not p],
                                          add_special_tokens=False)
        size = np.zeros(len(words), np.int64)
        size[plain], size[~plain] = counts, [len(e.ids) for e in other]
        mine = np.repeat(plain, size)
        out = np.zeros(len(mine), np.int32)
        out[mine], out[~mine] = ids, [i for e in other for i in e.ids]
        self.ids = np.concatenate((self.ids, out))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(size)))


@lru_cache(maxsize=2)
def token_ids(definition: str) -> TokenIds:
    """One encoder for each worker process, so that its words are remembered across tasks."""
    encoder = TokenIds(definition)
    release_memory()
    return encoder
