"""Byte-pair encoding and decoding of whole texts over a pair occurrence index.

A tokenizer file names byte-pair merges in order of rank. All distinct new words of a batch are
encoded together in one index of the pairs and their positions. Encoded words are remembered,
so a word is merged once for many tasks.

The file must hold a BPE model that ends words with a suffix and drops white space. Its own
normalizer and splitting are used through the tokenizers library for words beyond ASCII.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillsight.llm.batches import bounded_slices
from tillsight.llm.pair_index import PairIndex, byte_letters, encode_bytes
from tillsight.llm.token_ids import tokenizer_text

REMEMBERED_WORDS = 300_000
#: White space by Python's rules that a tokenizer's \s does not match.
SEPARATOR_CODES = re.compile("[\x1c-\x1f]")
#: Latin letters, then perhaps a comma or full stop: two pieces for any of the tokenizers.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class WordCodec:
    """Encode texts to ids and ids to text, word by word."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix:
            raise ValueError("a BPE model with an end-of-word suffix is needed")
        vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.index = PairIndex([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        letters = byte_letters()
        self.codes = {c: b for b, c in letters.items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[letters[b] + self.suffix] for b in range(256)], np.int32)
        self.library = Tokenizer.from_str(definition)
        self.tokens = {i: t for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.ascii_pieces = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
        self.known: dict[str, tuple[bytes, str]] = {}

    def words(self, text: str) -> list[str]:
        """The text's words between white space; special tokens stand alone."""
        if "<|" in text:
            for token in self.special:
                text = text.replace(token, f" {token} ")
        return [w for w in WHITE_SPACE.split(text) if w] if SEPARATOR_CODES.search(text) else text.split()

    def _pieces(self, words: list[str]) -> list[list[bytes]]:
        """The normalized pieces of each word, as UTF-8."""
        out, other = [], []
        for i, word in enumerate(words):
            low = word.lower()
            if plain := PLAIN_WORD.fullmatch(low):
                out.append([p.encode() for p in plain.groups() if p])
            elif word.isascii():
                out.append([p.encode() for p in self.ascii_pieces.findall(low)])
            else:
                out.append([])
                other.append(i)
        if other:
            text = self.library.normalizer.normalize_str(" ".join(words[i] for i in other))
            ends, at = [], -1
            for w in text.split(" "):
                at += len(w) + 1
                ends.append(at)
            k = 0
            for piece, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(text):
                while start >= ends[k]:
                    k += 1
                out[other[k]].append(bytes([self.codes[c] for c in piece]))
        return out

    def learn(self, words: set[str]) -> None:
        """Encode new words, all in one index."""
        for token in words & self.special.keys():
            self.known[token] = self.special[token].to_bytes(4, "little"), token
        new = [w for w in words if w not in self.known]
        pieces = self._pieces(new)
        ids, counts = encode_bytes(self.index, [p for own in pieces for p in own], self.inner, self.last)
        per_word = np.concatenate(([0], np.cumsum([len(own) for own in pieces], dtype=np.int64)))
        ends = np.concatenate(([0], np.cumsum(counts)))[per_word].tolist()
        tokens, listed, packed = self.tokens, ids.tolist(), ids.astype("<u4").tobytes()
        for word, a, b in zip(new, ends, ends[1:]):
            self.known[word] = packed[4 * a:4 * b], " ".join([tokens[i] for i in listed[a:b]])
        gc.freeze()  # remembered words stay, so the collector need not visit them again

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids, as little-endian 32-bit integers, and the text they decode to."""
        split = [self.words(t) for t in texts]
        known = self.known
        missing = {w for own in split for w in own if w not in known}
        if missing:
            if len(known) + len(missing) > REMEMBERED_WORDS:
                known.clear()
                missing = set().union(*split)
            self.learn(missing)
        out = []
        for own in split:
            both = [known[w] for w in own]
            out.append((b"".join([b[0] for b in both]), " ".join([b[1] for b in both if b[1]])))
        return out


@lru_cache(maxsize=2)
def codec(definition: str) -> WordCodec:
    """One codec for each worker process, so that its words are remembered across tasks."""
    return WordCodec(definition)


def round_trip(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text with the vocabulary file ``tokenizer`` and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text). A null text is empty, a null id stays null,
    repeated rows give repeated rows, other columns are ignored, and no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(docs.sparkSession, tokenizer))

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                done = own.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array([len(ids) // 4 for ids, _ in done], pa.int64()),
                    "ids_sha256": [sha256(ids).hexdigest() for ids, _ in done],
                    "decoded_sha256": [sha256(t.encode()).hexdigest() for _, t in done]})

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(
        both_ways, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
