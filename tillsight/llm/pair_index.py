"""The pair occurrence index: byte-pair merges applied to all words of a batch together."""

from __future__ import annotations

import numpy as np


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class NumberTable:
    """Numbers from 0 by 64-bit key, looked up and added many at once."""

    def __init__(self, room: int):
        size = 1 << max(4, int(2 * room).bit_length())
        self.mask, self.held = np.int64(size - 1), 0
        self.keys, self.numbers = np.zeros(size, np.int64), np.full(size, -1, np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        h = keys * np.int64(0x1B873593CC9E2D51)
        return (h ^ (h >> 32)) & self.mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slot = self._slot(keys)
        out = self.numbers[slot]
        todo = np.flatnonzero((self.keys[slot] != keys) & (out >= 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & self.mask
            out[todo] = self.numbers[slot[todo]]
            todo = todo[(self.keys[slot[todo]] != keys[todo]) & (out[todo] >= 0)]
        return out

    def put(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        """Add keys that are distinct and new. The table grows when half full."""
        if 2 * (self.held + len(keys)) > len(self.keys):
            old = self.numbers >= 0
            keys, numbers = np.append(self.keys[old], keys), np.append(self.numbers[old], numbers)
            self.__init__(2 * len(keys))
        self.held += len(keys)
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):  # each free slot takes one key; the others try the next slot
            free = todo[self.numbers[slot[todo]] < 0]
            self.keys[slot[free]] = keys[free]
            taken = free[self.keys[slot[free]] == keys[free]]
            self.numbers[slot[taken]] = numbers[taken]
            todo = todo[self.numbers[slot[todo]] != numbers[todo]]
            slot[todo] = (slot[todo] + 1) & self.mask


class PairIndex:
    """The merges of a vocabulary, applied to all words of a batch at once.

    The index holds, for every position of every word, the rank of the pair that stands there.
    In each pass every word merges its lowest active rank, at all positions of that pair, and
    only the pairs beside a merge are looked up anew. A token comes from one merge only, so ranks
    rise from pass to pass, and a word leaves the index when no pair of it can be merged.
    """

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self.made = np.array(merges, np.int64).reshape(-1, 3).T
        if len(np.unique(self.made)) < len(merges):
            raise ValueError("two merges make the same token, so ranks don't only rise as words are merged")
        self.none = len(merges)
        self.made = np.append(self.made, -1).astype(np.int32)
        self.ranks = NumberTable(4 * len(merges))
        self.ranks.put(left << 32 | right, np.arange(len(merges), dtype=np.int32))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of merges where there is none."""
        ranks = self.ranks.get(left.astype(np.int64) << 32 | right)
        ranks[ranks < 0] = self.none
        return ranks

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as one run of symbols; returns the ids in one run and each word's count.

        Every word holds a symbol at least.
        """
        words = np.arange(len(lengths))
        counts = lengths.astype(np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), self.none, np.int32)
        if len(symbols) > 1:
            ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(counts) - 1] = self.none  # no pair reaches into the next word
        while len(words):
            starts = np.cumsum(counts) - counts
            lowest = np.minimum.reduceat(ranks, starts)
            active = lowest < self.none
            if not active.all():
                stay = np.repeat(active, counts)
                done.append((words[~active], counts[~active], symbols[~stay]))
                words, counts, lowest = words[active], counts[active], lowest[active]
                symbols, ranks = symbols[stay], ranks[stay]
                if not len(words):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, counts))
            follows = np.concatenate(([False], np.diff(at) == 1))
            if follows.any():  # of overlapping pairs, as in "aaa", every other one merges, from the left
                begins = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - begins) % 2 == 0]
            word = np.searchsorted(np.cumsum(counts), at, "right")
            symbols[at] = self.made[ranks[at]]
            ends = np.zeros(len(symbols), bool)
            ends[np.cumsum(counts) - 1] = True
            closes = ends[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            ends[at] |= closes
            new = at - np.arange(len(at))
            symbols, ranks, ends = symbols[keep], ranks[keep], ends[keep]
            counts = counts - np.bincount(word, minlength=len(words))
            beside = np.zeros(len(symbols), bool)
            beside[new] = beside[new[new > 0] - 1] = True
            touched = np.flatnonzero(beside)
            inner = touched[~ends[touched]]
            ranks[touched] = self.none
            ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        order = np.concatenate([w for w, *_ in done] or [words])
        sizes = np.zeros(len(lengths), np.int64)
        sizes[order] = np.concatenate([c for _, c, _ in done] or [counts])
        ids = np.zeros(int(sizes.sum()), np.int32)
        starts = np.cumsum(sizes) - sizes
        for own, n, flat in done:
            ids[np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(len(flat))] = flat
        return ids, sizes


def encode_bytes(index: PairIndex, words: list[bytes], inner: np.ndarray, last: np.ndarray,
                 at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some words in one run, and each word's count.

    ``inner`` and ``last`` give the starting symbol of a byte within a word and at its end.
    """
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), at_once):  # an index of this size stays in the processor's cache
        own = words[i:i + at_once]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        flat = np.frombuffer(b"".join(own), np.uint8)
        symbols, ends = inner[flat], np.cumsum(sizes) - 1
        symbols[ends] = last[flat[ends]]
        for out, part in zip((ids, counts), index.encode(symbols, sizes)):
            out.append(part)
    return np.concatenate(ids), np.concatenate(counts)
