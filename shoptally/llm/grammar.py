"""Re-Pair compression of number sequences, by rounds over whole arrays.

Every round counts all neighbouring pairs and puts a new symbol in place of each frequent one. The
rules and the lengths of what they stand for allow any part of the
sequence to be read without expanding what comes before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair is replaced if it occurs this often; a rule takes the room of two symbols.
LEAST = 16
#: The most frequent pairs go first: a round replaces those that occur at least this share as often as the top one.
SHARE = 1 / 16
#: Slots of the hashed count that tells rare pairs from those that are counted exactly.
SLOTS = 1 << 18


@dataclass
class Grammar:
    """Symbols below ``first`` stand for themselves, symbol ``first + i`` for the two that ``rules[i]`` holds."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def table(self) -> dict[int, bytes]:
        """What each rule stands for, as packed 32-bit numbers. A rule only uses those before it."""
        table: dict[int, bytes] = {}
        for n, pair in enumerate(self.rules.tolist(), self.first):
            table[n] = b"".join([table[s] if s >= self.first else s.to_bytes(4, "little") for s in pair])
        return table

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The numbers from start to stop of the sequence; only the symbols that reach into that part are expanded."""
        sizes = np.ones(len(self.symbols), dtype=np.int64)
        ruled = self.symbols >= self.first
        sizes[ruled] = self.lengths[self.symbols[ruled] - self.first]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, dtype=np.uint32)
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        symbols, sizes = self.symbols[low:high], sizes[low:high]
        begins = np.cumsum(sizes) - sizes
        # Symbols that stand for themselves are copied together, rules one distinct rule at a time.
        out = np.empty(int(sizes.sum()), dtype=np.uint32)
        plain = symbols < self.first
        out[begins[plain]] = symbols[plain]
        if not plain.all():
            table = self.table()
            flat = np.frombuffer(b"".join(table.values()), dtype="<u4")
            offsets = np.cumsum(self.lengths) - self.lengths
            rule, size, begin = symbols[~plain] - self.first, sizes[~plain], begins[~plain]
            step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(begin, size) + step] = flat[np.repeat(offsets[rule], size) + step]
        before = int(ends[low] - sizes[0])
        return out[start - before : stop - before]


def frequent_pairs(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the most frequent pairs that occur at least so often, and the pairs there, each as one number."""
    slots = symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA77)
    slots = (slots >> np.uint32(32 - SLOTS.bit_length() + 1)).astype(np.int64)
    filled = np.bincount(slots, minlength=SLOTS)
    # A full slot may hold many rare pairs. If it misleads, all pairs that are frequent enough go.
    for bound in (max(least, int(filled.max(initial=0) * SHARE)), least):
        places = np.flatnonzero((filled >= bound)[slots])
        codes = (symbols[places].astype(np.uint64) << np.uint64(32)) | symbols[places + 1]
        _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
        enough = counts[inverse] >= bound
        places, codes = places[enough], codes[enough]
        if len(places):
            break
    return places, codes


def compress(numbers: np.ndarray, first: int, least: int = LEAST) -> Grammar:
    """A grammar for numbers that are all below ``first``."""
    symbols = numbers.astype(np.uint32)
    rules, lengths, free = [np.zeros((0, 2), dtype=np.uint32)], np.zeros(0, dtype=np.int64), first
    while True:
        places, pairs = frequent_pairs(symbols, least)
        if not len(places):
            break
        # Of places in a row, whose pairs overlap, every other one is replaced.
        begins = np.append(True, np.diff(places) > 1)
        run = places - np.maximum.accumulate(np.where(begins, places, 0))
        places, pairs = places[run % 2 == 0], pairs[run % 2 == 0]
        distinct, number = np.unique(pairs, return_inverse=True)
        symbols[places] = free + number
        symbols = np.delete(symbols, places + 1)
        added = np.column_stack([distinct >> np.uint64(32), distinct & np.uint64(0xFFFFFFFF)]).astype(np.int64)
        known = np.append(np.ones(first, dtype=np.int64), lengths)
        lengths = np.append(lengths, known[added].sum(axis=1))
        rules.append(added.astype(np.uint32))
        free += len(distinct)
    return Grammar(first, np.concatenate(rules), lengths, symbols)
