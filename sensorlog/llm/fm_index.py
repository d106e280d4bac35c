"""A full-text index over a sequence of symbols: Burrows-Wheeler transform, wavelet tree, sampled suffixes."""

from __future__ import annotations

import numpy as np

SAMPLE = 16  # every so many text positions are kept to locate matches


def sort_suffixes(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; a suffix sorts before its extensions.

    With ``depth`` the order need only be right for the first so many symbols.
    """
    size = len(text)
    rank = text.astype(np.int64)
    step = 1
    order = np.argsort(rank)
    while step < min(size, depth or size):
        later = np.zeros(size, np.int64)
        later[:-step] = rank[step:] + 1
        key = rank * (int(later.max()) + 1) + later
        order = np.argsort(key)
        ordered = key[order]
        new = np.empty(size, np.int64)
        new[order] = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
        rank = new
        if rank[order[-1]] == size - 1:
            break
        step *= 2
    return order


class WaveletTree:
    """Counts of a symbol before a position, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.r_[0, np.cumsum(ones)].astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            # Symbols with a 0 bit go first, each half in its old order.
            symbols = np.r_[symbols[ones == 0], symbols[ones == 1]]

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``position``, for arrays of both."""
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start

    def access(self, position: np.ndarray) -> np.ndarray:
        """The symbols at ``position``."""
        symbol = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = before[position + 1] > before[position]
            symbol |= one.astype(symbol.dtype) << bit
            position = np.where(one, zeros + before[position], position - before[position])
        return symbol


class FMIndex:
    """Finds phrases in a text of symbols 1, 2, ...; 0 separates passages."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.r_[text, 0].astype(np.int64)
        self.size = len(text)
        order = sort_suffixes(text)
        self.tree = WaveletTree(text[order - 1], max(1, int(symbols).bit_length()))
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols + 1))]
        self.whole = int(np.argmin(order))  # row of the whole text, which no symbol precedes
        kept = order % SAMPLE == 0
        self.sampled = np.r_[0, np.cumsum(kept)]
        self.positions = order[kept]

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges (from, to) of all ``phrases``, rows of equal length, by backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for symbol in phrases.T[::-1]:
            low = self.first[symbol] + self.tree.rank(symbol, low)
            high = self.first[symbol] + self.tree.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix ``rows``: step back to the nearest sampled one."""
        rows = rows.copy()
        found = np.full(len(rows), -1, np.int64)
        walking = np.arange(len(rows))
        for steps in range(self.size + 1):
            here = rows[walking]
            known = self.sampled[here + 1] > self.sampled[here]
            found[walking[known]] = self.positions[self.sampled[here[known]]] + steps
            walking, here = walking[~known], here[~known]
            if not len(walking):
                break
            symbol = self.tree.access(here)
            # The last separator sorts before all others, though its row is that of the whole text.
            shift = (symbol == 0) & (here <= self.whole)
            rows[walking] = self.first[symbol] + self.tree.rank(symbol, here) + shift
        return found
