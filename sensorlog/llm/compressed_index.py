"""A compressed full-text index over a sequence of symbols, searched for all places at once."""

from __future__ import annotations

import numpy as np

from .fm_index import sort_suffixes


class PackedBits:
    """A bit vector with a count for every 64 bits."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words)
        self.before = np.concatenate([[0], np.cumsum(counts[:-1])]).astype(np.int32)

    def rank(self, position: np.ndarray) -> np.ndarray:
        """How many bits are set before ``position``."""
        word = position >> 6
        below = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class PackedWaveletTree:
    """Counts of a symbol before a position; takes about 1.5 bits for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(symbols.max(initial=0)).bit_length())):
            ones = (symbols >> bit) & 1
            zeros = np.count_nonzero(ones == 0)
            self.levels.append((bit, PackedBits(ones), zeros))
            # Symbols with a 0 bit go first, each half in its old order.
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``position``, for arrays of both."""
        start = np.zeros_like(position)
        for bit, bits, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start_ones, ones = bits.rank(start), bits.rank(position)
            start = np.where(one, zeros + start_ones, start - start_ones)
            position = np.where(one, zeros + ones, position - ones)
        return position - start


class CompressedIndex:
    """Backward search over a text of symbols 1, 2, ..., in which 0 ends every passage."""

    def __init__(self, text: np.ndarray, depth: int):
        """``depth`` is the longest match that will be looked for."""
        self.text = text
        order = sort_suffixes(text, depth)
        self.tree = PackedWaveletTree(text[order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def matching_statistics(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place in the text the length of the longest string that ends there and occurs elsewhere.

        Lengths stop at ``limit``. The second array numbers the strings that reach it: equal
        strings have equal numbers. Other places have -1.
        """
        length, number = np.zeros(len(self.text), np.int32), np.full(len(self.text), -1)
        at = np.flatnonzero(self.text)
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.text))
        for size in range(1, limit + 1):
            symbol = self.text[at - size + 1]
            low = self.first[symbol] + self.tree.rank(symbol, low)
            high = self.first[symbol] + self.tree.rank(symbol, high)
            # A range of one suffix is the place itself; no string goes over the end of a passage.
            on = (high - low > 1) & (symbol > 0)
            at, low, high = at[on], low[on], high[on]
            length[at] = size
        number[at] = low
        return length, number
