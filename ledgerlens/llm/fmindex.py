"""A compressed full-text index over sequences of integers.

The Burrows-Wheeler transform of the sequences stands in a wavelet matrix: one
bit per symbol and level, packed into 64-bit words with a running count beside
each.  Backward search extends patterns to the left one symbol at a time, for
all patterns at once.
"""

from __future__ import annotations

import numpy as np

#: Patterns searched at once, few enough for their intervals to stay in the processor's cache.
AT_ONCE = 1 << 15


class WaveletMatrix:
    """Where the symbols before a position go when all are stably sorted."""

    def __init__(self, symbols: np.ndarray, levels: int) -> None:
        self._levels = []
        for level in reversed(range(levels)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.append(packed, np.zeros(-len(packed) % 8 + 8, np.uint8)).view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64)).astype(np.int32)
            self._levels.append((level, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def mapped(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, its occurrences before the position, counted from where its first one goes."""
        for level, words, before, zeros in self._levels:
            block = positions >> 6
            below = words[block] & ((np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(below)
            positions = np.where(symbols >> level & 1, ones + zeros, positions - ones)
        return positions


class FMIndex:
    """Counts and places of patterns in many sequences, none of which crosses from one into the next."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """``symbols`` holds the sequences one after the other; they are 0 or more."""
        count = len(lengths)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(symbols) + count, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = symbols + 1
        #: Sequence that holds each row's suffix.
        self.sequence, suffixes = self._sorted_suffixes(text, ends, int(lengths.max(initial=0)))
        transformed = text[suffixes - 1]
        highest = int(text.max(initial=0))
        self._first = np.append(0, np.cumsum(np.bincount(text, minlength=highest + 1)))
        self._matrix = WaveletMatrix(transformed, highest.bit_length())
        every = np.arange(highest + 1)
        self._shift = self._first[:-1] - self._matrix.mapped(every, np.zeros(len(every), np.int64))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows in suffix order: a sequence ends with a mark of its own, and marks come first."""
        ranks = text + len(ends)
        ranks[ends] = np.arange(len(ends))
        size = 1
        order = np.argsort(ranks)
        while size <= longest:
            pairs = ranks << 32
            pairs[:-size] |= ranks[size:]
            order = np.argsort(pairs)
            ordered = pairs[order]
            ranks[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
            size *= 2
        return np.searchsorted(ends, order), order

    def intervals(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of each pattern (one per line), empty where fewer than ``least`` suffixes begin with it.

        Rows of different patterns of one length never overlap.
        """
        low, high = np.zeros(len(patterns), np.int64), np.zeros(len(patterns), np.int64)
        for begin in range(0, len(patterns), AT_ONCE):
            left = np.arange(begin, min(begin + AT_ONCE, len(patterns)))
            last = patterns[left, -1] + 1
            a, b = self._first[last], self._first[last + 1]
            for column in reversed(range(patterns.shape[1] - 1)):
                alive = b - a >= least
                left, a, b = left[alive], a[alive], b[alive]
                symbol = patterns[left, column] + 1
                moved = self._matrix.mapped(np.tile(symbol, 2), np.concatenate([a, b])) + np.tile(self._shift[symbol], 2)
                a, b = moved[: len(left)], moved[len(left) :]
            alive = b - a >= least
            low[left[alive]], high[left[alive]] = a[alive], b[alive]
        return low, high
