"""An FM-index over a sequence of word numbers, searched for many phrases at once.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet
matrix, which counts a symbol's occurrences before any position in one step per
bit, and every few suffix positions. Phrases are matched backwards, last word
first; each step narrows the range of suffixes that begin with what has been
matched. All phrases take each step together, as numpy arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.diff(text[order], prepend=text[order[:1]]) != 0)
    width = 1
    while n and rank[order[-1]] < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        width *= 2
    return order


class WaveletMatrix:
    """Counts of any symbol among the first i entries of a sequence."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.bits = max(int(symbols - 1).bit_length(), 1)
        self.ones: list[np.ndarray] = []  # per bit, highest first: ones among the first i entries
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one)]).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first i entries."""
        begin = np.zeros_like(i)
        for bit, ones in zip(reversed(range(self.bits)), self.ones):
            zeros = len(ones) - 1 - ones[-1]
            up = symbol >> bit & 1 == 1
            i = np.where(up, zeros + ones[i], i - ones[i])
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
        return i - begin


class FMIndex:
    """Index of a sequence of symbols from 1 up; it finds where phrases occur."""

    def __init__(self, text: np.ndarray, symbols: int, sample_every: int = SAMPLE_EVERY):
        text = np.append(text, 0)  # the end sorts before all else
        suffixes = suffix_array(text)
        self.transform = text[suffixes - 1]
        self.tree = WaveletMatrix(self.transform, symbols + 1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        self.sampled = suffixes % sample_every == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes (low, high) that begin with each phrase.

        phrases has one row each, of which the first `lengths` symbols count.
        Symbol 0 stands for a word that the text cannot hold.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform), np.int64)
        active = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            active = active[(lengths[active] > step) & (low[active] < high[active])]
            if not len(active):
                break
            symbol = phrases[active, lengths[active] - 1 - step]
            low[active] = self._back(symbol, low[active])
            high[active] = np.where(symbol > 0, self._back(symbol, high[active]), low[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        active = np.flatnonzero(~self.sampled[rows])
        while len(active):
            rows[active] = self._back(self.transform[rows[active]], rows[active])
            steps[active] += 1
            active = active[~self.sampled[rows[active]]]
        return self.samples[self.sample_rank[rows]] + steps
