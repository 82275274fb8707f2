"""A full-text index of integer symbols: suffix order, wavelet-matrix ranks, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by doubling the compared length."""
    rank, step, n = np.unique(text, return_inverse=True)[1].astype(np.int64), 1, len(text)
    while True:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n, dtype=np.int64)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if new[order[-1]] == n - 1 or step >= n:
            return order
        rank, step = new, min(2 * step, n)


class FMIndex:
    """Finds every occurrence of many phrases at once in a text of symbols from 1 upwards."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        rest = self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(rest) - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.place = np.where(self.sampled, order, -1)

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row of each symbol put before the suffixes above ``rows``: its rank, after all smaller symbols."""
        low = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit) & 1 == 1
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
            low = np.where(up, zeros + ones[low], low - ones[low])
        return self.before[symbols] + rows - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases found and the positions where they start.

        ``phrases`` has one row for each; shorter ones are filled up with 0 on the left.
        """
        number = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(number), np.int64), np.full(len(number), len(self.last), np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[number, k]
            used = symbols > 0
            low[used], high[used] = self.step(symbols[used], low[used]), self.step(symbols[used], high[used])
            alive = low < high
            number, low, high = number[alive], low[alive], high[alive]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps, open_ = np.zeros(len(rows), np.int64), np.flatnonzero(~self.sampled[rows])
        while len(open_):
            rows[open_] = self.step(self.last[rows[open_]], rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return np.repeat(number, counts), self.place[rows] + steps
