"""Hashes of all windows of a token sequence, and runs of windows that share an anchor.

A run is a stretch of neighbouring windows whose smallest inner gram is the same
one, the anchor. Anchors depend only on the tokens in a window, so equal windows
always lie under equal anchors, wherever they occur: comparing runs finds every
repeated window while only one row per run is shuffled, not one per position.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.uint64((1 << 26) - 1)

BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.ones(size + 1, np.uint64), np.ones(size + 1, np.uint64)
    up[1:] = np.cumprod(np.full(size, _BASE, np.uint64))
    down[1:] = np.cumprod(np.full(size, _INVERSE, np.uint64))
    return up, down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Sequence:
    """Token codes (uint64) with hashes of any stretch in constant time."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(20, int(len(codes)).bit_length())
        up, self._down = _powers(size)
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.total[1:])

    def __len__(self) -> int:
        return len(self.total) - 1

    def stretches(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[begin]) * self._down[begin]

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window at every position."""
        if len(self) < length:
            return np.zeros(0, np.uint64)
        n = len(self) - length + 1
        return (self.total[length:] - self.total[:n]) * self._down[:n]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a window fits into its own sequence; ``bounds`` starts at 0."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    return np.flatnonzero(room >= length)


def runs(sequence: Sequence, bounds: np.ndarray, length: int, gram: int):
    """All runs of windows of ``length`` tokens.

    Returns the first window of each run, the number of its windows, the hash of
    its anchor gram and the hash of everything its windows cover.
    """
    starts = window_starts(bounds, length)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    grams = sequence.windows(gram)
    order = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(order, length - gram + 1)[starts] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, len(starts)])
    head, anchor = starts[first], anchor[first]
    body = sequence.stretches(head, head + count - 1 + length)
    shape = ((anchor - head) * 4096 + count).astype(np.uint64)
    return head, count, mixed(grams[anchor]), mixed(body + mixed(shape))
