"""Hashes of words and word sequences, computed for many words at once."""

from __future__ import annotations

import numpy as np
import xxhash

from starflux.llm.rolling import mixed

_SEED = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_LONG = 64


def hash_words(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``raw[start:end]``.

    Eight bytes at a time are added to each hash, which is mixed after every step,
    so no arithmetic relation between two strings makes their hashes equal. Strings of
    more than 64 bytes are hashed one by one.
    """
    length = end - start
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    chunks = np.lib.stride_tricks.as_strided(padded, (len(raw) + 1, 8), (1, 1))
    codes = mixed(length.astype(np.uint64) + _SEED)
    left = np.flatnonzero(length <= _LONG)
    for at in range(0, _LONG, 8):
        left = left[length[left] > at]
        if not len(left):
            break
        part = np.ascontiguousarray(chunks[start[left] + at]).view("<u8").ravel()
        part = part & _KEEP[np.minimum(length[left] - at, 8)]
        codes[left] = mixed((codes[left] ^ part) * _SEED)
    for i in np.flatnonzero(length > _LONG):
        codes[i] = xxhash.xxh3_64_intdigest(raw[start[i]:end[i]].tobytes())
    return codes


def hash_shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` word codes from every position on, as far as they reach."""
    out = codes[:max(0, len(codes) - width + 1)]
    for k in range(1, width):
        out = mixed(out * _SEED + codes[k:k + len(out)])
    return out
