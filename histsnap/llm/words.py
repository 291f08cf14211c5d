"""Words of a text as the deduplication operators see them: runs of bytes
other than space and the control characters tab to carriage return."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def hashed_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread sums of hashes over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(_MIX[0])
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_MIX[1])
    return h ^ (h >> np.uint64(32))


def hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words, built from
    runs of half the length; empty if there are fewer words."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    out, done, power, span = None, 0, words, 1
    rest = length
    while rest:
        if rest & 1:
            part = power[done : done + len(words) - length + 1]
            out = part if out is None else mixed(out * np.uint64(3) + part)
            done += span
        rest >>= 1
        if rest:
            power = mixed(power[: len(power) - span] * np.uint64(5) + power[span:])
            span *= 2
    return out


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """The distinct hashed shingles of a text in lower case (A-Z only), in
    ascending order; a text of fewer words is one shingle, without words none."""
    words = hashed_words((text or b"").lower().split())
    if not len(words):
        return words
    return np.unique(hashed_runs(words, min(size, len(words))))
