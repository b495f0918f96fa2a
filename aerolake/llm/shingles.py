"""Word and shingle hashes of whole texts as numpy arrays, for use inside Spark tasks.

Words are maximal runs without ASCII white space. A run of k words is hashed as a polynomial in
its word hashes modulo 2^64, so all runs of a text cost one pass whatever k is.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers of the polynomial and of the final mix.
BASE = 0x9E3779B97F4A7C15
MIX = 0xBF58476D1CE4E5B9

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text as UTF-8; null gives none. lower: A-Z only, other letters stay."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(1 << 15, 2 * n)
        _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, BASE, dtype=np.uint64)])
        _inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)])
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, so that their order is random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(MIX)
    return x ^ (x >> np.uint64(29))


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k consecutive words; empty if there are fewer words."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = _tables(len(hashes) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[: len(hashes)], dtype=np.uint64)]
    return mix((sums[k:] - sums[:n]) * inverses[:n])


def shingle_set(text: str | None, k: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the k-word shingles of a text with A-Z lower-cased.

    A text with fewer than k words has one shingle, its whole word sequence; one without words
    has none.
    """
    hashes = word_hashes(split_words(text, lower=True))
    return np.unique(run_hashes(hashes, min(k, len(hashes)))) if len(hashes) else hashes
