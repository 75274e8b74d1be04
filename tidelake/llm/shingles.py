"""Hashed word shingles of whole texts and MinHash values over them.

Words are runs of letters and digits in lower case; every character outside ASCII counts as a
letter. A shingle is five words in a row. A text of fewer words is one shingle, an empty one none.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

WORDS = 5
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def shingle_hashes(text: str | None) -> np.ndarray:
    """The hash of the shingle that starts at each word, in text order."""
    words = words_of(text)
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    span = min(WORDS, len(word))
    n = len(word) - span + 1 if span else 0
    total = np.full(n, span, np.uint64)
    for k in range(span):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word[k:n + k]
    return mixed(total)


def minhash_factors(functions: int) -> np.ndarray:
    """An odd multiplier for each MinHash function."""
    return np.random.default_rng(5).integers(0, 1 << 63, functions, np.uint64) * np.uint64(2) + np.uint64(1)


def permuted(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Every hash under every function, as 32-bit numbers; a row for each function."""
    return ((hashes * factors[:, None]) >> np.uint64(32)).astype(np.uint32)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours along the last axis."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[..., :-step], values[..., step:])
        done += step
    return values
