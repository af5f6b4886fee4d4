"""Hashed words and character n-grams of a text, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

from orderlens.llm.texts import Memo

#: Odd multipliers that tell the places of an n-gram apart.
PLACES = np.array([xxhash.xxh3_64_intdigest(f"place {k}") | 1 for k in range(16)], np.uint64)


def word_hashes() -> Memo:
    """The 64-bit hash of a word (bytes), remembered."""
    return Memo(xxhash.xxh3_64_intdigest)


def hash_words(words: list[bytes], memo: Memo) -> np.ndarray:
    """The hash of every word, in order."""
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that their high bits depend on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` values; none where there are fewer."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    total = values[: len(values) - n + 1] * PLACES[0]
    for k in range(1, n):
        total = total + values[k : len(values) - n + 1 + k] * PLACES[k]
    return spread(total)


def characters(text: str) -> np.ndarray:
    """The code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
