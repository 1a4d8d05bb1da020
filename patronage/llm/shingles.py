"""Sets of hashed word shingles, computed over many texts at once with numpy."""

from __future__ import annotations

import numpy as np

from patronage.llm.tokens import runs_up_to

SHINGLE_WORDS = 5

#: Bytes of text hashed at a time; a longer text is hashed alone.
BYTES_AT_ONCE = 1_000_000

_LOWER = np.arange(256, dtype="u8")
_LOWER[65:91] += 32  # A to Z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, A to Z lower-cased, and each text's number of words."""
    data = np.frombuffer(b" ".join(texts) + b" ", "u1")
    inside = ~_SPACE[data]
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    counts = np.diff(np.searchsorted(begins, bounds))
    if not len(begins):
        return np.zeros(0, "u8"), counts
    places = np.flatnonzero(inside)
    nth = np.cumsum(np.bincount(begins, minlength=len(data)))[places] - 1
    within = places - begins[nth]
    powers = np.cumprod(np.full(within.max() + 1, _BASE))
    first = np.flatnonzero(within == 0)
    return mixed(np.add.reduceat(mixed(_LOWER[data[places]] + np.uint64(1)) * powers[within], first)), counts


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """For each text its sorted distinct shingle hashes.

    A shingle is five words in a row; a shorter text is one shingle as a whole,
    and a text without words, or NULL, has none.
    """
    encoded = [(t or "").encode() for t in texts]
    sets = []
    for part in runs_up_to([len(t) for t in encoded], BYTES_AT_ONCE):
        hashes, counts = word_hashes(encoded[part])
        padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS - 1, "u8")])
        shingles = np.zeros(len(hashes), "u8")
        for k in range(SHINGLE_WORDS):
            shingles = mixed(shingles * _BASE + padded[k:k + len(hashes)])
        start = 0
        for n in counts.tolist():
            if n >= SHINGLE_WORDS:
                sets.append(np.unique(shingles[start:start + n - SHINGLE_WORDS + 1]))
            else:
                whole = np.full(min(n, 1), n, "u8")
                for h in hashes[start:start + n]:
                    whole = mixed(whole * _BASE + h)
                sets.append(whole)
            start += n
    return sets
