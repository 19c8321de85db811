"""Word shingles as 64-bit hashes, in numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", dtype=np.uint8)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes of the shingles of a text; keeps the powers of its hash base between texts."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self._powers):
            size = max(n, 1 << 16)
            self._powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE))), dtype=np.uint64)
            self._inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _INVERSE))), dtype=np.uint64)

    def word_hashes(self, text: str | None) -> np.ndarray:
        """A hash for each word: lower case, split at white space."""
        raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
        if not len(raw):
            return np.empty(0, dtype=np.uint64)
        self._grow(len(raw) + 1)
        inside = np.concatenate(([False], ~np.isin(raw, _SPACES), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate(([np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self._powers[: len(raw)])))
        return mixed((sums[ends] - sums[starts]) * self._inverses[starts])

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingles, sorted.  A shorter text is one shingle; one without words has none."""
        words = self.word_hashes(text)
        if not len(words):
            return words
        k = min(self.words, len(words))
        rolled = np.zeros(len(words) - k + 1, dtype=np.uint64)
        for i in range(k):
            rolled = mixed(rolled + words[i : len(words) - k + 1 + i])
        return np.unique(rolled)
