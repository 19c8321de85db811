"""A linear-chain conditional random field over word shapes, in numpy.

A chain is a run of neighbouring tokens.  Chains are handled in batches: all
of them advance one token at a time, the longest first.
"""

from __future__ import annotations

import re
import zlib

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 12
# A span cannot go on where none began.
_NEVER = -1e4

_RUNS = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d{9,}"), "N"), (re.compile(r"\d{5,8}"), "n"), (re.compile(r"[1-9]{1,4}|\d{1,4}"), "9"))


def word_shape(token: str) -> str:
    """Letters become ``a``, digits a mark for the length of their run; signs stay."""
    for pattern, mark in _RUNS:
        token = pattern.sub(mark, token[:80])
    return token


def features(tokens: list[str]) -> np.ndarray:
    """Hashed features of each token: its shape, that of its neighbours, and its signs."""
    shapes = ["<", *map(word_shape, tokens), ">"]
    rows = [(f"s{here}", f"p{before}|{here}", f"n{here}|{after}", f"e{here[:1]}{here[-1:]}", f"@{'@' in here}")
            for before, here, after in zip(shapes, shapes[1:], shapes[2:])]
    return np.array([[zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in row] for row in rows], dtype=np.int64)


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """For each step, the token rows of all chains that are that long."""
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    return [starts[: np.searchsorted(-sizes, -t)] + t for t in range(int(sizes[0]) if len(sizes) else 0)]


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanCrf:
    def __init__(self, weights: np.ndarray | None = None, moves: np.ndarray | None = None):
        self.weights = np.zeros((FEATURES, 3)) if weights is None else weights
        self.moves = np.zeros((3, 3)) if moves is None else moves
        self.moves[OUTSIDE, INSIDE] = _NEVER

    def fit(self, rows: np.ndarray, labels: np.ndarray, lengths: np.ndarray, *, rounds: int = 80,
            rate: float = 0.5, decay: float = 1e-3) -> SpanCrf:
        """Raise the likelihood of ``labels`` by gradient ascent with a step per weight."""
        steps, n = _steps(lengths), len(rows)
        if not n:
            return self
        last = np.cumsum(lengths) - 1
        first = last - lengths + 1
        follows = np.setdiff1d(np.arange(n), first)
        truth = np.eye(3)[labels]
        true_moves = np.zeros((3, 3))
        np.add.at(true_moves, (labels[follows - 1], labels[follows]), 1)
        np.add.at(true_moves, (np.zeros(len(first), dtype=int), labels[first]), 1)
        np.add.at(true_moves, (labels[last], np.zeros(len(last), dtype=int)), 1)
        seen_w, seen_m = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(rounds):
            scores = self.weights[rows].sum(axis=1)
            ahead, back = np.empty((n, 3)), np.empty((n, 3))
            ahead[steps[0]] = scores[steps[0]] + self.moves[OUTSIDE]
            for at in steps[1:]:
                ahead[at] = scores[at] + _total(ahead[at - 1][:, :, None] + self.moves, axis=1)
            back[last] = self.moves[:, OUTSIDE]
            for at in reversed(steps[1:]):
                back[at - 1] = _total(self.moves + (scores[at] + back[at])[:, None, :], axis=2)
            whole = np.repeat(_total(ahead[last] + back[last], axis=1), lengths)
            share = np.exp(ahead + back - whole[:, None])
            pairs = np.exp(ahead[follows - 1][:, :, None] + self.moves + (scores + back)[follows][:, None, :]
                           - whole[follows][:, None, None]).sum(axis=0)
            pairs[OUTSIDE] += share[first].sum(axis=0)
            pairs[:, OUTSIDE] += share[last].sum(axis=0)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, rows.ravel(), np.repeat(truth - share, rows.shape[1], axis=0))
            for value, up, seen in ((self.weights, slope / n - decay * self.weights, seen_w),
                                    (self.moves, (true_moves - pairs) / n, seen_m)):
                seen += up**2
                value += rate * up / np.sqrt(seen)
            self.moves[OUTSIDE, INSIDE] = _NEVER
        return self

    def decode(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best labels of every chain (Viterbi)."""
        n, steps = len(rows), _steps(lengths)
        labels = np.zeros(n, dtype=np.int64)
        if not n:
            return labels
        scores = self.weights[rows].sum(axis=1)
        best, origin = np.empty((n, 3)), np.zeros((n, 3), dtype=np.int64)
        best[steps[0]] = scores[steps[0]] + self.moves[OUTSIDE]
        for at in steps[1:]:
            ways = best[at - 1][:, :, None] + self.moves
            origin[at] = ways.argmax(axis=1)
            best[at] = scores[at] + ways.max(axis=1)
        last = np.cumsum(lengths) - 1
        labels[last] = (best[last] + self.moves[:, OUTSIDE]).argmax(axis=1)
        for at in reversed(steps[1:]):
            labels[at - 1] = origin[at, labels[at]]
        return labels
