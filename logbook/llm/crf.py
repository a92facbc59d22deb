"""A linear-chain conditional random field, trained and decoded for many short sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _padded(sequences: list[list[list[int]]], width: int, unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers as (sequence, step, feature), and each sequence's length."""
    sizes = np.array([len(s) for s in sequences])
    out = np.full((len(sequences), sizes.max(), width), unknown)
    for i, s in enumerate(sequences):
        for t, features in enumerate(s):
            out[i, t, : len(features)] = features
    return out, sizes


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass(frozen=True)
class ChainModel:
    """Weights of features and of neighbouring labels; the last feature row is all zero, for unknown ones."""

    labels: tuple[str, ...]
    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def decode(self, sequences: list[list[list[str]]]) -> list[list[str]]:
        """The likeliest labels of each sequence (Viterbi); a sequence lists the features of every step."""
        out: list[list[str]] = [[] for _ in sequences]
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        numbered = [[[self.features[f] for f in step if f in self.features] for step in sequences[i]] for i in order]
        width = max((len(step) for s in numbered for step in s), default=1) or 1
        start = 0
        while start < len(order):  # like lengths together, so that padding at most doubles the work
            end, longest = start, len(numbered[start])
            while end < len(order) and len(numbered[end]) <= 2 * longest and (end - start + 1) * len(numbered[end]) <= 200_000 or end == start:
                end += 1
            ids, sizes = _padded(numbered[start:end], width, len(self.features))
            for i, labels in zip(order[start:end], self._viterbi(ids, sizes), strict=True):
                out[i] = [self.labels[k] for k in labels]
            start = end
        return out

    def _viterbi(self, ids: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
        best, back = self.emit[ids[:, 0]].sum(axis=1), []
        for t in range(1, ids.shape[1]):
            scores = best[:, :, None] + self.move
            back.append(scores.argmax(axis=1))
            best = np.where((t < sizes)[:, None], scores.max(axis=1) + self.emit[ids[:, t]].sum(axis=1), best)
        at, path = best.argmax(axis=1), []
        for t in range(ids.shape[1] - 1, -1, -1):
            path.append(at)
            if t:
                at = np.where(t < sizes, back[t - 1][np.arange(len(at)), at], at)
        paths = np.stack(path[::-1], axis=1)
        return [p[:n].tolist() for p, n in zip(paths, sizes, strict=True)]


def train_chain(sequences: list[list[list[str]]], labels: list[list[str]], ridge: float = 0.01, tolerance: float = 1e-3) -> ChainModel:
    """Fits a model by gradient steps until the gradient is below ``tolerance``; raises if it never is."""
    names = tuple(sorted({x for row in labels for x in row}))
    features = {f: i for i, f in enumerate(sorted({f for s in sequences for step in s for f in step}))}
    numbered = [[[features[f] for f in step] for step in s] for s in sequences]
    ids, sizes = _padded(numbered, max(len(step) for s in numbered for step in s), len(features))
    n, steps = ids.shape[:2]
    inside = np.arange(steps) < sizes[:, None]
    gold = np.zeros((n, steps, len(names)))
    for i, row in enumerate(labels):
        gold[i, np.arange(len(row)), [names.index(x) for x in row]] = 1
    pairs = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    emit, move = np.zeros((len(features) + 1, len(names))), np.zeros((len(names), len(names)))
    memory = [np.zeros_like(emit), np.zeros_like(move)]
    for _ in range(20_000):
        scores = emit[ids].sum(axis=2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, steps):
            forward[:, t] = np.where(inside[:, t, None], _logsum(forward[:, t - 1, :, None] + move, 1) + scores[:, t], forward[:, t - 1])
        for t in range(steps - 2, -1, -1):
            backward[:, t] = np.where(inside[:, t + 1, None], _logsum(move + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2), 0)
        total = _logsum(forward[:, -1], 1)[:, None]
        expected = np.exp(forward + backward - total[:, :, None]) * inside[:, :, None]
        between = np.exp(forward[:, :-1, :, None] + move + (scores + backward)[:, 1:, None] - total[:, :, None, None]) * inside[:, 1:, None, None]
        slope = np.zeros_like(emit)
        np.add.at(slope, ids, (expected - gold)[:, :, None, :])
        slopes = [slope + ridge * emit, between.sum(axis=(0, 1)) - pairs + ridge * move]
        slopes[0][-1] = 0
        if max(np.abs(g).max() for g in slopes) < tolerance:
            return ChainModel(names, features, emit, move)
        for weights, g, m in zip((emit, move), slopes, memory, strict=True):
            m *= 0.9
            m += g
            weights -= 0.02 * m
    raise RuntimeError("training did not converge")
